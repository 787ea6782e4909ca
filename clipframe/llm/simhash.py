"""Near-duplicate texts by SimHash fingerprints.

Equal fingerprints are merged first. Fingerprints within a few bits of each other then agree
on some of their bit blocks, which makes them meet in at least one bucket. Inside a bucket a
table of Hamming distances to fixed reference fingerprints discards most pairs: by the
triangle inequality two close fingerprints are about equally far from every reference. Only
the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from clipframe.llm.components import connected_components
from clipframe.llm.words import id_and_text, slices
from clipframe.session import scratch_path

BLOCKS = 7
CELL_MEMBERS = 1000
REFERENCES = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], np.uint64)


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in more than half of the shingles'
    hashes. A shorter text is one shingle; a text without words gets zero."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    line = b" ".join(words)
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ends = [*starts[width:], at]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b - 1], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint): the fingerprint's 64 bits as a signed long, one row per input row."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").fill_null("").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t, words_per_shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(emit, "doc_id long, fingerprint long")


def block_masks(max_bits: int, blocks: int = BLOCKS) -> list[int]:
    """Masks of every choice of blocks that can be left untouched by ``max_bits`` changed bits,
    as signed longs."""
    if not 0 <= max_bits < blocks:
        raise ValueError(f"max_bits must be from 0 to {blocks - 1}")
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    block = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(block, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close_pairs(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_bits`` of each other in each bucket;
    ``ends`` gives the end of every row's bucket. Pairs already connected are not listed."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    group = np.arange(len(prints))
    left, right = [], []
    live, step = np.arange(len(prints)), 1
    while True:
        live = live[live + step < ends[live]]
        if not len(live):
            break
        a = live[group[live] != group[live + step]]
        a = a[np.abs(table[a] - table[a + step]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        if len(a):
            left.append(a)
            right.append(a + step)
            parent = np.arange(len(prints))
            np.minimum.at(parent, np.maximum(group[a], group[a + step]), np.minimum(group[a], group[a + step]))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            group = parent[group]
        step += 1
    none = [np.empty(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links between the nodes of (node, fingerprint) that connect exactly those
    fingerprints that a chain of steps of at most ``max_bits`` bits connects. Fingerprints must
    be distinct.

    A bucket with more than ``CELL_MEMBERS`` members is dealt into cells, every two of its
    parts meeting in one, so that no task holds a whole bucket. The join is a merge join: each fingerprint
    has a row per mask, more than the planner expects, so it would broadcast too large a table."""
    masks = F.array(*[F.lit(m) for m in block_masks(max_bits)])
    keyed = prints.select("node", "fingerprint", F.posexplode(masks).alias("choice", "mask")) \
        .select("node", "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"))
    parts = keyed.groupBy("choice", "bits").count().where(F.col("count") > 1) \
        .select("choice", "bits", F.ceil(F.col("count") / CELL_MEMBERS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = keyed.join(parts.hint("merge"), ["choice", "bits"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .groupBy("choice", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")) \
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes")) \
        .select("prints", "nodes")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sizes = part.column("prints").value_lengths().to_numpy()
                bits = part.column("prints").flatten().to_numpy().view(np.uint64)
                nodes = part.column("nodes").flatten().to_numpy()
                a, b = _close_pairs(bits, np.repeat(np.cumsum(sizes), sizes), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return cells.mapInArrow(emit, "a long, b long")


def near_duplicate_groups(docs: DataFrame, max_bits: int = 4, words_per_shingle: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly
    or through others.

    Reads ``doc_id`` and ``text``; returns doc_id, fingerprint (64 bits as a signed long) and
    component_id, the smallest doc_id of the group, one row per input row. Null and empty
    texts have fingerprint zero and are grouped like any other. A row without doc_id gets the
    component_id of its group's other rows, or null if there is none."""
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, words_per_shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    roots = connected_components(link_fingerprints(nodes, max_bits))
    groups = nodes.join(roots.hint("merge"), "node", "left") \
        .select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
