"""Group documents that share most of their shingles.

Registers of a sketch are banded: sets that agree in all registers of a band meet in a bucket.
Every bucket is named after its smallest member, so the many buckets of one group of copies fall
together into one cell. Within a cell, the sketches' joint likelihood rules out most pairs, and
the full sets confirm the rest. Sets that are already connected are not compared again, so a cell
yields fewer links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clipframe.llm.components import connected_components
from clipframe.llm.setsketch import REGISTERS, ShingleSets, may_reach, set_digests, shingle_sets, sketch
from clipframe.llm.words import id_and_text, pack_texts, slices, unpack_texts, window_hashes
from clipframe.session import scratch_path

# Two sets with a similarity of 0.8 miss each other in all 32 bands once in 20 million times.
BAND = 4
CELL_MEMBERS = 1_000
CELL_SHINGLES = 1_000_000


def sketched_rows(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """(doc_id, digest, n_shingles, keys): identity and size of every text's shingle set, and the
    keys of its buckets; an empty set has none."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"), words_per_shingle)
            registers = sketch(sets).astype(np.uint64)
            keys = np.stack([window_hashes(registers[:, band:band + BAND].ravel(), BAND, band)[::BAND]
                             for band in range(0, REGISTERS, BAND)], axis=1)
            keys = keys[sets.sizes > 0]
            ends = np.cumsum(np.append(0, (sets.sizes > 0) * (REGISTERS // BAND))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(set_digests(sets), pa.binary()), pa.array(sets.sizes),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "digest", "n_shingles", "keys"])

    return id_and_text(docs).mapInArrow(emit, "doc_id long, digest binary, n_shingles long, keys array<long>")


def crowded_cells(nodes: DataFrame) -> DataFrame:
    """(node, cell, low, high): the cells in which every node meets all those it shares a bucket with.

    A cell of many members is dealt into parts, and every two of these meet in a cell of their own."""
    keyed = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("node").alias("cell"), F.count("*").alias("members")) \
        .where("members > 1").select("key", "cell")
    members = keyed.join(buckets, "key").select("node", "n_shingles", "cell").distinct()
    parts = members.groupBy("cell").agg(F.ceil(F.greatest(
        F.count("*") / CELL_MEMBERS, F.sum("n_shingles") / CELL_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return members.join(parts, "cell").withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .where("parts = 1 OR own <> other") \
        .select("node", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def linked_sets(sets: ShingleSets, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose intersection is at least ``percent`` of their union, directly or
    through others."""
    sizes, registers = sets.sizes, sketch(sets)
    codes = np.unique(sets.shingles, return_inverse=True)[1]
    present = np.zeros(len(codes), bool)
    group, links = np.arange(len(sizes)), []
    for me in range(len(sizes) - 1):
        rest = me + 1 + np.flatnonzero(group[me + 1:] != group[me])
        if len(rest):
            rest = rest[may_reach(registers[me], registers[rest], sizes[me], sizes[rest], percent / 100)]
        if not len(rest):
            continue
        mine = codes[sets.starts[me]:sets.starts[me + 1]]
        present[mine] = True
        shared = np.array([np.count_nonzero(present[codes[sets.starts[x]:sets.starts[x + 1]]]) for x in rest])
        present[mine] = False
        for x in rest[100 * shared >= percent * (sizes[me] + sizes[rest] - shared)]:
            if group[x] != group[me]:
                links.append((me, int(x)))
                group[group == group[x]] = group[me]
    return links


def near_duplicate_sets(docs: DataFrame, percent: int = 80, words_per_shingle: int = 5) -> DataFrame:
    """Group documents whose sets of shingles have ``percent`` of their union in common, directly or
    through others.

    Reads ``doc_id`` and ``text``; returns doc_id, n_shingles (distinct ones), component_id, the smallest
    doc_id of the group, and kept, true where that is the document itself; one row per input row. A text
    of fewer words has all of them as its one shingle. Null and empty texts have no shingles and stay
    alone. Rows that share a doc_id are judged by their own texts. A row without doc_id joins a group only
    as an exact copy, and stays if there is none."""
    spark = docs.sparkSession
    rows_path, nodes_path = scratch_path(spark, "shingle-sets"), scratch_path(spark, "distinct-sets")
    sketched_rows(docs, words_per_shingle).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    rows.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest") \
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")) \
        .withColumn("node", F.monotonically_increasing_id()).write.parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)

    cells = crowded_cells(nodes)
    wanted = cells.select("node").distinct().join(nodes.select("node", "doc_id", "digest"), "node")
    texts = pack_texts(docs).join(wanted, "doc_id").select("node", "digest", "packed")

    def links(cell: pa.Table) -> pa.Table:
        found = []
        members = {}
        for part in unpack_texts(cell.to_batches()):
            sets = shingle_sets(part.column("text"), words_per_shingle)
            for at, (node, wanted, digest) in enumerate(zip(part.column("node").to_pylist(), part.column("digest").to_pylist(),
                                                            set_digests(sets))):
                if wanted == digest:  # not another text under the same doc_id
                    members[node] = sets.shingles[sets.starts[at]:sets.starts[at + 1]]
        order = sorted(members)
        whole = ShingleSets(np.concatenate([members[n] for n in order]), np.cumsum([0, *(len(members[n]) for n in order)]))
        found = np.array(linked_sets(whole, percent), np.int64).reshape(-1, 2)
        ids = np.array(order, np.int64)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    close = cells.join(texts, "node").groupBy("cell", "low", "high").applyInArrow(links, "a long, b long")
    roots = connected_components(close)
    placed = nodes.join(roots, "node", "left").select("digest", "doc_id", F.coalesce("root", "node").alias("root"))
    firsts = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(firsts, "root").select("digest", "component_id")
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return rows.where("n_shingles > 0").join(groups, "digest", "left").select("doc_id", "n_shingles", "component_id") \
        .union(alone.select("doc_id", "n_shingles", "component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
