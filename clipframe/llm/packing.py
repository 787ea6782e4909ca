"""Pack tokenised documents into fixed-length training sequences with little waste.

Packing works its way up a tree of tasks. Each task fills sequences best-fit from its own share
of pieces. Sequences that come out nearly full are done; the others go up as single items and
are packed again with those of neighbouring tasks, until one task sees all that is left. Only if
that is too much for fewer tasks, packing ends once another round merges under 1% of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clipframe.llm.tokens import default_vocabulary, token_ids
from clipframe.llm.words import id_and_text, slices
from clipframe.session import scratch_path

END_ID = 0
TASK_ITEMS, FAN_IN, SLACK = 50_000, 8, 2
MEMBERS = "array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"
FIELDS = ("doc_id", "piece", "start", "length", "ids_crc32", "offset")


def document_pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids and an end id, in one piece,
    or in pieces of ``capacity`` ids of which the first may be shorter."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.append(token_ids(text or "", vocabulary), END_ID).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*rows))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], list(FIELDS[:5]))

    return id_and_text(docs).mapInArrow(emit, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> np.ndarray:
    """Bin of each item, taken in the given order: the open bin that it leaves fullest, else a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins, n = 0, [], 0  # bit r of rooms: some open bin has room r
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n
            n += 1
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
        bins.append(chosen)
    return np.array(bins, np.int64)


def _pack_share(capacity: int):
    def pack(items: pa.Table) -> pa.Table:
        items = items.combine_chunks()
        members = items["members"].chunk(0)
        sizes = items["fill"].to_numpy()
        flat, first = members.flatten(), members.offsets.to_numpy()[:-1] - members.offsets[0].as_py()
        # the order depends on the items alone, so a repeated task gives the same bins
        order = np.lexsort((flat.field("piece").to_numpy()[first],
                            flat.field("doc_id").fill_null(-1).to_numpy()[first], -sizes))
        bins = best_fit(sizes[order].tolist(), capacity)
        by_bin = np.argsort(bins, kind="stable")
        moved = members.take(pa.array(order[by_bin]))
        per_item = moved.value_lengths().to_numpy()
        counts = np.bincount(bins[by_bin], weights=per_item).astype(np.int64)
        fills = np.bincount(bins, weights=sizes[order]).astype(np.int64)
        flat = moved.flatten()
        lengths = flat.field("length").to_numpy()
        offset = np.cumsum(lengths) - lengths - np.repeat(np.cumsum(fills) - fills, counts)
        flat = pa.StructArray.from_arrays([*(flat.field(f) for f in FIELDS[:5]), pa.array(offset)], list(FIELDS))
        starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        share = pa.array(np.full(len(fills), items["share"][0].as_py()), pa.int64())
        return pa.table([share, pa.array(fills), pa.ListArray.from_arrays(pa.array(starts), flat)],
                        ["share", "fill", "members"])

    return pack


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; returns doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, one row per piece. A document's tokens are its text's ids and an end id; only documents
    longer than a sequence are cut. Null and empty texts have the end id alone. Rows that repeat a
    doc_id, or have none, are packed like any other. An empty table gives no sequences."""
    spark = docs.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    # the stored row number deals out pieces evenly, also those whose doc_id is missing or repeated
    pieces = stored("pieces", document_pieces(docs, capacity, vocabulary or default_vocabulary())
                    .withColumn("row", F.monotonically_increasing_id()))
    member = F.struct(*FIELDS[:5], F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col("length").alias("fill"), F.array(member).alias("members"), "row")
    done = [items.where(F.col("fill") == capacity).select("members")]
    open_items = items.where(F.col("fill") < capacity)
    n = open_items.count()
    shares = -(-n // TASK_ITEMS)
    open_items = open_items.select(F.pmod(F.xxhash64("row"), F.lit(max(1, shares))).alias("share"),
                                   "fill", "members")
    while n:
        packed = stored("sequences", open_items.groupBy("share").applyInArrow(
            _pack_share(capacity), f"share long, fill long, members {MEMBERS}"))
        is_open = F.col("fill") < capacity - SLACK
        left = packed.where(is_open).count()
        fewer = max(-(-shares // FAN_IN), -(-left // (FAN_IN * TASK_ITEMS)))
        last = shares == 1 or (fewer >= shares and left > 0.99 * n)
        done.append((packed if last else packed.where(~is_open)).select("members"))
        if last:
            break
        n, shares = left, fewer
        open_items = packed.where(is_open).withColumn("share", F.col("share") % shares)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.union(more)
    return sequences.withColumn("sequence_id", F.monotonically_increasing_id()) \
        .select("sequence_id", F.inline("members")) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
