"""Write tokenised documents as binary shards in a fixed random training order.

Token streams are cut into sequences of equal length. A keyed Feistel permutation, walked on
until it falls inside the range, gives every sequence its slot in the global order without any
shuffling table. Each shard holds a range of slots at a fixed stride, so a training job reads
sequentially, and resumes at any slot by seeking.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from clipframe.llm.tokens import default_vocabulary, token_ids
from clipframe.llm.words import id_and_text, slices
from clipframe.session import scratch_path

END_ID = 50256
ROUNDS = 6


def feistel_slots(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slot of every index below ``size``: a permutation of range(size) that depends on the key."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & low
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(64 - half))
        return left << np.uint64(half) | right

    slots = permute(index.astype(np.uint64))
    while (outside := slots >= size).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, length: int, vocabulary: str) -> DataFrame:
    """(task, number, doc_ids, n_tokens, tokens): the token stream of each task's documents, every
    document closed by an end id, cut into sequences of ``length`` 16-bit ids. Only a
    task's last sequence is filled up with end ids."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        rest, rest_docs = np.empty(0, "<u2"), np.empty(0, np.int64)

        def cut(tokens: np.ndarray, owners: np.ndarray, n: int) -> pa.RecordBatch:
            rows = [(tokens[i:i + length], np.unique(owners[i:i + length])) for i in range(0, n * length, length)]
            return pa.RecordBatch.from_arrays([
                pa.array([task] * n, pa.int64()), pa.array(range(number, number + n), pa.int64()),
                pa.array([ids[ids >= 0] for _, ids in rows], pa.list_(pa.int64())),
                pa.array([len(t) for t, _ in rows], pa.int32()),
                pa.array([np.pad(t, (0, length - len(t)), constant_values=END_ID).tobytes() for t, _ in rows],
                         pa.binary())], ["task", "number", "doc_ids", "n_tokens", "tokens"])

        for part in slices(batches):
            ids = [np.append(token_ids(t or "", vocabulary), END_ID).astype("<u2")
                   for t in part.column("text").to_pylist()]
            owners = np.repeat(part.column("doc_id").fill_null(-1).to_numpy(), [len(i) for i in ids])
            tokens, owners = np.concatenate([rest, *ids]), np.concatenate([rest_docs, owners])
            n = len(tokens) // length
            yield cut(tokens, owners, n)
            number, rest, rest_docs = number + n, tokens[n * length:], owners[n * length:]
        if len(rest):
            yield cut(rest, rest_docs, 1)

    return id_and_text(docs).mapInArrow(emit, "task long, number long, doc_ids array<long>, n_tokens int, tokens binary")


def write_training_order(docs: DataFrame, folder: str | None = None, length: int = 2048,
                         shard_sequences: int = 4096, key: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Tokenise documents and write them as shards in training order.

    Reads ``doc_id`` and ``text``. Shard files in ``folder`` (a new one in the shared work folder by
    default) hold ``shard_sequences`` sequences of ``length`` little-endian unsigned 16-bit ids each.
    Returns one row per sequence: slot, shard, byte_offset, n_tokens (without filling), ids_crc32 (of
    all its bytes in the file) and doc_ids, the documents in it. Null and empty texts are an end id
    alone; documents without doc_id are written but not listed. An empty table writes nothing."""
    spark = docs.sparkSession
    folder = (folder or scratch_path(spark, "shards")).rstrip("/")
    path = scratch_path(spark, "token-sequences")
    token_sequences(docs, length, vocabulary or default_vocabulary()) \
        .write.option("parquet.compression.codec.zstd.level", 6).parquet(path, compression="zstd")
    sequences = spark.read.parquet(path)
    per_task = sequences.groupBy("task").count()
    total = per_task.agg(F.sum("count")).first()[0] or 0
    # one row per writing task, numbered from the tasks before it
    first = per_task.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress  # for the shuffle
        for batch in batches:
            slots = feistel_slots(batch.column("position").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), *batch.columns[1:3], pa.array(map(pack, batch.column("tokens").to_pylist()), pa.binary())],
                                             ["slot", "doc_ids", "n_tokens", "tokens"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
            else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        unpack, file, name, draft = zstandard.ZstdDecompressor(), None, "", ""

        def close() -> None:
            if file:
                file.close()
                store.move(draft, f"{root}/{name}")

        for batch in batches:
            slots, checks = batch.column("slot").to_numpy(), []
            for slot, packed in zip(slots, batch.column("tokens")):
                shard = f"shard-{slot // shard_sequences:06d}.bin"
                if shard != name:
                    close()
                    # a shard appears under its name only once it is whole
                    name, draft = shard, f"{root}/.{shard}-{uuid.uuid4().hex}"
                    file = store.open_output_stream(draft)
                data = unpack.decompress(packed.as_py())
                file.write(data)
                checks.append(zlib.crc32(data))
            yield pa.RecordBatch.from_arrays([
                pa.array(slots), pa.array([f"shard-{s // shard_sequences:06d}.bin" for s in slots], pa.string()),
                pa.array(slots % shard_sequences * (2 * length)), batch.column("n_tokens"),
                pa.array(checks, pa.int64()), batch.column("doc_ids")],
                ["slot", "shard", "byte_offset", "n_tokens", "ids_crc32", "doc_ids"])
        close()

    # tasks are as many as the input's splits, so their first positions stay small
    placed = sequences.join(F.broadcast(first), "task") \
        .select((F.col("first") + F.col("number")).alias("position"), "doc_ids", "n_tokens", "tokens") \
        .mapInArrow(place, "slot long, doc_ids array<long>, n_tokens int, tokens binary")
    shard = (F.col("slot") / shard_sequences).cast("int")
    listing = scratch_path(spark, "shard-listing")
    placed.repartitionById(max(1, -(-total // shard_sequences)), shard).sortWithinPartitions("slot").mapInArrow(
        write, "slot long, shard string, byte_offset long, n_tokens int, ids_crc32 long, doc_ids array<long>") \
        .write.parquet(listing)
    return spark.read.parquet(listing)


def read_sequences(folder: str, slot: int, n: int, length: int = 2048, shard_sequences: int = 4096) -> np.ndarray:
    """Up to ``n`` sequences from ``slot`` on, without reading what lies before them."""
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
        else (fs.LocalFileSystem(), folder)
    found = []
    while n > 0:
        shard, at = divmod(slot, shard_sequences)
        path = f"{root.rstrip('/')}/shard-{shard:06d}.bin"
        if store.get_file_info(path).type != fs.FileType.File:
            break
        with store.open_input_file(path) as file:
            file.seek(at * 2 * length)
            data = np.frombuffer(file.read(min(n, shard_sequences - at) * 2 * length), "<u2").reshape(-1, length)
        if not len(data):
            break
        found.append(data)
        slot, n = slot + len(data), n - len(data)
    return np.concatenate(found) if found else np.empty((0, length), "<u2")
