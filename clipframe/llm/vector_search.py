"""Nearest vectors by inner product, found through one-bit codes.

Every vector is turned by one random rotation and reduced to the signs of its components. The
inner product with a query is then estimated from the packed bits and two stored correction
scalars, with a known error bound. Only vectors whose estimate could still reach the query's
nearest ones are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

QUERY_BLOCK = 256
VECTOR_VALUES = 1 << 20  # components of all vectors in a block
ERROR_FACTOR = 3.0

INDEX_SCHEMA = "vec_id long, own long, vector binary, bits binary, norm double, alignment double"


def random_rotation(dim: int, seed: int = 0) -> np.ndarray:
    """Orthogonal matrix drawn evenly from all rotations."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def usable(vector: Column) -> Column:
    """Not null, without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def code_vectors(vectors: DataFrame, dim: int, seed: int = 0) -> DataFrame:
    """Index rows of (vec_id, own, embedding): the vector, its packed signs after the rotation, its
    length, and the cosine between the rotated vector and its signs."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = random_rotation(dim, seed)
        for batch in batches:
            x = batch.column("embedding").flatten().to_numpy().reshape(-1, dim)
            turned = x @ rotation
            norm = np.sqrt((x * x).sum(axis=1))
            alignment = np.abs(turned).sum(axis=1) / (norm * np.sqrt(dim))
            rows = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("own"), rows(x), rows(np.packbits(turned > 0, axis=1)), pa.array(norm),
                 pa.array(alignment)], ["vec_id", "own", "vector", "bits", "norm", "alignment"])

    return vectors.mapInArrow(emit, INDEX_SCHEMA)


def search_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 signs: np.ndarray, norm: np.ndarray, alignment: np.ndarray, rotation: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index of the query, vector id, score) of each query's k nearest vectors of one block, itself excluded."""
    dim = vectors.shape[1]
    estimate = (queries @ rotation) @ signs.T * (norm / (alignment * np.sqrt(dim)))
    spread = norm * np.sqrt(np.maximum(0, 1 / alignment ** 2 - 1) / max(1, dim - 1))
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    itself = rows == query_rows[:, None]
    estimate[itself] = -np.inf
    reachable = estimate + ERROR_FACTOR * lengths[:, None] * spread
    found = []
    for i, query in enumerate(queries):
        n_others = len(ids) - np.count_nonzero(itself[i])
        if not n_others:
            continue
        close = np.flatnonzero(~itself[i])
        if n_others > k:
            rounding = 1e-12 * lengths[i] * norm.max()
            best = np.argpartition(-estimate[i], k - 1)[:k]
            close = np.flatnonzero(reachable[i] >= (vectors[best] @ query).min() - rounding)
            quick = vectors[close] @ query
            close = close[quick >= -np.partition(-quick, k - 1)[k - 1] - rounding]
        score = (vectors[close] * query).sum(axis=1)  # equal vectors get equal scores
        top = np.lexsort((ids[close], -score))[:k]
        found.append((np.full(len(top), i), ids[close][top], score[top]))
    columns = zip(*found) if found else [[np.empty(0, np.int64)]] * 2 + [[np.empty(0)]]
    return tuple(np.concatenate(c) for c in columns)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, seed: int = 0) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Reads ``vec_id`` and ``embedding`` (equally long arrays); returns query_id, rank from 1, vec_id
    and score, the inner product in double precision, larger scores first and ties to the smaller
    vec_id. A query with fewer than ``k`` candidates gets all of them. Vectors that are null, zero or
    hold null or non-finite components take no part, nor do rows without vec_id. Vectors of different
    lengths are searched apart. Rows that share a vec_id are told apart by their vectors: each is a query
    of its own and a candidate of the others; a query that repeats a row exactly is answered once.

    Queries and vectors are packed into blocks of bounded size; each block of vectors meets every
    block of queries, so no task holds more than one block of either."""
    usable_rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
                                 F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))) \
        .withColumn("own", F.xxhash64("vec_id", "embedding"))
    sizes = usable_rows.groupBy(F.size("embedding").alias("dim")) \
        .agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries")).orderBy("dim").collect()
    found = [_nearest_of_length(usable_rows.where(F.size("embedding") == s["dim"]), s["dim"], s["n"], s["queries"], k, seed)
             for s in sizes or [{"dim": 1, "n": 0, "queries": 0}]]
    return reduce(DataFrame.union, found)


def _nearest_of_length(own: DataFrame, dim: int, n: int, n_queries: int, k: int, seed: int) -> DataFrame:
    n_vector_blocks, n_query_blocks = n * dim // VECTOR_VALUES + 1, n_queries // QUERY_BLOCK + 1

    block = lambda blocks: F.pmod("own", F.lit(blocks))
    codes = code_vectors(own.select("vec_id", "own", "embedding"), dim, seed) \
        .groupBy(block(n_vector_blocks).alias("vector_block")) \
        .agg(F.collect_list(F.struct("vec_id", "own", "vector", "bits", "norm", "alignment")).alias("vectors"))
    queries = own.where("is_query").dropDuplicates(["vec_id", "own"]).groupBy(block(n_query_blocks).alias("query_block")) \
        .agg(F.collect_list(F.struct("vec_id", "own", "embedding")).alias("queries")) \
        .withColumn("vector_block", F.explode(F.sequence(F.lit(0), F.lit(n_vector_blocks - 1)).cast("array<long>")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = random_rotation(dim, seed)
        matrix = lambda a, kind, width: np.frombuffer(b"".join(a.to_pylist()), kind).reshape(-1, width)
        for batch in batches:
            for i in range(batch.num_rows):
                q, v = batch.column("queries")[i].values, batch.column("vectors")[i].values
                signs = np.unpackbits(matrix(v.field("bits"), np.uint8, (dim + 7) // 8), axis=1, count=dim)
                query, *columns = search_block(
                    q.field("embedding").flatten().to_numpy().reshape(-1, dim), q.field("own").to_numpy(),
                    matrix(v.field("vector"), np.float64, dim), v.field("vec_id").to_numpy(), v.field("own").to_numpy(), signs * 2.0 - 1,
                    v.field("norm").to_numpy(), v.field("alignment").to_numpy(), rotation, k)
                yield pa.RecordBatch.from_arrays(
                    [q.field(c).take(pa.array(query)) for c in ("vec_id", "own")] + list(map(pa.array, columns)),
                    ["query_id", "own", "vec_id", "score"])

    near = queries.join(codes, "vector_block").select("queries", "vectors") \
        .mapInArrow(emit, "query_id long, own long, vec_id long, score double")
    order = Window.partitionBy("query_id", "own").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
