"""Most similar item of every query, by inner product of unit vectors, without comparing all pairs.

A bounded number of items serve as landmarks; every other item belongs to the cell of the landmark it is
most like. A query is compared with its own cell first. How far a cell reaches from its landmark bounds the
similarity that it can offer, so the query visits only those other cells that could beat its match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read

# Rows of one cell that meet in a task, on either side. Larger cells are dealt into blocks.
BLOCK = 50_000
MATCH = "query string, item string, similarity double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _with_cells(vectors: DataFrame, landmarks: np.ndarray) -> DataFrame:
    """(id, vector, cell, likeness): each row's most similar landmark."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likeness = _matrix(batch["vector"], landmarks.shape[1]) @ landmarks.T
            yield batch.append_column("cell", pa.array(likeness.argmax(axis=1).astype(np.int32))) \
                .append_column("likeness", pa.array(likeness.max(axis=1)))
    return vectors.select("id", "vector").mapInArrow(emit, "id string, vector array<double>, cell int, likeness double")


def _cells_worth_a_visit(matched: DataFrame, landmarks: np.ndarray, reach: np.ndarray, tolerance: float) -> DataFrame:
    """(id, vector, cell): cells that may hold an item more than ``tolerance`` above the query's match.
    ``reach`` is the largest angle between a cell's landmark and its items."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], landmarks.shape[1])
            angle = np.arccos(np.clip(vectors @ landmarks.T, -1, 1))
            best = np.cos(np.maximum(angle - reach, 0))
            best[np.arange(len(best)), batch["cell"].to_numpy()] = -2  # seen
            best[~vectors.any(axis=1)] = -2  # a zero vector is equally unlike everything
            row, cell = np.nonzero(best > batch["similarity"].to_numpy()[:, None] + tolerance)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row)),
                                              pa.array(cell.astype(np.int32))], ["id", "vector", "cell"])
    return matched.select("id", "vector", "cell", "similarity").mapInArrow(emit, "id string, vector array<double>, cell int")


def _best_in_cells(queries: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Every query's most similar item of each cell (and block of items) that it visits."""
    sizes = queries.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")).join(
        items.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("item_blocks")), "cell")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = lambda name, blocks: (F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int") if name == own else
                                      F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))).alias(name)
        return rows.join(sizes, "cell").select("cell", "id", "vector", block(own, f"{own}_blocks"), f"{other}_blocks") \
            .select("cell", "id", "vector", own, block(other, f"{other}_blocks"))

    def match(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            return pa.table({"query": pa.array([], pa.string()), "item": pa.array([], pa.string()),
                             "similarity": pa.array([], pa.float64())})
        wanted, stored = (_matrix(t["vector"].combine_chunks(), width) for t in (asked, held))
        at, best = np.empty(len(wanted), np.int64), np.empty(len(wanted))
        step = max(1, (1 << 22) // len(stored))
        for a in range(0, len(wanted), step):
            products = wanted[a:a + step] @ stored.T
            at[a:a + step], best[a:a + step] = products.argmax(axis=1), products.max(axis=1)
        return pa.table({"query": asked["id"], "item": held["id"].take(pa.array(at)), "similarity": best})

    key = ["cell", "query", "item"]
    return dealt(queries, "query", "item").groupBy(*key).cogroup(dealt(items, "item", "query").groupBy(*key)) \
        .applyInArrow(match, MATCH)


def most_similar(queries: DataFrame, items: DataFrame, tolerance: float = 0.01, most_landmarks: int = 4096) -> DataFrame:
    """(query, item, similarity): for every query an item at most ``tolerance`` less similar than the most
    similar one, with their exact inner product.

    Both tables have a string ``id`` and a ``vector`` of one common width and of length one (or zero).
    Without items there are no rows. Equal vectors stand for one another, so a crowd of copies adds no work."""
    spark = items.sparkSession
    items = write_and_read(spark, items.groupBy("vector").agg(F.min("id").alias("id")), scratch_path(spark, "items"))
    wanted = min(most_landmarks, int(np.ceil(np.sqrt(items.count()))))
    chosen = items.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()
    if not chosen:
        return spark.createDataFrame([], MATCH)
    landmarks = np.array([r["vector"] for r in chosen], dtype=np.float64)
    width = landmarks.shape[1]
    items = write_and_read(spark, _with_cells(items, landmarks), scratch_path(spark, "cells"))
    reach = np.zeros(len(landmarks))
    for r in items.groupBy("cell").agg(F.min("likeness").alias("least")).collect():  # a row per landmark
        reach[r["cell"]] = np.arccos(np.clip(r["least"], -1, 1))
    queries = write_and_read(spark, _with_cells(queries, landmarks), scratch_path(spark, "queries"))
    first = write_and_read(spark, _best_in_cells(queries, items, width), scratch_path(spark, "matches"))
    best = F.max_by(F.struct("item", "similarity"), "similarity").alias("best")
    matched = queries.join(first.groupBy("query").agg(best), queries["id"] == F.col("query")) \
        .select("id", "vector", "cell", "best.similarity")
    visits = write_and_read(spark, _cells_worth_a_visit(matched, landmarks, reach, tolerance), scratch_path(spark, "visits"))
    return first.union(_best_in_cells(visits, items, width)).groupBy("query").agg(best).select("query", "best.*")
