"""Isotonic regression of labels on scores: the closest fit that never reverses two scores.

Neighbouring scores whose label shares fall are pooled until shares only rise. Pooling each range of
scores first and then the pooled blocks of all ranges gives the same fit as pooling a run at once. Blocks
have different shares of whole numbers, so m rows leave at most about m^(2/3) of them, and only these
meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.operators.metrics import score_counts
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read


def pool(positives: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block number and label share of every entry once shares rise from block to block."""
    blocks: list[tuple[int, int, int]] = []  # first entry, positives, rows
    for first, (p, n) in enumerate(zip(positives.tolist(), rows.tolist())):
        while blocks and blocks[-1][1] * n >= p * blocks[-1][2]:
            first, before, more = blocks.pop()
            p, n = p + before, n + more
        blocks.append((first, p, n))
    starts, p, n = np.array(blocks, dtype=np.int64).reshape(-1, 3).T
    sizes = np.diff(np.append(starts, len(rows)))
    return np.repeat(np.arange(len(starts)), sizes), np.repeat(p / np.maximum(n, 1), sizes)


def _pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Block numbers of one task's scores, which are sorted by run and score."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    run = rows["run"].to_numpy()
    cuts = [0, *(np.flatnonzero(run[1:] != run[:-1]) + 1), len(run)]
    blocks = np.concatenate([pool(rows["pos"].to_numpy()[a:b], rows["n"].to_numpy()[a:b])[0] for a, b in zip(cuts, cuts[1:])])
    task = pa.array(np.full(len(run), TaskContext.get().partitionId(), np.int32))
    yield from rows.append_column("range", task).append_column("block", pa.array(blocks)).to_batches()


def _pool_blocks(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by([("range", "ascending"), ("block", "ascending")])
    share = pool(blocks["pos"].to_numpy(), blocks["n"].to_numpy())[1]
    return blocks.select(["run", "range", "block"]).append_column("calibrated", pa.array(share))


def isotonic_scores(valid: DataFrame, run: str = "run_id", score: str = "confidence_score", label: str = "label") -> DataFrame:
    """One row per run and distinct score: its rows ``n``, and ``calibrated``, the isotonic regression of
    the 0/1 label on the score. ``run`` must be a whole number."""
    spark = valid.sparkSession
    counts = score_counts(valid, [run], score, label) \
        .select(F.col(run).cast("long").alias("run"), F.col("s").alias("score"), "pos", (F.col("pos") + F.col("neg")).alias("n"))
    # ranges of about equal numbers of scores, however the scores crowd; stored, so they are drawn once
    pooled = counts.repartitionByRange("run", "score").sortWithinPartitions("run", "score").mapInArrow(
        _pool_range, "run long, score double, pos long, n long, range int, block long")
    pooled = write_and_read(spark, pooled, scratch_path(spark, "pooled-scores"))
    blocks = pooled.groupBy("run", "range", "block").agg(F.sum("pos").alias("pos"), F.sum("n").alias("n"))
    shares = blocks.groupBy("run").applyInArrow(_pool_blocks, "run long, range int, block long, calibrated double")
    return pooled.join(shares, ["run", "range", "block"]).select(
        F.col("run").alias(run), F.col("score").alias(score), "n", "calibrated")
