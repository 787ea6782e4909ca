"""Running sums over distinct scores without a whole-run window.

A ROC or precision-recall curve needs cumulative counts in score order within each run.
A window partitioned by run sends the whole run to one task; here each run's score range
is cut into buckets, bucket totals are summed by a window over the (small) bucket table,
and only one bucket's scores share a task when the running sums are finished.

Scores of a trained model crowd near 0 and 1, so buckets are of equal width in log odds of the
place within the run's range: twice as fine for every halving of the distance to either end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Range buckets per run; the bucket table holds at most this many rows per run.
DEFAULT_BUCKETS = 16384
# Distance to either end of the range, as a share of it, below which scores share a bucket.
END = 1e-16


def score_bucket(value: Column, low: Column, high: Column, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket from 0 to ``n_buckets`` - 1 of a value between ``low`` and ``high``; it never falls as the value rises."""
    from_low, from_high = value - low, high - value
    odds = F.log((from_low + END * (high - low)) / (from_high + END * (high - low)))
    most = -math.log(END)
    share = (odds + most) / (2 * most)
    return F.when(low == high, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.least(F.floor(share * n_buckets), F.lit(n_buckets - 1)))).cast("int")


def running_sums(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                 descending: bool = False, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For a table with one row per (keys, order_col), add ``rank`` (1-based position in
    order) and ``cum_<v>`` (inclusive running sum) for every value column."""
    o = -F.col(order_col) if descending else F.col(order_col)
    # One struct-valued group key: null key values form their own group, and joins on it
    # stay plain equi-joins that share hash partitioning with the windows.
    d = df.withColumn("__o", o.cast("double")).withColumn("__g", F.struct(*keys))
    rng = d.groupBy("__g").agg(F.min("__o").alias("__lo"), F.max("__o").alias("__hi"))
    d = d.join(rng, "__g")
    d = d.withColumn("__b", score_bucket(F.col("__o"), F.col("__lo"), F.col("__hi"), n_buckets)).drop("__lo", "__hi")
    sums = d.groupBy("__g", "__b").agg(F.count(F.lit(1)).alias("__cnt"),
                                       *[F.sum(v).alias(f"__sum_{v}") for v in value_cols])
    before = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("__g", "__b",
                          F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__off_cnt"),
                          *[F.coalesce(F.sum(f"__sum_{v}").over(before), F.lit(0)).alias(f"__off_{v}")
                            for v in value_cols])
    d = d.join(offsets, ["__g", "__b"])
    upto = Window.partitionBy("__g", "__b").orderBy("__o").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("rank", (F.col("__off_cnt") + F.count(F.lit(1)).over(upto)).cast("bigint"))
    for v in value_cols:
        d = d.withColumn(f"cum_{v}", F.col(f"__off_{v}") + F.sum(v).over(upto))
    return d.drop("__o", "__g", "__b", "__off_cnt", *[f"__off_{v}" for v in value_cols])
