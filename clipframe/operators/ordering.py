"""Seeded orders and exact first-k selection without a per-group sort.

A window partitioned by language (or by class) puts a whole group into one task, and one
language may hold a third of all clips. These helpers rank inside hash-prefix buckets
instead: rows are counted per group and bucket, bucket offsets come from a window over
those small counts, and only the rows of one bucket share a task when they are numbered.
The result equals a plain ``row_number()`` over the group.
"""

from __future__ import annotations

from typing import Callable


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default seed of the repeatable shuffles and samples.
DEFAULT_SEED = 42
# Hex digits of the seeded hash used as a bucket: 16**3 = 4,096 buckets per group, so a group
# of three billion clips still ranks under a million rows per task.
DEFAULT_PREFIX_LEN = 3


def seeded_key(col, seed: int = DEFAULT_SEED) -> Column:
    """Lower-case hex MD5 of '<seed>:<value>', the repeatable shuffle key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null language is its own group).

    The keys travel as one struct value: struct equality treats null fields as equal, and
    the join stays a plain equi-join that Spark can hash-partition (a null-safe ``<=>``
    join instead hashes on coalesced keys and adds exchanges)."""
    r = right.withColumn("__jk", F.struct(*keys)).drop(*keys)
    return left.withColumn("__jk", F.struct(*keys)).join(r, "__jk", how).drop("__jk")


def flag_first_k(df: DataFrame, group_cols: list[str], quota: Callable[[DataFrame], DataFrame],
                 hex_key: str, tie_col: str, flag: str = "selected",
                 prefix_len: int = DEFAULT_PREFIX_LEN) -> DataFrame:
    """Add boolean ``flag``: the row is among the first q rows of its group in order of
    ``hex_key`` (a hex string) then ``tie_col``.

    ``quota`` maps the per-group counts (group columns and ``n``) to the group columns and
    ``quota``. Rows are read once: they are counted per group and hash bucket, the group
    sizes and quotas come from that small table, and rows are numbered only within their
    bucket, offset by the rows of the group's earlier buckets."""
    d = df.withColumn("__g", F.struct(*group_cols)).withColumn(
        "__bucket", F.substring(F.col(hex_key), 1, prefix_len))
    buckets = d.groupBy("__g", "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    sizes = buckets.groupBy("__g").agg(F.sum("__n").alias("n")).select(
        *[F.col(f"__g.{c}").alias(c) for c in group_cols], "n")
    quotas = quota(sizes).select(F.struct(*group_cols).alias("__g"), F.col("quota").alias("__quota"))
    before = Window.partitionBy("__g").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.join(quotas, "__g").select(
        "__g", "__bucket", "__quota", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    d = d.join(buckets, ["__g", "__bucket"])
    in_bucket = Window.partitionBy("__g", "__bucket").orderBy(hex_key, tie_col)
    d = d.withColumn(flag, (F.col("__before") + F.row_number().over(in_bucket)) <= F.col("__quota"))
    return d.drop("__g", "__bucket", "__before", "__quota")


def global_positions(df: DataFrame, hex_key: str, tie_col: str, out: str = "position",
                     prefix_len: int = DEFAULT_PREFIX_LEN) -> DataFrame:
    """Number all rows from 1 in (hex_key, tie_col) order without a single-task sort."""
    bucket = "__bucket"
    d = df.withColumn(bucket, F.substring(F.col(hex_key), 1, prefix_len))
    # At most 16**prefix_len rows: a proven bound, so the offsets may be broadcast.
    counts = d.groupBy(bucket).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    d = d.join(F.broadcast(counts.drop("__n")), bucket)
    in_bucket = Window.partitionBy(bucket).orderBy(hex_key, tie_col)
    d = d.withColumn(out, (F.col("__before") + F.row_number().over(in_bucket)).cast("bigint"))
    return d.drop(bucket, "__before")
