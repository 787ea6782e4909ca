"""Seeded, exact per-language splits and class balancing.

Every rule here sends "the first q clips" of a language-and-class stratum somewhere, in
the seeded hash order of ``shuffle_order``. Counts are exact (unlike ``sampleBy`` or
``randomSplit``), independent of partitioning, and computed with bucketed ranking so a
dominant language never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipframe.operators.ordering import DEFAULT_SEED, flag_first_k, global_positions, seeded_key

# Share of a language that each class may send to training.
DEFAULT_TRAIN_FRACTION = 0.25
_HEX = "__order_hex"


def _ceil_fraction(fraction: float, n: Column) -> Column:
    # Rounding first keeps exact products (0.25 * 8 = 2) from ceiling up through float noise.
    return F.ceil(F.round(F.lit(fraction) * n, 9)).cast("bigint")


def _floor_fraction(fraction: float, n: Column) -> Column:
    return F.floor(F.round(F.lit(fraction) * n, 9)).cast("bigint")


def shuffle_order(clips: DataFrame, key: str = "audio_url", seed: int = DEFAULT_SEED) -> DataFrame:
    """Number clips from 1 in seeded hash order (then by key); independent of input order."""
    d = clips.withColumn(_HEX, seeded_key(key, seed))
    return global_positions(d, _HEX, key, "position").drop(_HEX)


def stratum_counts(clips: DataFrame, group: str = "language", label: str = "label") -> DataFrame:
    """Clips per group and class with the group total (one small row per stratum)."""
    counts = clips.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"))
    return with_group_total(counts, group)


def with_group_total(counts: DataFrame, group: str) -> DataFrame:
    """Add the group total to a table of per-class counts (a window over the small table)."""
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy(group)))


def split_quotas(clips: DataFrame, group: str = "language", label: str = "label",
                 fraction: float = DEFAULT_TRAIN_FRACTION) -> DataFrame:
    """Per group and class: total, n, k = ceil(fraction * total) and train_quota = min(n, k)."""
    d = stratum_counts(clips, group, label).withColumn("k", _ceil_fraction(fraction, F.col("total")))
    return d.select(group, label, "total", "n", "k", F.least("n", "k").alias("train_quota"))


def _split_by_quota(clips: DataFrame, strata: list[str], quota, key: str, seed: int,
                    out: str = "split") -> DataFrame:
    d = clips.withColumn(_HEX, seeded_key(key, seed))
    d = flag_first_k(d, strata, quota, _HEX, key, "__train")
    return (d.withColumn(out, F.when(F.col("__train"), "train").otherwise("test"))
            .drop(_HEX, "__train"))


def fair_split(clips: DataFrame, group: str = "language", label: str = "label",
               key: str = "audio_url", fraction: float = DEFAULT_TRAIN_FRACTION,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Per group of T clips, each class sends its first min(n, ceil(fraction * T)) clips
    in seeded order to 'train' and the rest to 'test'. A class no larger than the quota
    has no test rows."""
    def quota(counts: DataFrame) -> DataFrame:
        c = with_group_total(counts, group)
        return c.withColumn("quota", F.least(F.col("n"), _ceil_fraction(fraction, F.col("total"))))
    return _split_by_quota(clips, [group, label], quota, key, seed)


def balanced_split(clips: DataFrame, group: str = "language", label: str = "label",
                   key: str = "audio_url", fraction: float = DEFAULT_TRAIN_FRACTION,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on equal class counts per group: q = m (the minority size, 0 if a class is
    absent) when m < fraction * T, else floor(fraction * T); min(q, n) per class."""
    def quota(counts: DataFrame) -> DataFrame:
        c = with_group_total(counts, group)
        per_group = Window.partitionBy(group)
        m = F.when(F.count(F.lit(1)).over(per_group) < 2, F.lit(0)).otherwise(F.min("n").over(per_group))
        q = F.when(m < F.lit(fraction) * F.col("total"), m).otherwise(
            _floor_fraction(fraction, F.col("total")))
        return c.withColumn("quota", F.least(F.col("n"), q).cast("bigint"))
    return _split_by_quota(clips, [group, label], quota, key, seed)


def undersample(clips: DataFrame, group: str = "language", label: str = "label",
                key: str = "audio_url", fraction: float = DEFAULT_TRAIN_FRACTION,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep floor(fraction * M) of the majority class (label 1 on equal sizes) and the whole
    minority when m < fraction * M, else floor(fraction * m) of it."""
    def quota(counts: DataFrame) -> DataFrame:
        c = with_group_total(counts, group)
        n_other = F.col("total") - F.col("n")
        is_major = (F.col("n") > n_other) | ((F.col("n") == n_other) & (F.col(label) == 1))
        major_size = F.when(is_major, F.col("n")).otherwise(n_other)
        q = F.when(is_major, _floor_fraction(fraction, F.col("n"))).when(
            F.col("n") < F.lit(fraction) * major_size, F.col("n")).otherwise(
            _floor_fraction(fraction, F.col("n")))
        return c.withColumn("quota", q.cast("bigint"))
    kept = _split_by_quota(clips, [group, label], quota, key, seed)
    return kept.filter(F.col("split") == "train").drop("split")


def stratified_split(clips: DataFrame, label: str = "label", key: str = "audio_url",
                     test_fraction: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split by class alone: the first floor(n * (1 - test_fraction)) of each class train."""
    def quota(counts: DataFrame) -> DataFrame:
        return counts.withColumn("quota", _floor_fraction(1.0 - test_fraction, F.col("n")))
    return _split_by_quota(clips, [label], quota, key, seed)


def head_clips(split: DataFrame, n: int = 15, key: str = "audio_url", seed: int = DEFAULT_SEED,
               which: str = "test") -> DataFrame:
    """First ``n`` clips of one split in seeded order, numbered from 1 (a top-n report)."""
    d = (split.filter(F.col("split") == which).withColumn(_HEX, seeded_key(key, seed))
         .orderBy(_HEX, key).limit(n))
    pos = F.row_number().over(Window.orderBy(_HEX, key)).cast("int")
    return d.withColumn("position", pos).drop(_HEX)


def split_summary(split: DataFrame, group: str = "language", label: str = "label") -> DataFrame:
    """Rows, classes and distinct groups (null counted once) per split."""
    return (split.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(label) == 1).alias("native"),
                 F.count_if(F.col(label) == 0).alias("non_native"),
                 (F.countDistinct(group) + F.max(F.col(group).isNull().cast("int"))).cast("bigint")
                 .alias("languages")))


def check_partition(clips: DataFrame, split: DataFrame, key: str = "audio_url") -> DataFrame:
    """One row proving the split is a partition of the clips: ``missing``, ``extra``,
    ``repeated`` and ``bad_split_values`` are all zero for a correct split."""
    per_key = split.groupBy(key).agg(F.count(F.lit(1)).alias("__copies"),
                                     F.count_if(~F.col("split").isin("train", "test")).alias("__bad"))
    both = clips.select(key, F.lit(True).alias("__in")).join(per_key, key, "full_outer")
    return both.agg(
        F.count_if(F.col("__in")).alias("clips"),
        F.count_if(F.col("__in").isNull()).alias("extra"),
        F.count_if(F.col("__copies").isNull()).alias("missing"),
        F.count_if(F.col("__copies") > 1).alias("repeated"),
        F.coalesce(F.sum("__bad"), F.lit(0)).alias("bad_split_values"))
