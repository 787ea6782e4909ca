"""Compare training runs on the clips they share, with the standard error of their AUC difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.functions.scores import predicted_class
from clipframe.functions.times import newest_first
from clipframe.operators.curves import running_sums
from clipframe.session import scratch_path
from clipframe.sources.manifest import write_and_read

PAIR = ["run_a", "run_b"]


def latest_scores(valid: DataFrame) -> DataFrame:
    """(run_id, audio_path, score, label): each run's latest score of a clip; ties go to the smallest
    score, then label."""
    first = F.min(F.struct(newest_first(valid, "scored_at"), F.col("confidence_score").alias("score"), "label")).alias("first")
    return valid.groupBy("run_id", "audio_path").agg(first).select("run_id", "audio_path", "first.score", "first.label")


def placements(shared: DataFrame) -> DataFrame:
    """(run_a, run_b, side, score, of_1, of_0): for every score on either side of a pair of runs, the share
    of label-0 clips scored lower (the placement of a label-1 clip) and of label-1 clips scored higher (that
    of a label-0 clip); ties count half."""
    sides = shared.select(*PAIR, "label", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"score_{side}").alias("score")) for side in "ab"])))
    counts = sides.groupBy(*PAIR, "side", "score").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    totals = shared.groupBy(*PAIR).agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n"))
    sums = running_sums(counts, [*PAIR, "side"], "score", ["pos", "neg"]).join(totals, PAIR)
    return sums.select(*PAIR, "side", "score", F.expr("try_divide(cum_neg - neg / 2, n)").alias("of_1"),
                       F.expr("try_divide(p - cum_pos + pos / 2, p)").alias("of_0"))


def compare_pairs(valid: DataFrame) -> DataFrame:
    """One row per two runs that share clips with equal labels: clips ``n``, those that only one run gets
    right, both AUCs on these clips, and DeLong's standard error of their difference.

    An AUC needs both classes, the standard error two clips of each; else they are null."""
    spark = valid.sparkSession
    scores = latest_scores(valid)
    a, b = (scores.select("audio_path", "label", F.col("run_id").alias(f"run_{x}"), F.col("score").alias(f"score_{x}"))
            for x in "ab")
    shared = write_and_read(spark, a.join(b, ["audio_path", "label"]).where("run_a < run_b"), scratch_path(spark, "shared-clips"))
    placed = placements(shared)
    rows = shared
    for x in "ab":
        side = placed.where(F.col("side") == x).select(*PAIR, F.col("score").alias(f"score_{x}"),
                                                       F.col("of_1").alias(f"of_1_{x}"), F.col("of_0").alias(f"of_0_{x}"))
        rows = rows.join(side, [*PAIR, f"score_{x}"])
    right = {x: predicted_class(f"score_{x}") == F.col("label") for x in "ab"}
    of_class = lambda k, value: F.when(F.col("label") == k, F.expr(value))
    out = rows.groupBy(*PAIR).agg(
        F.count("*").alias("n"), F.count_if(right["a"] & ~right["b"]).alias("only_a"), F.count_if(right["b"] & ~right["a"]).alias("only_b"),
        F.avg(of_class(1, "of_1_a")).alias("auc_a"), F.avg(of_class(1, "of_1_b")).alias("auc_b"),
        F.count_if(F.col("label") == 1).alias("p1"), F.count_if(F.col("label") == 0).alias("p0"),
        F.var_samp(of_class(1, "of_1_a - of_1_b")).alias("v1"), F.var_samp(of_class(0, "of_0_a - of_0_b")).alias("v0"))
    se = F.when((F.col("p1") > 1) & (F.col("p0") > 1), F.expr("sqrt(v1 / p1 + v0 / p0)"))
    return out.select(*PAIR, "n", "only_a", "only_b", "auc_a", "auc_b", se.alias("se"))
