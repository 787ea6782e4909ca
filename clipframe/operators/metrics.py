"""Evaluation of scored clips: confusion counts, headline metrics, curves and tables.

Every metric reads a scored table (one row per clip and run) and returns a small table,
grouped by ``keys`` (a run, or a run and a language). Nothing per clip is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from clipframe.functions.labels import CLASS_NAMES, label_name
from clipframe.functions.scores import (DEFAULT_THRESHOLD, predicted_class, safe_ratio,
                                        usable_score)
from clipframe.operators.curves import running_sums
from clipframe.operators.ordering import join_on

SCORE = "confidence_score"
LABEL = "label"
# Probabilities are clipped to [EPS, 1 - EPS] before taking logs.
LOG_LOSS_EPS = 1e-15


def usable_rows(scored: DataFrame, score: str = SCORE,
                observation: Observation | None = None) -> DataFrame:
    """Distinct rows (exact repeats once) whose score is present and not NaN."""
    d = scored.dropDuplicates()
    if observation is not None:
        d = d.observe(observation, F.count_if(~usable_score(score)).alias("rejected_scores"))
    return d.filter(usable_score(score))


def classify(scored: DataFrame, score: str = SCORE, threshold: float = DEFAULT_THRESHOLD,
             out: str = "predicted") -> DataFrame:
    return scored.withColumn(out, predicted_class(score, threshold))


def _cells(score: str, label: str, threshold: float) -> list[Column]:
    pred = predicted_class(score, threshold)
    y = F.col(label)
    return [F.count_if((y == 0) & (pred == 0)).alias("tn"),
            F.count_if((y == 0) & (pred == 1)).alias("fp"),
            F.count_if((y == 1) & (pred == 0)).alias("fn"),
            F.count_if((y == 1) & (pred == 1)).alias("tp")]


def confusion_counts(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per group with n, tn, fp, fn and tp (a single partial-aggregating pass)."""
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *_cells(score, label, threshold))


def confusion_from_score_counts(sc: DataFrame, keys: list[str],
                                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The same n, tn, fp, fn, tp from a table of positives and negatives per distinct score."""
    hit = F.col("s") >= F.lit(threshold)
    zero = F.lit(0)
    return sc.groupBy(*keys).agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(zero)).cast("bigint").alias("tn"),
        F.sum(F.when(hit, F.col("neg")).otherwise(zero)).cast("bigint").alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(zero)).cast("bigint").alias("fn"),
        F.sum(F.when(hit, F.col("pos")).otherwise(zero)).cast("bigint").alias("tp"))


def confusion_long(valid: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Four rows per group, one per (true_class, predicted_class), zeros kept."""
    return confusion_cells(confusion_counts(valid, keys, **kw), keys)


def confusion_cells(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Four rows per group from a table of n, tn, fp, fn, tp."""
    cells = F.array(*[F.struct(F.lit(t).alias("true_class"), F.lit(p).alias("predicted_class"),
                               F.col(c).alias("n"))
                      for t, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return wide.select(*keys, F.inline(cells))


def _headline(tn, fp, fn, tp, n) -> list[Column]:
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return [safe_ratio(tp + tn, n).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), safe_ratio(2 * precision * recall, precision + recall).alias("f1")]


def binary_metrics(valid: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Accuracy, precision, recall and F1 of class 1; zero denominators give 0."""
    return headline_metrics(confusion_counts(valid, keys, **kw), keys)


def headline_metrics(c: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, precision, recall and F1 from a table of n, tn, fp, fn, tp."""
    return c.select(*keys, "n", *_headline(*[F.col(x) for x in ("tn", "fp", "fn", "tp", "n")]))


def classification_report(valid: DataFrame, keys: list[str], **kw) -> DataFrame:
    """Per class precision/recall/F1/support, then accuracy, macro and weighted averages."""
    return report_from_confusion(confusion_counts(valid, keys, **kw), keys)


def report_from_confusion(c: DataFrame, keys: list[str]) -> DataFrame:
    """The five report rows per group from a table of n, tn, fp, fn, tp."""
    tn, fp, fn, tp, n = [F.col(x) for x in ("tn", "fp", "fn", "tp", "n")]
    p0, r0, s0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), tn + fp
    p1, r1, s1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), tp + fn
    f0, f1 = safe_ratio(2 * p0 * r0, p0 + r0), safe_ratio(2 * p1 * r1, p1 + r1)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("bigint").alias("support"))

    rows = F.array(
        row(CLASS_NAMES[0], p0, r0, f0, s0),
        row(CLASS_NAMES[1], p1, r1, f1, s1),
        row("accuracy", F.lit(None), F.lit(None), safe_ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", safe_ratio(p0 * s0 + p1 * s1, n), safe_ratio(r0 * s0 + r1 * s1, n),
            safe_ratio(f0 * s0 + f1 * s1, n), n),
    )
    return c.select(*keys, F.inline(rows))


def accuracy_by_group(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    correct = F.count_if(predicted_class(score, threshold) == F.col(label))
    return (valid.groupBy(*keys).agg(correct.alias("correct"), F.count(F.lit(1)).alias("total"))
            .withColumn("accuracy", F.col("correct") / F.col("total")))


def log_loss(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    p = F.least(F.greatest(F.col(score), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col(label).cast("double")
    loss = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def log_loss_from_score_counts(sc: DataFrame, keys: list[str]) -> DataFrame:
    """Mean cross-entropy from positives and negatives per distinct score."""
    p = F.least(F.greatest(F.col("s"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    total = F.col("pos") * -F.log(p) + F.col("neg") * -F.log(F.lit(1.0) - p)
    agg = sc.groupBy(*keys).agg(F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
                                F.sum(total).alias("__loss"))
    return agg.select(*keys, "n", (F.col("__loss") / F.col("n")).alias("loss"))


def logit_loss(df: DataFrame, keys: list[str], logit: str = "logit", label: str = LABEL) -> DataFrame:
    """Mean binary cross-entropy computed from logits in the overflow-free form
    max(z, 0) - z y + log(1 + exp(-|z|)), as a training loop reports it."""
    z, y = F.col(logit), F.col(label).cast("double")
    loss = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))


def score_counts(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Positives and negatives per distinct score (the only input the curves need)."""
    return valid.groupBy(*keys, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def roc_auc(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Exact AUC: positive-negative pairs ranked correctly plus half the ties, over P * N."""
    return auc_from_score_counts(score_counts(valid, keys, score, label), keys)


def auc_from_score_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Exact AUC from positives and negatives per distinct score."""
    sc = running_sums(counts, keys, "s", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    contrib = F.col("pos") * below + F.lit(0.5) * F.col("pos") * F.col("neg")
    agg = sc.groupBy(*keys).agg(F.sum("pos").cast("bigint").alias("positives"),
                                F.sum("neg").cast("bigint").alias("negatives"),
                                F.sum(contrib.cast("double")).alias("__num"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("__num") / pairs)
    return agg.select(*keys, "positives", "negatives", auc.alias("auc"))


def _descending_points(sc: DataFrame, keys: list[str]) -> DataFrame:
    return running_sums(sc, keys, "s", ["pos", "neg"], descending=True)


def _rate(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is 0 (a rate of an absent class)."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


def roc_curve(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """(fpr, tpr) at each distinct score, descending, with collinear interior points
    dropped and (0, 0) prepended as point 0."""
    return roc_from_score_counts(score_counts(valid, keys, score, label), keys)


def roc_from_score_counts(sc: DataFrame, keys: list[str]) -> DataFrame:
    """The ROC curve from positives and negatives per distinct score."""
    pts = _descending_points(sc, keys)
    totals = pts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                    F.count(F.lit(1)).alias("m"))
    nxt = pts.select(*keys, (F.col("rank") - 1).alias("rank"),
                     F.col("pos").alias("__next_pos"), F.col("neg").alias("__next_neg"))
    pts = join_on(join_on(pts, totals, keys), nxt, keys + ["rank"], "left")
    collinear = ((F.col("rank") > 1) & (F.col("rank") < F.col("m"))
                 & (F.col("__next_neg") == F.col("neg")) & (F.col("__next_pos") == F.col("pos")))
    kept = pts.filter(~collinear).withColumn("__one", F.lit(1))
    kept = running_sums(kept.drop("rank"), keys, "s", ["__one"], descending=True)
    curve = kept.select(*keys, F.col("rank").cast("int").alias("point"), F.col("s").alias("threshold"),
                        _rate(F.col("cum_neg"), F.col("N")).alias("fpr"),
                        _rate(F.col("cum_pos"), F.col("P")).alias("tpr"))
    origin = totals.select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           _rate(F.lit(0.0), F.col("N")).alias("fpr"), _rate(F.lit(0.0), F.col("P")).alias("tpr"))
    return origin.unionByName(curve)


def pr_curve(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL) -> DataFrame:
    """Precision and recall of class 1 at each distinct score (points from 1, descending
    threshold) plus a closing point 0 at recall 0 and precision 1."""
    return pr_from_score_counts(score_counts(valid, keys, score, label), keys)


def pr_from_score_counts(sc: DataFrame, keys: list[str]) -> DataFrame:
    """The precision-recall curve from positives and negatives per distinct score."""
    pts = _descending_points(sc, keys)
    totals = pts.groupBy(*keys).agg(F.sum("pos").alias("P"))
    pts = join_on(pts, totals, keys)
    recall = F.when(F.col("P") == 0, F.lit(None).cast("double")).otherwise(F.col("cum_pos") / F.col("P"))
    curve = pts.select(*keys, F.col("rank").cast("int").alias("point"), F.col("s").alias("threshold"),
                       (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                       recall.alias("recall"))
    closing = totals.select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                            F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return closing.unionByName(curve)


def approx_roc_auc(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL,
                   points: int = 500) -> DataFrame:
    """AUC from quantile sketches: one aggregation whose state doesn't grow with the rows.

    Each class stands as ``points`` evenly spaced quantiles of its own scores, so the error stays
    within about 1 / ``points`` wherever the scores crowd; equal scores count half."""
    ranks = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    sketch = lambda value: F.percentile_approx(F.when(F.col(label) == value, F.col(score)), ranks, 10 * points)
    both = valid.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("positives"),
                                    F.count_if(F.col(label) == 0).alias("negatives"),
                                    sketch(1).alias("__high"), sketch(0).alias("__low"))
    # of each quantile of the positives: negatives' quantiles below it, and half of those equal
    beaten = F.transform("__high", lambda h: F.size(F.filter("__low", lambda x: x < h))
                         + F.size(F.filter("__low", lambda x: x == h)) / 2)
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.aggregate(beaten, F.lit(0.0), lambda total, n: total + n) / (points * points))
    return both.select(*keys, "positives", "negatives", auc.alias("auc"))


def _bin_grid(groups: DataFrame, keys: list[str], n_bins: int) -> DataFrame:
    return groups.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))


def score_histogram(valid: DataFrame, keys: list[str], score: str = SCORE, n_bins: int = 20) -> DataFrame:
    """Counts in ``n_bins`` equal bins over each group's observed score range; the last bin
    is closed, empty bins are kept, and a constant score gets the range value +- 0.5."""
    counts = valid.groupBy(*keys, F.col(score).alias("s")).agg(F.count(F.lit(1)).alias("__n"))
    return histogram_from_score_counts(counts, keys, n_bins)


def histogram_from_score_counts(sc: DataFrame, keys: list[str], n_bins: int = 20) -> DataFrame:
    """The score histogram from row counts per distinct score (``__n``, or ``pos + neg``)."""
    weight = F.col("__n") if "__n" in sc.columns else F.col("pos") + F.col("neg")
    sc = sc.select(*keys, "s", weight.alias("__w_rows"))
    rng = sc.groupBy(*keys).agg(F.min("s").alias("__lo0"), F.max("s").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    rng = rng.select(*keys,
                     F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
                     F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"))
    rng = rng.withColumn("__w", (F.col("__hi") - F.col("__lo")) / n_bins)
    d = join_on(sc, rng, keys)
    b = F.least(F.floor((F.col("s") - F.col("__lo")) / F.col("__w")) + 1, F.lit(n_bins)).cast("int")
    counts = d.groupBy(*keys, b.alias("bin")).agg(F.sum("__w_rows").alias("n"))
    grid = _bin_grid(rng, keys + ["__lo", "__w"], n_bins)
    out = join_on(grid, counts, keys + ["bin"], "left")
    return out.select(*keys, "bin",
                      (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
                      (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def calibration_table(valid: DataFrame, keys: list[str], score: str = SCORE, label: str = LABEL,
                      n_bins: int = 10) -> DataFrame:
    """Mean score and observed native share in fixed probability bins; empty bins kept."""
    b = F.least(F.floor(F.col(score) * n_bins) + 1, F.lit(n_bins)).cast("int")
    stats = valid.groupBy(*keys, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_score"),
        F.avg((F.col(label) == 1).cast("double")).alias("native_rate"))
    # Every group has at least one filled bin, so the small bin table names all groups.
    grid = _bin_grid(stats.select(*keys).distinct(), keys, n_bins)
    out = join_on(grid, stats, keys + ["bin"], "left")
    return out.select(*keys, "bin", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      "mean_score", "native_rate")


def majority_baselines(valid: DataFrame, keys: list[str], group: str = "language",
                       score: str = SCORE, label: str = LABEL,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Model accuracy beside always-class-1 and per-group-majority accuracy."""
    per_group = valid.groupBy(*keys, group).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col(label) == 1).alias("__n1"),
        F.count_if(F.col(label) == 0).alias("__n0"),
        F.count_if(predicted_class(score, threshold) == F.col(label)).alias("__correct"))
    # Ties go to class 1, so the majority guess is right on max(n1, n0) rows.
    return (per_group.groupBy(*keys)
            .agg(F.sum("__n").cast("bigint").alias("n"),
                 F.sum("__correct").alias("__c"), F.sum("__n1").alias("__p"),
                 F.sum(F.greatest("__n1", "__n0")).alias("__m"))
            .select(*keys, "n", (F.col("__c") / F.col("n")).alias("model_accuracy"),
                    (F.col("__p") / F.col("n")).alias("always_native"),
                    (F.col("__m") / F.col("n")).alias("language_majority")))


def prediction_table(valid: DataFrame, score: str = SCORE, label: str = LABEL,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Path, language, true and predicted class names, and the native probability."""
    return valid.select("run_id", "audio_path", "language",
                        label_name(label).alias("true_label"),
                        label_name(predicted_class(score, threshold)).alias("predicted_label"),
                        F.col(score).alias("confidence_score"))


def best_round(history: DataFrame, keys: list[str] = ("run_id",), metric: str = "holdout_accuracy",
               round_col: str = "round") -> DataFrame:
    """Per run, the round with the highest held-out accuracy; the earliest wins a tie."""
    keys = list(keys)
    h = history.dropDuplicates().filter(F.col(metric).isNotNull())
    pick = F.min(F.struct((-F.col(metric)).alias("__neg"), F.col(round_col).alias("round"),
                          F.col(metric).alias("holdout_accuracy"),
                          F.col("train_loss").alias("train_loss"))).alias("__best")
    return h.groupBy(*keys).agg(pick).select(
        *keys, F.col("__best.round").alias("round"), F.col("__best.holdout_accuracy").alias("holdout_accuracy"),
        F.col("__best.train_loss").alias("train_loss"))


def rank_desc(df: DataFrame, col: str, tie: str, out: str) -> DataFrame:
    """Rank a small per-run table: highest first, nulls last, ties by ``tie``."""
    w = Window.orderBy(F.col(col).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(out, F.row_number().over(w).cast("int"))
