"""Evaluation jobs over the scored test clips of every training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipframe.functions.labels import label_name
from clipframe.functions.scores import predicted_class
from clipframe.operators import metrics as m
from clipframe.session import save, scratch_path
from clipframe.sources.predictions import csv_writer, write_predictions_csv
from clipframe.sources.tables import read_table

RUN = ["run_id"]
RUN_LANGUAGE = ["run_id", "language"]


def _valid(spark: SparkSession, tables_dir: str, observation: Observation | None = None) -> DataFrame:
    return m.usable_rows(read_table(spark, tables_dir, "scored_clips"), observation=observation)


def classify_job(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                 observation: Observation | None = None) -> DataFrame:
    """Class per scored clip; null and NaN scores are rejected and counted as
    ``rejected_scores``."""
    v = _valid(spark, tables_dir, observation or Observation("classify"))
    return v.select("run_id", "audio_path", "confidence_score",
                    predicted_class("confidence_score", threshold).alias("predicted"))


def label_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = read_table(spark, tables_dir, "scored_clips").dropDuplicates()
    return d.select("run_id", "audio_path", label_name("label").alias("true_label"))


def prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.prediction_table(_valid(spark, tables_dir))


def write_predictions(spark: SparkSession, tables_dir: str, run_id: int = 7310000000006,
                      out_path: str | None = None) -> DataFrame:
    """Write one run's predictions as a headed CSV (replacing any earlier output) and
    return the file read back."""
    table = m.prediction_table(_valid(spark, tables_dir)).filter(F.col("run_id") == run_id)
    path = out_path or scratch_path(spark, f"predictions_{run_id}")
    return write_predictions_csv(spark, table.drop("run_id"), path)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.confusion_long(_valid(spark, tables_dir), RUN)


def confusion_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.confusion_long(_valid(spark, tables_dir), RUN_LANGUAGE)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.binary_metrics(_valid(spark, tables_dir), RUN)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.classification_report(_valid(spark, tables_dir), RUN)


def accuracy_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.accuracy_by_group(_valid(spark, tables_dir), RUN_LANGUAGE)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.roc_curve(_valid(spark, tables_dir), RUN)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.roc_auc(_valid(spark, tables_dir), RUN)


def auc_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.roc_auc(_valid(spark, tables_dir), RUN_LANGUAGE)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.approx_roc_auc(_valid(spark, tables_dir), RUN)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.pr_curve(_valid(spark, tables_dir), RUN)


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.score_histogram(_valid(spark, tables_dir), RUN)


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.calibration_table(_valid(spark, tables_dir), RUN)


def calibration_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calibration table per run and language, to see whether one language's scores
    are over- or under-confident while the run as a whole looks calibrated."""
    return m.calibration_table(_valid(spark, tables_dir), RUN_LANGUAGE)


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.log_loss(_valid(spark, tables_dir), RUN)


def majority_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.majority_baselines(_valid(spark, tables_dir), RUN)


def approx_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """p10, p50 and p90 per run and language from a bounded-size quantile sketch."""
    v = _valid(spark, tables_dir)
    q = F.percentile_approx("confidence_score", [0.1, 0.5, 0.9], accuracy)
    return (v.groupBy(*RUN_LANGUAGE).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select(*RUN_LANGUAGE, "n", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
                    F.col("__q")[2].alias("p90")))


def best_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.best_round(read_table(spark, tables_dir, "training_history"))


def run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: size, accuracy, AUC, log loss and best round, ranked by AUC."""
    scored = read_table(spark, tables_dir, "scored_clips")
    runs = scored.select("run_id").distinct()
    # One pass over the rows: positives and negatives per run and distinct score.
    sc = m.score_counts(m.usable_rows(scored), RUN)
    acc = m.headline_metrics(m.confusion_from_score_counts(sc, RUN), RUN).select("run_id", "n", "accuracy")
    auc = m.auc_from_score_counts(sc, RUN).select("run_id", "auc")
    loss = m.log_loss_from_score_counts(sc, RUN).select("run_id", "loss")
    best = m.best_round(read_table(spark, tables_dir, "training_history")).select(
        "run_id", F.col("round").alias("best_round"))
    out = runs
    for part in (acc, auc, loss, best):
        out = out.join(part, "run_id", "left")
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    out = m.rank_desc(out, "auc", "run_id", "auc_rank")
    return out.select("run_id", "n", "accuracy", "auc", "loss", "best_round", "auc_rank")


def evaluate_and_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        observation: Observation | None = None) -> DataFrame:
    """The evaluation job: per run confusion counts, headline metrics and AUC, with the
    prediction CSVs and every report table written under ``out_dir``.

    The usable rows are stored once and every report reads the stored copy, so the
    dedup and filter run a single time and the lineage is cut before the fan-out."""
    out = out_dir or scratch_path(spark, "evaluation")
    scored = read_table(spark, tables_dir, "scored_clips")
    v = m.usable_rows(scored, observation=observation or Observation("evaluate_and_report"))
    return write_reports(spark, v, out)


def write_reports(spark: SparkSession, v: DataFrame, out: str) -> DataFrame:
    """Write prediction CSVs and every report table of usable scored rows under ``out``; returns the
    summary, one row per run."""
    save(v.write, f"{out}/usable_rows")
    v = spark.read.parquet(f"{out}/usable_rows")

    preds = m.prediction_table(v)
    # One folder per run; each task writes its own part of every run, so a dominant run is
    # never funnelled through a single task.
    save(csv_writer(preds.write.partitionBy("run_id")), f"{out}/predictions", "csv")
    # Every score-based report is derived from positives and negatives per distinct score,
    # aggregated once; only the per-language table needs the rows again.
    sc = m.score_counts(v, RUN)
    save(sc.write, f"{out}/score_counts")
    sc = spark.read.parquet(f"{out}/score_counts")
    counts = m.confusion_from_score_counts(sc, RUN)
    reports = {
        "confusion_matrix": m.confusion_cells(counts, RUN),
        "classification_report": m.report_from_confusion(counts, RUN),
        "roc_curve": m.roc_from_score_counts(sc, RUN),
        "pr_curve": m.pr_from_score_counts(sc, RUN),
        "score_histogram": m.histogram_from_score_counts(sc, RUN),
        "accuracy_by_language": m.accuracy_by_group(v, RUN_LANGUAGE),
    }
    for name, df in reports.items():
        save(df.write, f"{out}/{name}")
    heads = m.headline_metrics(counts, RUN).drop("n")
    auc = m.auc_from_score_counts(sc, RUN).select("run_id", "auc")
    summary = counts.join(heads, "run_id").join(auc, "run_id", "left")
    save(summary.write, f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select(
        "run_id", "n", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "auc")


# --- SQL statements of the same results -------------------------------------------------

# Usable rows: exact repeats once, no null or NaN score; class 1 at score >= 0.5.
VALID_SQL = """
SELECT *, CASE WHEN confidence_score >= 0.5 THEN 1 ELSE 0 END AS pred
FROM (SELECT DISTINCT * FROM scored_clips)
WHERE confidence_score IS NOT NULL AND NOT isnan(confidence_score)
"""

CLASSIFY_SQL = f"""
SELECT run_id, audio_path, confidence_score, CAST(pred AS INTEGER) AS predicted FROM ({VALID_SQL})
"""

LABEL_NAME_SQL = """
SELECT run_id, audio_path,
       CASE WHEN label = 1 THEN 'native' WHEN label = 0 THEN 'non-native' END AS true_label
FROM (SELECT DISTINCT * FROM scored_clips)
"""

PREDICTION_TABLE_SQL = f"""
SELECT run_id, audio_path, language,
       CASE WHEN label = 1 THEN 'native' WHEN label = 0 THEN 'non-native' END AS true_label,
       CASE WHEN pred = 1 THEN 'native' ELSE 'non-native' END AS predicted_label,
       confidence_score
FROM ({VALID_SQL})
"""

WRITE_PREDICTIONS_SQL = f"""
SELECT audio_path, nullif(language, '') AS language, true_label, predicted_label, confidence_score
FROM ({PREDICTION_TABLE_SQL}) WHERE run_id = 7310000000006
"""

_COUNTS_SQL = """
SELECT {keys}, count(*) AS n,
       count_if(label = 0 AND pred = 0) AS tn, count_if(label = 0 AND pred = 1) AS fp,
       count_if(label = 1 AND pred = 0) AS fn, count_if(label = 1 AND pred = 1) AS tp
FROM ({valid}) GROUP BY {keys}
"""

_CONFUSION_SQL = """
SELECT {keys}, t.true_class, t.predicted_class,
       CASE WHEN t.true_class = 0 AND t.predicted_class = 0 THEN tn
            WHEN t.true_class = 0 THEN fp WHEN t.predicted_class = 0 THEN fn ELSE tp END AS n
FROM ({counts}) c,
     (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(true_class, predicted_class)
"""

CONFUSION_MATRIX_SQL = _CONFUSION_SQL.format(
    keys="c.run_id", counts=_COUNTS_SQL.format(keys="run_id", valid=VALID_SQL))
CONFUSION_BY_LANGUAGE_SQL = _CONFUSION_SQL.format(
    keys="c.run_id, c.language", counts=_COUNTS_SQL.format(keys="run_id, language", valid=VALID_SQL))

BINARY_METRICS_SQL = f"""
SELECT run_id, n, (tp + tn) / n AS accuracy, p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1
FROM (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
                CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r
      FROM ({_COUNTS_SQL.format(keys="run_id", valid=VALID_SQL)}))
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT *,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
  FROM ({_COUNTS_SQL.format(keys="run_id", valid=VALID_SQL)})),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
                tn + fp AS s0, tp + fn AS s1 FROM c)
SELECT run_id, 'non-native' AS name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT run_id, 'native', p1, r1, f1, s1 FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f
"""

ACCURACY_BY_LANGUAGE_SQL = f"""
SELECT run_id, language, count_if(pred = label) AS correct, count(*) AS total,
       count_if(pred = label) / count(*) AS accuracy
FROM ({VALID_SQL}) GROUP BY run_id, language
"""

_AUC_SQL = """
SELECT {keys}, count_if(label = 1) AS positives, count_if(label = 0) AS negatives,
  CASE WHEN count_if(label = 1) = 0 OR count_if(label = 0) = 0 THEN NULL
       ELSE sum(CASE WHEN label = 1 THEN below + 0.5 * ties END)
            / (count_if(label = 1) * count_if(label = 0)) END AS auc
FROM (SELECT v.*,
        count_if(label = 0) OVER (PARTITION BY {keys} ORDER BY confidence_score
          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - count_if(label = 0) OVER (PARTITION BY {keys}, confidence_score) AS below,
        count_if(label = 0) OVER (PARTITION BY {keys}, confidence_score) AS ties
      FROM ({valid}) v)
GROUP BY {keys}
"""

ROC_AUC_SQL = _AUC_SQL.format(keys="run_id", valid=VALID_SQL)
AUC_BY_LANGUAGE_SQL = _AUC_SQL.format(keys="run_id, language", valid=VALID_SQL)

_POINTS_SQL = f"""
WITH s AS (SELECT run_id, confidence_score AS s, count_if(label = 1) AS pos, count_if(label = 0) AS neg
           FROM ({VALID_SQL}) GROUP BY run_id, confidence_score),
p AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS i,
             sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
             count(*) OVER (PARTITION BY run_id) AS m,
             lead(pos) OVER w AS next_pos, lead(neg) OVER w AS next_neg
      FROM s WINDOW w AS (PARTITION BY run_id ORDER BY s DESC))
"""

ROC_CURVE_SQL = _POINTS_SQL + """
, k AS (SELECT * FROM p WHERE NOT (i > 1 AND i < m AND next_pos = pos AND next_neg = neg))
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY s DESC) AS INTEGER) AS point,
       s AS threshold, CASE WHEN N = 0 THEN NULL ELSE fp / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS tpr FROM k
UNION ALL
SELECT DISTINCT run_id, 0, NULL, CASE WHEN N = 0 THEN NULL ELSE 0.0 END,
       CASE WHEN P = 0 THEN NULL ELSE 0.0 END FROM p
"""

PR_CURVE_SQL = _POINTS_SQL + """
SELECT run_id, CAST(i AS INTEGER) AS point, s AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS recall FROM p
UNION ALL
SELECT DISTINCT run_id, 0, NULL, 1.0, 0.0 FROM p
"""

SCORE_HISTOGRAM_SQL = f"""
WITH v AS ({VALID_SQL}),
r AS (SELECT run_id, CASE WHEN min(confidence_score) = max(confidence_score)
                          THEN min(confidence_score) - 0.5 ELSE min(confidence_score) END AS lo,
             CASE WHEN min(confidence_score) = max(confidence_score)
                  THEN max(confidence_score) + 0.5 ELSE max(confidence_score) END AS hi
      FROM v GROUP BY run_id),
w AS (SELECT run_id, lo, (hi - lo) / 20 AS w FROM r),
c AS (SELECT v.run_id, CAST(least(floor((confidence_score - lo) / w) + 1, 20) AS INTEGER) AS bin,
             count(*) AS n
      FROM v JOIN w USING (run_id) GROUP BY ALL)
SELECT w.run_id, b.bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper,
       coalesce(c.n, 0) AS n
FROM w CROSS JOIN range(1, 21) b(bin)
LEFT JOIN c ON c.run_id = w.run_id AND c.bin = b.bin
"""

CALIBRATION_TABLE_SQL = f"""
WITH v AS ({VALID_SQL}),
c AS (SELECT run_id, CAST(least(floor(confidence_score * 10) + 1, 10) AS INTEGER) AS bin,
             count(*) AS n, avg(confidence_score) AS mean_score,
             avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS native_rate
      FROM v GROUP BY ALL)
SELECT r.run_id, b.bin, coalesce(c.n, 0) AS n, c.mean_score, c.native_rate
FROM (SELECT DISTINCT run_id FROM v) r CROSS JOIN range(1, 11) b(bin)
LEFT JOIN c ON c.run_id = r.run_id AND c.bin = b.bin
"""

CALIBRATION_BY_LANGUAGE_SQL = f"""
WITH v AS ({VALID_SQL}),
c AS (SELECT run_id, language, CAST(least(floor(confidence_score * 10) + 1, 10) AS INTEGER) AS bin,
             count(*) AS n, avg(confidence_score) AS mean_score,
             avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS native_rate
      FROM v GROUP BY ALL)
SELECT r.run_id, r.language, b.bin, coalesce(c.n, 0) AS n, c.mean_score, c.native_rate
FROM (SELECT DISTINCT run_id, language FROM v) r CROSS JOIN range(1, 11) b(bin)
LEFT JOIN c ON c.run_id = r.run_id AND c.language IS NOT DISTINCT FROM r.language AND c.bin = b.bin
"""

LOG_LOSS_SQL = f"""
SELECT run_id, count(*) AS n,
       avg(-(label * ln(p) + (1 - label) * ln(1 - p))) AS loss
FROM (SELECT *, least(greatest(confidence_score, 1e-15), 1 - 1e-15) AS p FROM ({VALID_SQL}))
GROUP BY run_id
"""

MAJORITY_BASELINES_SQL = f"""
SELECT run_id, sum(n) AS n, sum(correct) / sum(n) AS model_accuracy,
       sum(n1) / sum(n) AS always_native, sum(greatest(n1, n0)) / sum(n) AS language_majority
FROM (SELECT run_id, language, count(*) AS n, count_if(label = 1) AS n1, count_if(label = 0) AS n0,
             count_if(pred = label) AS correct
      FROM ({VALID_SQL}) GROUP BY run_id, language)
GROUP BY run_id
"""

BEST_ROUND_SQL = """
SELECT run_id, round, holdout_accuracy, train_loss FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id
    ORDER BY holdout_accuracy DESC, round ASC, train_loss ASC) AS rn
  FROM (SELECT DISTINCT * FROM training_history) WHERE holdout_accuracy IS NOT NULL)
WHERE rn = 1
"""

RUN_COMPARISON_SQL = f"""
WITH b AS ({BINARY_METRICS_SQL}), a AS ({ROC_AUC_SQL}), l AS ({LOG_LOSS_SQL}), br AS ({BEST_ROUND_SQL}),
j AS (SELECT r.run_id, coalesce(b.n, 0) AS n, b.accuracy, a.auc, l.loss, br.round AS best_round
      FROM (SELECT DISTINCT run_id FROM scored_clips) r
      LEFT JOIN b USING (run_id) LEFT JOIN a USING (run_id) LEFT JOIN l USING (run_id)
      LEFT JOIN br USING (run_id))
SELECT *, CAST(row_number() OVER (ORDER BY auc DESC NULLS LAST, run_id) AS INTEGER) AS auc_rank FROM j
"""

EVALUATE_AND_REPORT_SQL = f"""
SELECT c.run_id, c.n, c.tn, c.fp, c.fn, c.tp, b.accuracy, b.precision, b.recall, b.f1, a.auc
FROM ({_COUNTS_SQL.format(keys="run_id", valid=VALID_SQL)}) c
JOIN ({BINARY_METRICS_SQL}) b USING (run_id) LEFT JOIN ({ROC_AUC_SQL}) a USING (run_id)
"""
