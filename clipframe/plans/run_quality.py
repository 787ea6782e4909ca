"""How far a training run's scores can be trusted: calibration, and paired comparison of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipframe.operators.calibration import isotonic_scores
from clipframe.operators.metrics import usable_rows
from clipframe.operators.paired import compare_pairs
from clipframe.sources.tables import read_table


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_rows(read_table(spark, tables_dir, "scored_clips")).where("label IN (0, 1)")


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The native share that each score of a run really stands for."""
    return isotonic_scores(_valid(spark, tables_dir))


def compare_runs_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two runs compared on the clips both have scored."""
    return compare_pairs(_valid(spark, tables_dir))


# --- SQL statement of the same result -----------------------------------------------------

COMPARE_RUNS_PAIRED_SQL = """
WITH s AS (SELECT run_id, audio_path, label, confidence_score AS score,
             row_number() OVER (PARTITION BY run_id, audio_path ORDER BY scored_at DESC, confidence_score, label) AS rn
           FROM scored_clips WHERE label IN (0, 1) AND confidence_score IS NOT NULL AND NOT isnan(confidence_score)),
j AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.label, a.score AS sa, b.score AS sb
      FROM s a JOIN s b ON a.audio_path = b.audio_path AND a.label = b.label AND a.run_id < b.run_id
      WHERE a.rn = 1 AND b.rn = 1),
t AS (SELECT *, count_if(label = 1) OVER r AS p, count_if(label = 0) OVER r AS n,
        count_if(label = 0) OVER (r ORDER BY sa) AS na, count_if(label = 0) OVER (r ORDER BY sb) AS nb,
        count_if(label = 1) OVER (r ORDER BY sa) AS pa, count_if(label = 1) OVER (r ORDER BY sb) AS pb,
        count_if(label = 0) OVER (PARTITION BY run_a, run_b, sa) AS ta0, count_if(label = 0) OVER (PARTITION BY run_a, run_b, sb) AS tb0,
        count_if(label = 1) OVER (PARTITION BY run_a, run_b, sa) AS ta1, count_if(label = 1) OVER (PARTITION BY run_a, run_b, sb) AS tb1
      FROM j WINDOW r AS (PARTITION BY run_a, run_b)),
d AS (SELECT *, CASE WHEN label = 1 THEN (na - ta0 / 2) / nullif(n, 0) ELSE (p - pa + ta1 / 2) / nullif(p, 0) END AS va,
        CASE WHEN label = 1 THEN (nb - tb0 / 2) / nullif(n, 0) ELSE (p - pb + tb1 / 2) / nullif(p, 0) END AS vb FROM t)
SELECT run_a, run_b, count(*) AS n,
  CAST(count_if((sa >= 0.5) = (label = 1) AND (sb >= 0.5) <> (label = 1)) AS BIGINT) AS only_a,
  CAST(count_if((sb >= 0.5) = (label = 1) AND (sa >= 0.5) <> (label = 1)) AS BIGINT) AS only_b,
  avg(va) FILTER (label = 1) AS auc_a, avg(vb) FILTER (label = 1) AS auc_b,
  CASE WHEN any_value(p) > 1 AND any_value(n) > 1 THEN
    sqrt(var_samp(va - vb) FILTER (label = 1) / any_value(p) + var_samp(va - vb) FILTER (label = 0) / any_value(n)) END AS se
FROM d GROUP BY run_a, run_b
"""
