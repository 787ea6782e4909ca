"""Each job against its SQL statement, run on DuckDB over the same tables."""

import os

import pytest
from clipframe.plans import evaluation as e
from tests.conftest import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_job_writes_every_report(spark, folder):
    from tests.conftest import local_scratch
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = os.path.join(local_scratch(spark), "evaluation")
    assert_same(e.evaluate_and_report(spark, tables_dir, out_dir=out), e.EVALUATE_AND_REPORT_SQL, tables_dir)
    for name, sql in [("confusion_matrix", e.CONFUSION_MATRIX_SQL),
                      ("classification_report", e.CLASSIFICATION_REPORT_SQL),
                      ("roc_curve", e.ROC_CURVE_SQL), ("pr_curve", e.PR_CURVE_SQL),
                      ("score_histogram", e.SCORE_HISTOGRAM_SQL),
                      ("accuracy_by_language", e.ACCURACY_BY_LANGUAGE_SQL)]:
        assert_same(spark.read.parquet(f"{out}/{name}"), sql, tables_dir)
    csv = spark.read.option("header", True).csv(f"{out}/predictions")
    assert csv.count() == e.prediction_table(spark, tables_dir).count()
