"""Calibrated scores against a brute-force isotonic fit, and paired runs against SQL and by hand."""

import os
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from clipframe.operators.calibration import isotonic_scores
from clipframe.operators.paired import compare_pairs
from clipframe.plans import run_quality
from clipframe.sources.tables import read_table
from tests.conftest import assert_same, tables_root


def plain_fit(rows: list[tuple[float, int]]) -> dict[float, float]:
    """Largest of the smallest mean labels from any lower score to any higher one."""
    by_score = defaultdict(list)
    for score, label in rows:
        by_score[score].append(label)
    scores = sorted(by_score)
    sums, counts = [0], [0]
    for s in scores:
        sums.append(sums[-1] + sum(by_score[s]))
        counts.append(counts[-1] + len(by_score[s]))
    mean = lambda a, b: Fraction(sums[b + 1] - sums[a], counts[b + 1] - counts[a])
    return {s: float(max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1))) for i, s in enumerate(scores)}


def test_calibration_equals_the_plain_fit(spark):
    pick, rows = random.Random(4), []
    for run in range(5):
        for _ in range(80):
            score = [pick.random(), round(pick.random(), 1), 0.999 + pick.random() / 1e4, 0.5, 1 - pick.random() ** 9][run]
            rows.append((run, score, int(pick.random() < score)))
    rows += [(7, 0.3, 1), (8, 0.1, 1), (8, 0.2, 0)]
    got = isotonic_scores(spark.createDataFrame(rows, "run_id long, confidence_score double, label int")).collect()
    for run in {r[0] for r in rows}:
        found = {r.confidence_score: r.calibrated for r in got if r.run_id == run}
        assert found == pytest.approx(plain_fit([r[1:] for r in rows if r[0] == run]), abs=1e-12)
    assert sum(r.n for r in got) == len(rows)


def test_calibration_laws(spark, sf_dir):
    got = run_quality.calibrate_scores(spark, sf_dir).orderBy("run_id", "confidence_score").collect()
    valid = run_quality._valid(spark, sf_dir).selectExpr("run_id", "label").collect()
    assert got
    for run in {r.run_id for r in got}:
        rows = [r for r in got if r.run_id == run]
        assert all(0 <= a.calibrated <= b.calibrated <= 1 for a, b in zip(rows, rows[1:]))
        labels = [v.label for v in valid if v.run_id == run]
        assert sum(r.n for r in rows) == len(labels)
        assert sum(r.n * r.calibrated for r in rows) == pytest.approx(sum(labels))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paired_runs_equal_the_sql_statement(spark, folder):
    tables = os.path.join(tables_root(), folder)
    assert_same(run_quality.compare_runs_paired(spark, tables), run_quality.COMPARE_RUNS_PAIRED_SQL, tables)


def test_paired_runs_by_hand(spark):
    """Made-up scores: run 2 rescored clip c, run 3 knows one class only, run 4 shares no clip."""
    rows = [(1, "a", 1, 0.9, 1), (1, "b", 1, 0.4, 1), (1, "c", 0, 0.4, 1), (1, "d", 0, 0.1, 1),
            (2, "a", 1, 0.8, 1), (2, "b", 1, 0.7, 1), (2, "c", 0, 0.9, 1), (2, "c", 0, 0.2, 2), (2, "d", 0, 0.6, 1),
            (3, "a", 1, 0.2, 1), (3, "d", 1, 0.2, 1), (4, "z", 1, 0.2, 1)]
    df = spark.createDataFrame(rows, "run_id long, audio_path string, label int, confidence_score double, day int") \
        .selectExpr("*", "CAST(make_date(2025, 1, day) AS TIMESTAMP_NTZ) AS scored_at")
    got = {(r.run_a, r.run_b): r for r in compare_pairs(df).collect()}
    assert got.keys() == {(1, 2), (1, 3), (2, 3)}
    both = got[1, 2]
    # placements in run 1: a 1, b 0.75, c 0.75, d 1; in run 2 all are 1
    assert (both.n, both.only_a, both.only_b, both.auc_a, both.auc_b) == (4, 1, 1, 0.875, 1.0)
    assert both.se == pytest.approx((0.03125 / 2 + 0.03125 / 2) ** 0.5)
    assert (got[1, 3].n, got[1, 3].only_a, got[1, 3].auc_a, got[1, 3].se) == (1, 1, None, None)


def test_empty_tables(spark, sf_dir):
    none = read_table(spark, sf_dir, "scored_clips").limit(0)
    assert isotonic_scores(none).count() == compare_pairs(none).count() == 0
