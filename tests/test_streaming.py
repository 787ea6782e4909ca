"""Streaming jobs survive a restart on the same checkpoint without double counting."""

import os

from tests.conftest import assert_same, local_scratch, tables_root

from clipframe.plans import evaluation
from clipframe.streaming import jobs


def _dir():
    return os.path.join(tables_root(), "odd")


def test_accuracy_stream_restart_does_not_double_count(spark):
    out = local_scratch(spark)
    first = jobs.stream_accuracy_by_language(spark, _dir(), out_dir=out)
    assert_same(first, evaluation.ACCURACY_BY_LANGUAGE_SQL, _dir())
    again = jobs.stream_accuracy_by_language(spark, _dir(), out_dir=out)
    assert_same(again, evaluation.ACCURACY_BY_LANGUAGE_SQL, _dir())


def test_scoring_stream_restart_does_not_rescore(spark):
    out = local_scratch(spark)
    first = jobs.stream_score_requests(spark, _dir(), out_dir=out).count()
    again = jobs.stream_score_requests(spark, _dir(), out_dir=out)
    assert again.count() == first
    assert again.select("request_id").distinct().count() == first
