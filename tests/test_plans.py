"""Physical plans: no Python stage in relational jobs, and no clip-level window over a whole
language or run (ranking happens inside hash or score buckets)."""

import os
import re

import pytest

from clipframe.plans import  evaluation, features, splits
from tests.conftest import tables_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_windows(plan: str):
    """Window nodes that number or accumulate individual rows, with their partition keys."""
    for line in plan.splitlines():
        if "Window [" in line and ("row_number()" in line or "count(1)" in line):
            parts = re.findall(r"\], \[([^\]]*)\]", line)
            yield line, parts[0] if parts else ""


@pytest.mark.parametrize("job", [splits.fair_split_available, splits.stratified_split, splits.shuffle_clips,
                                 evaluation.roc_curve, evaluation.pr_curve],
                         ids=["fair_split_available", "stratified_split", "shuffle_clips", "roc_curve", "pr_curve"])
def test_row_windows_are_bucketed(spark, job):
    plan = _plan(job(spark, os.path.join(tables_root(), "sf0.01")))
    windows = list(_row_windows(plan))
    assert windows
    for line, keys in windows:
        assert "__bucket" in keys or "__b#" in keys, line
