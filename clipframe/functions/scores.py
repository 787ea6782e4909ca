"""Column expressions for model scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability at or above which a clip is called native (inclusive).
DEFAULT_THRESHOLD = 0.5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_score(c) -> Column:
    """True for a present, non-NaN score."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def predicted_class(c, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the native probability is at least the threshold, else 0."""
    return F.when(_col(c) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def sigmoid(logit) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(logit)))


def safe_ratio(num, den) -> Column:
    """num / den, with 0 when the denominator is 0."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))
