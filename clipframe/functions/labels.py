"""Column expressions for nativity labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw spellings that mean "native speaker" (class 1) and "non-native speaker" (class 0),
# compared after stripping surrounding whitespace and lower-casing.
NATIVE_SPELLINGS = ("native", "native speaker", "n", "yes", "1")
NON_NATIVE_SPELLINGS = ("non-native", "non native", "non_native", "nn", "no", "0")

# Class names used in reports and prediction files.
CLASS_NAMES = {1: "native", 0: "non-native"}

# Space, tab, line feed, carriage return, form feed and vertical tab.
_EDGE_WHITESPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c) -> Column:
    """Strip surrounding whitespace (tabs and newlines too) and lower-case; null stays null."""
    return F.lower(F.regexp_replace(_col(c).cast("string"), _EDGE_WHITESPACE, ""))


def parse_label(c, native=NATIVE_SPELLINGS, non_native=NON_NATIVE_SPELLINGS) -> Column:
    """1 for a native spelling, 0 for a non-native one, null for anything else."""
    norm = normalize_label(c)
    return (F.when(norm.isin(*native), F.lit(1))
            .when(norm.isin(*non_native), F.lit(0))
            .otherwise(F.lit(None).cast("int"))).cast("int")


def label_name(c) -> Column:
    """Report spelling of an integer class; other values give null."""
    c = _col(c)
    return (F.when(c == 1, F.lit(CLASS_NAMES[1]))
            .when(c == 0, F.lit(CLASS_NAMES[0]))
            .otherwise(F.lit(None).cast("string")))
