"""Order keys for timestamps that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def newest_first(df: DataFrame, ts: str) -> Column:
    """A number that sorts rows newest first (use it in a minimum).

    A zone-less timestamp is read field by field as UTC, so two wall-clock times never
    collide or swap, even when the session's zone skips or repeats an hour."""
    c = F.col(ts)
    if isinstance(df.schema[ts].dataType, TimestampNTZType):
        seconds = F.date_part(F.lit("SECOND"), c).cast("decimal(8,6)")
        instant = F.make_timestamp_ltz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                       seconds, F.lit("UTC"))
        return -F.unix_micros(instant)
    return -F.unix_micros(c)
