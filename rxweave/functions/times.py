"""Date and time arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168


def hours(count: int) -> Column:
    """Return an interval of exactly ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def epoch_seconds(column: str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    elapsed = F.col(column) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(elapsed.cast("decimal(24, 6)")).cast("bigint")


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.col(column).cast("date"), "month")


def week_start(column: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.col(column).cast("date"), "week")
