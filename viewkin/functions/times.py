"""Arithmetic on `timestamp_ntz` columns that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.expr(
        f"CAST(CAST({time_col} AS date) AS timestamp_ntz) + make_dt_interval(0, hour({time_col}))"
    )


def time_bucket(time_col: str, minutes: int) -> Column:
    """Return the index of the `minutes`-wide bucket containing the timestamp. Adjacent buckets differ by 1."""
    return F.expr(
        f"({time_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL {minutes} MINUTES"
    )


def epoch_micros(time_col: str) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return F.expr(
        f"({time_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )


def within_minutes(start_col: str, end_col: str, minutes: int) -> Column:
    """Check whether `end_col` is at most `minutes` after `start_col`."""
    return F.expr(f"{end_col} - {start_col} <= INTERVAL {minutes} MINUTES")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional days."""
    return (end - start).cast("decimal(24, 6)").cast("double") / 86_400
