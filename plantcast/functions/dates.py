"""Date arithmetic on `timestamp_ntz` columns. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(iso_string: str | None) -> Column:
    """Create a timestamp literal from an ISO string."""
    return F.lit(iso_string).cast("timestamp_ntz")


def months_before(timestamp: Column, months: int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping the day to the end of the month."""
    return timestamp - F.expr(f"INTERVAL '{months:d}' MONTH")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month index (year * 12 + month)."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def month_index_from_iso(iso_string: str) -> int:
    """Return the `month_index` of an ISO date or timestamp string."""
    year, month, _ = iso_string.rsplit("-", 2)
    return int(year) * 12 + int(month)


def full_weeks_between(start: Column, end: Column) -> Column:
    """Count the complete 168-hour periods from `start` to a later `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '7' DAY"))


def week_number(timestamp_col: str, anchor_col: str = "anchor_ts") -> Column:
    """Return a timestamp's week number, where week 1 starts at the anchor's exact date and time."""
    return full_weeks_between(F.col(anchor_col), F.col(timestamp_col)) + 1


def week_start_date(
    week_col: str = "week_number", anchor_col: str = "anchor_ts"
) -> Column:
    """Return the start date for a week number."""
    return F.date_add(F.to_date(anchor_col), ((F.col(week_col) - 1) * 7).cast("int"))


def descending_time_key(timestamp_col: str) -> Column:
    """Build a reverse-chronological sort key, so that `min` over a struct selects the latest row."""
    return timestamp_literal("1970-01-01") - F.col(timestamp_col)
