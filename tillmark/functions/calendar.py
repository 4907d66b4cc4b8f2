"""Date and time expressions. Timestamps are wall-clock time and are never converted between time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, weekday

from tillmark.functions.sql import quoted


def month_decimal(date_col: str) -> Column:
    """Return the month number plus the elapsed fraction of the month, which is always less than 1."""
    date_sql = quoted(date_col)
    return expr(
        f"month({date_sql}) + day({date_sql}) / (day(last_day({date_sql})) + 1)"
    )


def iso_weekday(date_col: str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return weekday(date_col) + 1


def format_time_of_day(timestamp_col: str) -> Column:
    """Format the time of day as HH:mm:ss, rounded half up to seconds.

    Avoids `date_format`, which converts through the session time zone and shifts times in the spring DST gap.
    """
    rounded_sql = f"string({quoted(timestamp_col)} + INTERVAL 500 MILLISECONDS)"
    return expr(f"left(substring_index({rounded_sql}, ' ', -1), 8)")


def parse_hour_minute(time_col: str) -> tuple[Column, Column]:
    """Parse the hour and minute from an HH:mm or HH:mm:ss string column."""
    hour, minute = (
        expr(f"try_cast(split_part({quoted(time_col)}, ':', {part}) AS int)")
        for part in (1, 2)
    )
    return hour, minute


def decimal_hour(hour: Column, minute: Column) -> Column:
    """Return the time of day in fractional hours, ignoring seconds."""
    return hour + minute / 60
