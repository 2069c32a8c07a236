"""Date parsing and formatting functions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    rlike,
    substring,
    trunc,
    weekday,
    weekofyear,
    when,
)

# Spark's casts also accept values such as "2024" or "2024-1-5", so validate the format first.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return _extract_matching_prefix(text, _DATE_PATTERN, len("yyyy-MM-dd")).try_cast(
        "date"
    )


def parse_timestamp(text: Column | str) -> Column:
    """Parse a leading timestamp as `timestamp_ntz` with second precision, returning null if missing or invalid."""
    return _extract_matching_prefix(
        text, _TIMESTAMP_PATTERN, len("yyyy-MM-dd HH:mm:ss")
    ).try_cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. A plain `lit` would interpret the value in the local time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def format_date(date_col: Column) -> Column:
    """Format a date or `timestamp_ntz` as a yyyy-MM-dd string."""
    return date_col.cast("date").cast("string")


def month_start(date_col: Column) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a quarter label for reports, e.g. 2024-Q1."""
    return concat_ws("-Q", year, quarter)


def trend_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a quarter label for market trends, e.g. Q1 2024."""
    return concat(lit("Q"), quarter, lit(" "), year)


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns. The fiscal year matches the calendar year."""
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "day_of_week": date_format(date_col, "EEEE"),
        "week_of_year": weekofyear(date_col),
        "is_weekend": weekday(date_col) >= 5,
        "is_quarter_end": F.quarter(date_add(date_col, 1)) != F.quarter(date_col),
        "fiscal_year": F.year(date_col),
        "fiscal_quarter": F.quarter(date_col),
    }


def _extract_matching_prefix(text: Column | str, pattern: str, length: int) -> Column:
    return when(rlike(text, lit(pattern)), substring(text, 1, length))
