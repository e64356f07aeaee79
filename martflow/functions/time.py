"""Date and time expressions.  Text times are 'yyyy-MM-dd HH:mm:ss' in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_text_time(c) -> Column:
    """Text time to TIMESTAMP; null when it does not parse."""
    return F.try_to_timestamp(F.col(c) if isinstance(c, str) else c, F.lit(TEXT_FORMAT))


def format_text_time(c) -> Column:
    """TIMESTAMP to text time (session zone, UTC)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, TEXT_FORMAT)


def ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to TIMESTAMP."""
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def timestamp_to_ms(c) -> Column:
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as INT."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("int")


def age_in_years(birthday_text, as_of: str) -> Column:
    """Whole days from birthday to ``as_of`` divided by 365, truncated (not calendar age)."""
    b = F.try_to_date(F.col(birthday_text) if isinstance(birthday_text, str) else birthday_text,
                      "yyyy-MM-dd")
    days = F.datediff(F.to_date(F.lit(as_of)), b)
    return F.when(days >= 0, F.floor(days / 365)).otherwise(F.ceil(days / 365)).cast("int")
