"""Date expressions for strict parsing, lateness and reporting periods."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from daybook.days import DAY_PATTERN
from daybook.functions.bitsets import bitset_of

DAILY = "daily"
WEEKLY = "weekly"
MONTHLY = "monthly"


def valid_day(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date, returning null if it is invalid.

    A plain cast would also accept padding, one-digit months and trailing times.
    """
    return when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Check whether a date column is in ``days``. The predicate supports partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def days_late() -> Column:
    """Return the number of days from a row's ``date`` to its ``received_date``."""
    return datediff("received_date", "date")


def count_received_days() -> Column:
    """Count distinct received dates among rows of one ``date`` within the allowed lateness.

    Each of the 31 possible delays maps to one bit, which avoids the second shuffle that
    ``count_distinct`` would need.
    """
    return bit_count(bitset_of(days_late())).cast("long")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def explode_periods(day: str, durations: Sequence[str]) -> Column:
    """Generate a ``(duration, period_start)`` row for each period containing ``day``."""
    period_start_fns = {DAILY: col, WEEKLY: week_start, MONTHLY: month_start}
    periods = [
        struct(
            lit(duration).alias("duration"),
            period_start_fns[duration](day).alias("period_start"),
        )
        for duration in durations
    ]
    return inline(array(*periods))


def explode_date_range(start: Column, end: Column, step: int = 1) -> Column:
    """Generate a row every ``step`` days from ``start`` to ``end``; none for an invalid range."""
    return explode(
        when(start <= end, sequence(start, end, expr(f"INTERVAL {step} DAY")))
    )


def date_to_utc_timestamp(day: Column | str) -> Column:
    """Convert ``day`` to midnight UTC. Watermarks need timestamps and days of exactly 24 hours."""
    return timestamp_seconds(unix_date(day).cast("long") * 86_400)


def utc_timestamp_to_date(timestamp: Column | str) -> Column:
    """Invert :func:`date_to_utc_timestamp`, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
