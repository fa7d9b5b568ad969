"""Date utilities for job arguments: which dates a run reads and which it can affect."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

# An event is counted only if it arrives on its event date or at most this many days later.
MAX_LATENESS_DAYS = 30

# Earliest received date included in a full rebuild.
HISTORY_START = date(1990, 1, 1)

# yyyy-MM-dd in ASCII digits; the calendar has no year zero.
DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

Day = date | str


def parse_day(day: Day) -> date:
    """Parse a job argument, raising ``ValueError`` unless it is a valid ``yyyy-MM-dd`` date."""
    text = day.isoformat() if isinstance(day, date) else day
    if not isinstance(text, str) or not re.fullmatch(DAY_PATTERN, text):
        raise ValueError(f"expected a day written as yyyy-MM-dd, got {day!r}")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a calendar day") from error


def add_days(day: date, days: int) -> date:
    """Add ``days`` to ``day``, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def week_start_of(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(cls, start: Day, end: Day | None = None) -> DayRange:
        """Parse and validate job arguments as a range. ``end`` defaults to ``start``."""
        return cls(parse_day(start), parse_day(end or start))

    @classmethod
    def history(cls, run_date: Day | None = None) -> DayRange:
        """Return the range from ``HISTORY_START`` to ``run_date``, which defaults to today."""
        return cls.parse(HISTORY_START, run_date or date.today())

    @classmethod
    def spanning(cls, days: Iterable[Day]) -> DayRange:
        """Return the range from the earliest to the latest of ``days``."""
        parsed = [parse_day(day) for day in days]
        return cls(min(parsed), max(parsed))

    @classmethod
    def runs(cls, days: Iterable[date]) -> list[DayRange]:
        """Group ``days`` into the fewest contiguous ranges, in ascending order."""
        ranges: list[DayRange] = []
        for day in sorted(days):
            is_contiguous = ranges and (day - ranges[-1].end).days <= 1
            ranges.append(cls(ranges.pop().start if is_contiguous else day, day))
        return ranges

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.start.toordinal(), self.end.toordinal() + 1)
        )

    def covers(self, column: str) -> Column:
        """Return a range predicate on ``column`` that supports partition and row group pruning."""
        start, end = (
            lit(day.isoformat()).cast("date") for day in (self.start, self.end)
        )
        return col(column).between(start, end)

    def event_dates(self) -> DayRange:
        """Return the event dates that deliveries received in this range can affect."""
        return DayRange(add_days(self.start, -MAX_LATENESS_DAYS), self.end)

    def received_days(self) -> DayRange:
        """Return the dates on which events in this range can arrive within the allowed lateness."""
        return DayRange(self.start, add_days(self.end, MAX_LATENESS_DAYS))


ALL_DAYS = DayRange(date.min, date.max)
