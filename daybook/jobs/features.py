"""Feature jobs: aggregate product usage by received day and publish the funnel by event date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from daybook.days import Day, DayRange
from daybook.functions.dates import is_in_days
from daybook.operators.allowlist import Allowlist
from daybook.operators.funnel import STAGES, Stages, count_feature_usage, funnel_counts
from daybook.sources.published import PublishScope
from daybook.sources.warehouse import Warehouse, read_by_event_date


def ingest(
    warehouse: Warehouse, allowlist: Allowlist, start: Day, end: Day | None = None
) -> None:
    """Overwrite the feature store's received days ``start..end`` with counts from the raw events.

    A day with no raw folder or no valid events ends up empty.
    """
    received_days = DayRange.parse(start, end)
    counts = count_feature_usage(warehouse.raw.read(received_days), allowlist)
    warehouse.feature_store.replace_days(received_days, counts)


def report(warehouse: Warehouse, dates: DayRange, stages: Stages = STAGES) -> DataFrame:
    """Compute funnel counts and rollups for the given event dates from the current store."""
    return funnel_counts(read_by_event_date(warehouse.feature_store, dates), stages)


def publish(
    warehouse: Warehouse, start: Day, end: Day | None = None, stages: Stages = STAGES
) -> None:
    """Republish every event date that events received on ``start..end`` can affect."""
    window = DayRange.parse(start, end).event_dates()
    warehouse.event_count.publish(
        report(warehouse, window, stages), [PublishScope(window)]
    )


def publish_days(
    warehouse: Warehouse, received_days: Iterable[date], stages: Stages = STAGES
) -> None:
    """Like :func:`publish` for non-contiguous received days. Write each date once in one commit."""
    dates = {
        day
        for day_range in DayRange.runs(received_days)
        for day in day_range.event_dates()
    }
    publish_dates(warehouse, dates, stages)


def publish_dates(
    warehouse: Warehouse, dates: set[date], stages: Stages = STAGES
) -> None:
    """Republish only the given event dates, in one commit."""
    if dates:
        received_days = {
            day
            for day_range in DayRange.runs(dates)
            for day in day_range.received_days()
        }
        rows = warehouse.feature_store.read(received_days).where(
            is_in_days("date", dates)
        )
        scopes = [PublishScope(day_range) for day_range in DayRange.runs(dates)]
        warehouse.event_count.publish(funnel_counts(rows, stages), scopes)


def update(
    warehouse: Warehouse,
    allowlist: Allowlist,
    start: Day,
    end: Day | None = None,
    stages: Stages = STAGES,
) -> None:
    """Ingest the received days ``start..end`` and, if that succeeds, publish from the store."""
    ingest(warehouse, allowlist, start, end)
    publish(warehouse, start, end, stages)


def init(
    warehouse: Warehouse,
    allowlist: Allowlist,
    run_date: Day | None = None,
    stages: Stages = STAGES,
) -> None:
    """Ingest and publish all raw history up to ``run_date``, which defaults to today."""
    history = DayRange.history(run_date)
    update(warehouse, allowlist, history.start, history.end, stages)
