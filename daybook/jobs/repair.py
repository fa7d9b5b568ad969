"""Recover a published table from an interrupted publish that soft-deletes and then purges rows.

In such a table the previous rows are soft-deleted (``latest`` is 0) and coexist with any partial
output that the failed run appended.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.days import DayRange
from daybook.operators.calendar import day_span, distinct_days
from daybook.sources.published import PublishedTable, PublishScope, is_soft_deleted


def roll_back(published: PublishedTable) -> None:
    """Restore soft-deleted rows and drop the partial output on their dates."""
    soft_deleted = published.read().where(is_soft_deleted())
    if affected := distinct_days(soft_deleted, "date"):
        published.publish(
            soft_deleted, [PublishScope(dates) for dates in DayRange.runs(affected)]
        )


def resume(published: PublishedTable, report: Callable[[DayRange], DataFrame]) -> None:
    """Finish the publish by recomputing the date range of the soft-deleted rows with ``report``."""
    if window := day_span(published.read().where(is_soft_deleted()), "date"):
        published.publish(report(window), [PublishScope(window)])
