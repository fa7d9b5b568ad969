"""Validate raw events and quarantine those that the ingest jobs would silently drop."""

from collections.abc import Container
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, isnull, when

from daybook.days import MAX_LATENESS_DAYS
from daybook.functions.dates import valid_day
from daybook.schemas import INT, RAW_EVENTS, TEXT, columns
from daybook.session import run_concurrently
from daybook.sources.tables import DayPartitionedTable

REJECTED_SCHEMA = columns(RAW_EVENTS, reason=TEXT, days_late=INT)


class QuarantineTables(NamedTuple):
    """Two tables partitioned by received day. Each raw event is in exactly one of them."""

    accepted: DayPartitionedTable
    quarantine: DayPartitionedTable


def quarantine_tables(spark: SparkSession, path: str) -> QuarantineTables:
    """Return the accepted and quarantine tables under ``path``."""
    return QuarantineTables(
        DayPartitionedTable(
            spark, f"{path}/accepted", RAW_EVENTS, "received_date", rebalance=False
        ),
        DayPartitionedTable(
            spark, f"{path}/quarantine", REJECTED_SCHEMA, "received_date"
        ),
    )


def with_rejection_reason(events: DataFrame) -> DataFrame:
    """Add ``days_late`` and a rejection ``reason``, which is null for valid events."""
    days_late = datediff("received_date", valid_day(col("f_timestamp_day")))
    reason = (
        when(isnull("f_timestamp_day"), "missing_date")
        .when(isnull("days_late"), "bad_date")
        .when(col("days_late") < 0, "future")
        .when(col("days_late") > MAX_LATENESS_DAYS, "too_late")
    )
    return events.withColumn("days_late", days_late).withColumn("reason", reason)


def quarantine_invalid_events(
    events: DataFrame, days: Container[date], tables: QuarantineTables
) -> None:
    """Overwrite ``days`` in both tables by splitting ``events``, the raw rows for those days."""
    classified = with_rejection_reason(events)
    is_accepted = isnull("reason")
    run_concurrently(
        events.sparkSession,
        lambda: tables.accepted.replace_days(days, classified.where(is_accepted)),
        lambda: tables.quarantine.replace_days(days, classified.where(~is_accepted)),
    )
