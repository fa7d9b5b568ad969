"""Dry runs of the feature jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.days import Day, DayRange
from daybook.jobs import changes, features, repair
from daybook.operators.funnel import funnel_counts
from daybook.plans.working_copy import (
    END,
    NIGHTLY_RUN_DATES,
    RUN_DATE,
    START,
    create_working_copy,
)
from daybook.session import new_workspace_path
from daybook.sources.exports import Export
from daybook.sources.published import PublishScope

UPDATED_TABLES = ("app_events", "feature_store", "event_count")


def run_feature_ingest(
    spark: SparkSession, folder: str, start: Day = START, end: Day | None = END
) -> DataFrame:
    """Re-ingest a range of received dates and return the full feature store."""
    export = Export(spark, folder)
    received = DayRange.parse(start, end)
    warehouse = create_working_copy(
        export, "app_events", "feature_store", received=received
    )
    features.ingest(warehouse, export.allowlist(), start, end)
    return warehouse.feature_store.read()


def run_feature_result(
    spark: SparkSession, folder: str, start: Day = START, end: Day | None = END
) -> DataFrame:
    """Republish the event dates a received range can affect and return the full funnel table."""
    warehouse = create_working_copy(
        Export(spark, folder), "feature_store", "event_count"
    )
    features.publish(warehouse, start, end)
    return warehouse.event_count.read().drop("latest")


def run_feature_update(
    spark: SparkSession, folder: str, start: Day = START, end: Day | None = END
) -> DataFrame:
    """Ingest and publish a range of received dates, then return the full funnel table."""
    export = Export(spark, folder)
    received = DayRange.parse(start, end)
    warehouse = create_working_copy(export, *UPDATED_TABLES, received=received)
    features.update(warehouse, export.allowlist(), start, end)
    return warehouse.event_count.read().drop("latest")


def run_feature_init(
    spark: SparkSession, folder: str, run_date: Day = RUN_DATE
) -> DataFrame:
    """Build and return the published funnel table from the raw event history alone."""
    export = Export(spark, folder)
    warehouse = create_working_copy(export, "app_events")
    features.init(warehouse, export.allowlist(), run_date)
    return warehouse.event_count.read().drop("latest")


def run_feature_nightly_updates(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[Day] = NIGHTLY_RUN_DATES,
    interrupted_date: Day = NIGHTLY_RUN_DATES[1],
) -> DataFrame:
    """Run nightly updates with one simulated restart and return the full funnel table.

    The first attempt on ``interrupted_date`` stages its output without committing it, so readers
    see the previous night's table until the update is rerun.
    """
    export = Export(spark, folder)
    received = DayRange.spanning(run_dates)
    warehouse = create_working_copy(export, *UPDATED_TABLES, received=received)
    allowlist = export.allowlist()
    for run_date in run_dates:
        if run_date == interrupted_date:
            window = DayRange.parse(run_date).event_dates()
            features.ingest(warehouse, allowlist, run_date)
            warehouse.event_count.stage(
                features.report(warehouse, window), [PublishScope(window)]
            )
        features.update(warehouse, allowlist, run_date)
    return warehouse.event_count.read().drop("latest")


def run_feature_publish_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back an interrupted publish and return the full funnel table."""
    published = create_working_copy(Export(spark, folder), "event_count").event_count
    repair.roll_back(published)
    return published.read()


def run_feature_publish_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted publish and return the full funnel table."""
    warehouse = create_working_copy(
        Export(spark, folder), "feature_store", "event_count"
    )
    repair.resume(warehouse.event_count, partial(features.report, warehouse))
    return warehouse.event_count.read().drop("latest")


def run_feature_publish_changes(
    spark: SparkSession, folder: str, start: Day = START, end: Day | None = END
) -> DataFrame:
    """Merge a recomputed date window and return the change log of inserts, updates and deletes."""
    window = DayRange.parse(start, end).event_dates()
    export = Export(spark, folder)
    published = create_working_copy(export, "event_count").event_count.table
    change_log = changes.changes_table(spark, new_workspace_path(spark))
    recomputed_df = funnel_counts(export.feature_store().where(window.covers("date")))
    changes.merge(published, recomputed_df, window, change_log)
    return change_log.read()
