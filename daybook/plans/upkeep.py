"""Dry runs of the backfills and of the jobs that maintain auxiliary tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.days import ALL_DAYS, Day, parse_day
from daybook.jobs import archive, backfill, compaction, facts, quarantine, registry
from daybook.operators.events import filter_timely
from daybook.plans.working_copy import create_working_copy
from daybook.session import new_workspace_path
from daybook.sources.exports import Export

ADDED_KEYS = ("nailcolor_item_guid", "nailcolor_sku_guid", "freckles_pattern_guid")


def run_requested_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all queued update requests and return a per-day summary for both stores.

    The backfill is stopped after committing seven days and then resumed.
    """
    export = Export(spark, folder)
    warehouse = create_working_copy(
        export, "app_events", "feature_store", "device_store"
    )
    job = backfill.RequestedBackfill(
        warehouse, export.allowlist(), export.run_requests(), "queue"
    )
    job.run(days_per_commit=7, max_commits=1)
    job.run(days_per_commit=92)
    return job.summary()


def run_stale_day_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair days that are out of sync with their raw events and return the full funnel table."""
    export = Export(spark, folder)
    warehouse = create_working_copy(
        export, "app_events", "feature_store", "event_count"
    )
    backfill.repair_stale_days(warehouse, export.allowlist())
    return warehouse.event_count.read().drop("latest")


def run_new_key_backfill(
    spark: SparkSession, folder: str, added_keys: Sequence[str] = ADDED_KEYS
) -> DataFrame:
    """Backfill newly allowlisted keys for every stored day and return the full feature store."""
    warehouse = create_working_copy(
        Export(spark, folder), "app_events", "feature_store"
    )
    backfill.backfill_keys(warehouse, added_keys)
    return warehouse.feature_store.read()


def run_feature_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rows with duplicate keys and return the full feature store."""
    warehouse = create_working_copy(Export(spark, folder), "feature_store")
    compaction.compact_features(warehouse, ALL_DAYS.start, ALL_DAYS.end)
    return warehouse.feature_store.read()


def run_device_registry_upsert(
    spark: SparkSession, folder: str, second_batch_start: Day = "2024-04-16"
) -> DataFrame:
    """Seed the registry from the device store, upsert two event batches and report the changes."""
    export = Export(spark, folder)
    table = registry.registry_table(spark, new_workspace_path(spark))
    registry.merge_activity(table, export.device_store())
    starting_version = table.version().number
    in_first_batch = col("received_date") < parse_day(second_batch_start)
    for batch_filter in (in_first_batch, ~in_first_batch):
        registry.merge_activity(
            table, filter_timely(export.events().where(batch_filter))
        )
    return registry.changes_since(table, starting_version)


def run_settled_counts_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the feature store's finalized dates and return the archive."""
    table = archive.archive_table(spark, new_workspace_path(spark))
    archive.archive_finalized_dates(Export(spark, folder).feature_store(), table)
    return table.read()


def run_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw events and return them with their rejection reasons."""
    tables = quarantine.quarantine_tables(spark, new_workspace_path(spark))
    quarantine.quarantine_invalid_events(
        _partition_events_by_day(Export(spark, folder)), ALL_DAYS, tables
    )
    return tables.quarantine.read().select(
        "received_date",
        "e_key",
        "f_timestamp_day",
        "f_device_id",
        "reason",
        "days_late",
    )


def run_feature_use_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten all raw events and return the fact table, with one row per product use."""
    export = Export(spark, folder)
    table = facts.facts_table(spark, new_workspace_path(spark))
    facts.flatten(_partition_events_by_day(export), ALL_DAYS, export.allowlist(), table)
    return table.read()


def _partition_events_by_day(export: Export) -> DataFrame:
    """Rebalance the exported events by received date to mimic a read from daily partitions."""
    return export.events().hint("rebalance", "received_date")
