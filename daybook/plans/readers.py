"""Dry runs of warehouse reads: a date-range report and SQL queries against named views."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from daybook.days import Day, DayRange
from daybook.jobs import features, users
from daybook.plans.working_copy import END, START, create_working_copy
from daybook.reports.users.periods import period_comparison, with_previous_period
from daybook.session import new_workspace_path, run_concurrently, materialize_as_parquet
from daybook.sources.exports import Export
from daybook.sources.published import PublishedTable
from daybook.sources.views import register_views

# Each table's date column and the aggregate a consumer would use to validate it.
DAILY_METRICS = {
    "feature_store": ("received_date", "sum(count)"),
    "device_store": ("received_date", "count(DISTINCT f_device_id)"),
    "event_count": ("date", "sum(tryout_count)"),
    "active_users": ("date", "sum(active_users_count)"),
}


def run_period_comparison(
    spark: SparkSession,
    folder: str,
    start: Day = "2024-04-08",
    end: Day | None = "2024-04-21",
) -> DataFrame:
    """Compare each market's user and funnel metrics for a date range with the previous period."""
    dates = DayRange.parse(start, end)
    received = with_previous_period(dates).received_days()
    raw = create_working_copy(
        Export(spark, folder), "app_events", received=received
    ).raw
    return period_comparison(raw.read(received), dates)


def run_warehouse_sql_access(
    spark: SparkSession, folder: str, start: Day = START, end: Day | None = END
) -> DataFrame:
    """Query each table's daily metrics through SQL, before and after an ingest and a purge."""
    export = Export(spark, folder)
    warehouse = create_working_copy(
        export, "app_events", *DAILY_METRICS, received=DayRange.parse(start, end)
    )
    schema = f"daybook_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {schema} LOCATION {{location}}",
        location=new_workspace_path(spark),
    )
    register_views(warehouse, schema)
    before_df = materialize_as_parquet(_query_daily_metrics(spark, schema, "before"))
    run_concurrently(
        spark,
        lambda: features.ingest(warehouse, export.allowlist(), start, end),
        lambda: users.ingest(warehouse, start, end),
        lambda: _purge_soft_deleted(warehouse.event_count),
        lambda: _purge_soft_deleted(warehouse.active_users),
    )
    return before_df.union(_query_daily_metrics(spark, schema, "after"))


def _purge_soft_deleted(table: PublishedTable) -> None:
    table.publish(table.read().limit(0), scopes=[])


def _query_daily_metrics(spark: SparkSession, schema: str, phase: str) -> DataFrame:
    queries = [
        f"SELECT '{name}' AS table_name, {date_col} AS day, count(*) AS row_count, {metric} AS amount "
        f"FROM {schema}.{name} GROUP BY {date_col}"
        for name, (date_col, metric) in DAILY_METRICS.items()
    ]
    return spark.sql(" UNION ALL ".join(queries)).select(lit(phase).alias("phase"), "*")
