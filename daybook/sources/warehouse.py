"""Warehouse tables for one deployment: raw deliveries, two stores and two published tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook import schemas
from daybook.days import DayRange
from daybook.sources.database import Database, DatabaseTable
from daybook.sources.deliveries import DeliveryReader
from daybook.sources.published import PublishedFiles, PublishedTable
from daybook.sources.tables import DayPartitionedTable, UnpartitionedTable


@dataclass(frozen=True)
class Warehouse:
    """Raw events feed stores partitioned by received date, which feed the published tables."""

    raw: DeliveryReader
    feature_store: DayPartitionedTable
    device_store: DayPartitionedTable
    event_count: PublishedTable
    active_users: PublishedTable

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        raw_path: str | None = None,
        database: Database | None = None,
    ) -> Warehouse:
        """Open the standard layout under ``path`` without creating any files or tables.

        Raw events are read from ``<path>/raw`` unless ``raw_path`` is given. With a ``database``,
        results go to its tables ``event_count`` and ``active_users`` instead of Parquet.
        """

        def open_store(name, schema, **options):
            return DayPartitionedTable(
                spark, f"{path}/{name}", schema, "received_date", **options
            )

        def open_published(name, schema, table_cls, *partition_args, **options):
            if database is not None:
                return DatabaseTable(spark, database, name, schema)
            return PublishedFiles(
                table_cls(spark, f"{path}/{name}", schema, *partition_args, **options)
            )

        product_columns = ["feature", "value"]
        return cls(
            raw=DeliveryReader(spark, raw_path or f"{path}/raw"),
            feature_store=open_store(
                "feature_store",
                schemas.FEATURE_STORE,
                sort_by=["date", "e_key", *product_columns],
                alike=product_columns,
            ),
            device_store=open_store(
                "device_store", schemas.DEVICE_STORE, sort_by=["date"]
            ),
            event_count=open_published(
                "event_count",
                schemas.EVENT_COUNT,
                DayPartitionedTable,
                "date",
                alike=["value"],
            ),
            active_users=open_published(
                "active_users", schemas.ACTIVE_USERS, UnpartitionedTable
            ),
        )


def read_by_event_date(store: DayPartitionedTable, dates: DayRange) -> DataFrame:
    """Read rows for the given event dates, pruning partitions that cannot contain them."""
    return store.read(dates.received_days()).where(dates.covers("date"))
