"""Read exported tables, each a Parquet file or directory named ``<table>.parquet``.

A warehouse directory is also supported. Its raw events and current tables are read in place, so
reports do not need a copy; only ``feature_keys.parquet`` must be added to that directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.days import ALL_DAYS, DayRange
from daybook.operators.allowlist import Allowlist
from daybook.sources.folders import Folder
from daybook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Export:
    """Read-only access to the exported tables, each with its declared schema.

    Raw events and stores are filtered to the ``received`` date range. When reading from a
    warehouse, other partitions are pruned before file listing.
    """

    spark: SparkSession
    folder: str
    received: DayRange = ALL_DAYS

    def events(self) -> DataFrame:
        """Read the raw app events, including their received date."""
        return self._read("app_events", schemas.RAW_EVENTS, live_name="raw")

    def feature_keys(self) -> DataFrame:
        """Read the map keys that identify features. The result may contain duplicates."""
        return self._read("feature_keys", schemas.FEATURE_KEYS)

    def allowlist(self) -> Allowlist:
        """Build an allowlist of feature keys for filtering events."""
        return Allowlist.from_table(self.feature_keys())

    def feature_store(self) -> DataFrame:
        """Read the product usage counts from previous ingestion runs."""
        return self._read("feature_store", schemas.FEATURE_STORE)

    def device_store(self) -> DataFrame:
        """Read the active devices recorded by previous ingestion runs."""
        return self._read("device_store", schemas.DEVICE_STORE)

    def event_count(self) -> DataFrame:
        """Read the most recently published funnel counts."""
        return self._read("event_count", schemas.EVENT_COUNT)

    def active_users(self) -> DataFrame:
        """Read the most recently published active and new user counts."""
        return self._read("active_users", schemas.ACTIVE_USERS)

    def run_requests(self) -> DataFrame:
        """Read the queued job run requests, as entered by operators."""
        return self._read("run_requests", schemas.RUN_REQUESTS)

    def _read(
        self, table: str, schema: StructType, live_name: str | None = None
    ) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        live_name = live_name or table
        has_date_filter = self.received != ALL_DAYS and "received_date" in schema.names
        if not self._exists(path) and self._exists(f"{self.folder}/{live_name}"):
            live_table = getattr(Warehouse.at(self.spark, self.folder), live_name)
            return (
                live_table.read(self.received) if has_date_filter else live_table.read()
            )
        df = self.spark.read.schema(schema).parquet(path)
        return (
            df.where(self.received.covers("received_date")) if has_date_filter else df
        )

    def _exists(self, path: str) -> bool:
        return Folder(self.spark, path).exists()
