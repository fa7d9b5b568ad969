"""Dry run of a device erasure on table copies, including the purge of superseded files."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from daybook import schemas
from daybook.jobs.erasure import DeviceErasure
from daybook.session import run_concurrently, materialize_as_parquet
from daybook.sources.exports import Export
from daybook.sources.scratch import ScratchEvents, ScratchTable

# IDs that do not identify a specific device: the all-zero placeholder and the empty string.
PLACEHOLDER_IDS = ("00000000-0000-0000-0000-000000000000", "")


class ErasableCopy:
    """A copy of an export's raw events and both stores, each partitioned by received date."""

    def __init__(self, export: Export):
        self._allowlist = export.allowlist()
        self.events = ScratchEvents(export.spark)
        self.feature_store, self.device_store = (
            ScratchTable(export.spark, schema, "received_date")
            for schema in (schemas.FEATURE_STORE, schemas.DEVICE_STORE)
        )
        run_concurrently(
            export.spark,
            lambda: self.events.overwrite(export.events()),
            lambda: self.feature_store.overwrite(export.feature_store()),
            lambda: self.device_store.overwrite(export.device_store()),
        )

    def steps(self, erasure: DeviceErasure) -> list[Callable[[], None]]:
        """Return the steps of a full erasure, ordered so that a restart after any step is safe."""
        return [
            lambda: erasure.recount(self.feature_store, self.events, self._allowlist),
            self.feature_store.purge,
            lambda: erasure.remove_from(self.device_store),
            self.device_store.purge,
            lambda: erasure.remove_from(self.events),
            self.events.purge,
        ]

    def census(self, phase: str) -> DataFrame:
        """Count rows (``rows_<phase>``) and uses (``count_<phase>``) per table and received date."""
        tables = {
            "app_events": self.events.read().select("received_date"),
            "device_store": self.device_store.read().select("received_date"),
            "feature_store": self.feature_store.read().select("received_date", "count"),
        }
        tagged_dfs = [
            df.withColumn("table_name", lit(name)) for name, df in tables.items()
        ]
        union_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
        )
        return union_df.groupBy("table_name", "received_date").agg(
            count("*").alias(f"rows_{phase}"), F.sum("count").alias(f"count_{phase}")
        )


def run_device_erasure(
    spark: SparkSession, folder: str, device_ids: Sequence[str] = PLACEHOLDER_IDS
) -> DataFrame:
    """Erase the devices and return daily before/after counts for the raw events and both stores."""
    erasure = DeviceErasure(device_ids)
    working_copy = ErasableCopy(Export(spark, folder))
    before_df = materialize_as_parquet(working_copy.census("before"))
    for step in working_copy.steps(erasure):
        step()
    return before_df.join(
        working_copy.census("after"), ["table_name", "received_date"], "left"
    ).select(
        "table_name",
        "received_date",
        "rows_before",
        zeroifnull("rows_after").alias("rows_after"),
        "count_before",
        when(col("count_before").isNotNull(), zeroifnull("count_after")).alias(
            "count_after"
        ),
    )
