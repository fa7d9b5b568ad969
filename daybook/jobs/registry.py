"""A registry of each device's first and last active date, updated incrementally from deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from daybook.operators.events import DEVICE, filter_identified
from daybook.schemas import DATE, TEXT, columns
from daybook.sources.tables import UnpartitionedTable

REGISTRY_SCHEMA = columns(f_device_id=TEXT, first_date=DATE, last_date=DATE)


def registry_table(spark: SparkSession, path: str) -> UnpartitionedTable:
    """Return the device registry table.

    A day's deliveries affect devices throughout the table, so it is overwritten in full.
    """
    return UnpartitionedTable(spark, path, REGISTRY_SCHEMA)


def merge_activity(registry: UnpartitionedTable, activity: DataFrame) -> None:
    """Upsert each device's first and last date from timely events or device store rows.

    Min and max are commutative and idempotent, so deliveries can be merged in any order and more
    than once. Using one aggregation instead of a join avoids skew from hot keys.
    """
    updates = filter_identified(activity).select(
        DEVICE, col("date").alias("first_date"), col("date").alias("last_date")
    )
    by_device = registry.read().unionByName(updates).groupBy(DEVICE)
    registry.overwrite(
        by_device.agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def changes_since(registry: UnpartitionedTable, version: int) -> DataFrame:
    """Return the registry with devices marked inserted, updated or unchanged since ``version``."""
    dates = struct("first_date", "last_date")
    previous = registry.read(version=version).select(DEVICE, dates.alias("earlier"))
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") != dates, "updated")
        .otherwise("unchanged")
    )
    joined = registry.read().join(previous, DEVICE, "left")
    return joined.select(*REGISTRY_SCHEMA.names, change_type.alias("change_type"))
