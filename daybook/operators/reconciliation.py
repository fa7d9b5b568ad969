"""Comparing a store, cell by cell, with what the raw events give now."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, xxhash64

from daybook.functions.totals import sum_columns
from daybook.operators.activity import device_days
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import explode_feature_values, filter_timely
from daybook.operators.funnel import STORE_KEY


def reconcile_feature_store(
    events: DataFrame, allowlist: Allowlist, store: DataFrame
) -> DataFrame:
    """Per received day, how the feature store's cells differ from the counts of ``events``."""
    uses = explode_feature_values(filter_timely(events), allowlist).select(*STORE_KEY)
    return _compare_cell_counts(uses, store.withColumnRenamed("count", "stored"))


def compare_devices(events: DataFrame, store: DataFrame) -> DataFrame:
    """Per received day, how the device store differs from holding each device day once."""
    return _compare_cell_counts(device_days(events), store.withColumn("stored", lit(1)))


def _compare_cell_counts(expected: DataFrame, store: DataFrame) -> DataFrame:
    """Set the rows per cell against its ``stored`` amount, in one aggregation and no join."""
    sides = expected.withColumn("raw", lit(1)).unionByName(
        store, allowMissingColumns=True
    )
    raw, stored = col("raw"), col("stored")
    return (
        sides.groupBy("received_date", *_hash_cell_labels(expected.columns))
        .agg(*sum_columns("raw", "stored"))
        .groupBy("received_date")
        .agg(
            count_if(stored.isNull()).alias("only_in_raw"),
            count_if(raw.isNull()).alias("only_in_store"),
            count_if(raw != stored).alias("differing"),
            count_if(raw == stored).alias("matching"),
            bool_or(~raw.eqNullSafe(stored)).alias("stale"),
        )
    )


def _hash_cell_labels(labels: Sequence[str]) -> list[Column]:
    """A 128-bit hash that stands for a cell, in a fraction of the room that its labels take.

    A hash passes over nulls, so it is also told which of the labels are null.
    """
    parts = [*map(isnull, labels), *labels]
    return [
        xxhash64(*parts).alias("cell_high"),
        xxhash64(*parts[::-1]).alias("cell_low"),
    ]
