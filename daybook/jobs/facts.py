"""A fact table of individual product uses by device, for queries the aggregates cannot answer."""

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.labels import product_labels
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import explode_feature_values, filter_timely
from daybook.schemas import DATE, TEXT, columns
from daybook.sources.tables import DayPartitionedTable

FACTS_SCHEMA = columns(
    received_date=DATE,
    date=DATE,
    e_key=TEXT,
    f_device_id=TEXT,
    country=TEXT,
    os=TEXT,
    feature=TEXT,
    sku_or_item=TEXT,
    value=TEXT,
)


def facts_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the fact table, partitioned by received day.

    It has more rows than the raw events and is written without a shuffle.
    """
    return DayPartitionedTable(
        spark, path, FACTS_SCHEMA, "received_date", rebalance=False
    )


def flatten(
    events: DataFrame,
    days: Container[date],
    allowlist: Allowlist,
    facts: DayPartitionedTable,
) -> None:
    """Overwrite ``days`` with the product uses in ``events``, the raw rows for those days."""
    facts.replace_days(
        days,
        explode_feature_values(filter_timely(events), allowlist).withColumns(
            product_labels()
        ),
    )
