"""Approximate active device counts and usage percentiles."""

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.dates import DAILY, MONTHLY, WEEKLY, explode_periods, week_start
from daybook.functions.totals import distinct_sketch
from daybook.operators.events import DEVICE, filter_identified, filter_timely
from daybook.operators.funnel import STAGES, Stages
from daybook.schemas import DATE, TEXT, columns
from daybook.session import new_workspace_path
from daybook.sources.exports import Export
from daybook.sources.tables import DayPartitionedTable

# 2^14 HLL registers: at most 16 KB per sketch, with a 0.8% standard error.
SKETCH_BITS = 14

SKETCHES = columns(received_date=DATE, date=DATE, country=TEXT, devices=BinaryType())
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def open_sketch_store(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the sketch store, a device store alternative that does not grow with device count."""
    return DayPartitionedTable(spark, path, SKETCHES, "received_date", sort_by=["date"])


def ingest_sketches(
    events: DataFrame, days: Container[date], store: DayPartitionedTable
) -> None:
    """Overwrite ``days`` with one sketch per date and country, built from their raw ``events``."""
    groups = filter_identified(filter_timely(events)).groupBy(
        "received_date", "date", "country"
    )
    store.replace_days(
        days, groups.agg(distinct_sketch(DEVICE, SKETCH_BITS).alias("devices"))
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly distinct devices per country from stored sketches."""
    daily_df = sketches.groupBy("date", "country").agg(
        hll_union_agg("devices").alias("devices")
    )
    return (
        daily_df.select(
            "country", "devices", explode_periods("date", [DAILY, WEEKLY, MONTHLY])
        )
        .groupBy(col("period_start").alias("date"), "duration", "country")
        .agg(hll_sketch_estimate(hll_union_agg("devices")).alias("estimated_users"))
    )


def approx_usage_quantiles(events: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Estimate percentiles of weekly try-outs per active device by OS, within 0.01% rank error."""
    usage_df = (
        filter_identified(filter_timely(events))
        .groupBy(week_start("date").alias("week_start"), "os", DEVICE)
        .agg(count_if(col("e_key") == stages.tryout).alias("usage"))
    )
    percentiles = percentile_approx("usage", list(QUANTILES.values()), accuracy=10_000)
    return usage_df.groupBy("week_start", "os").agg(
        count("*").alias("devices"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def run_approx_active_users(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Write a sketch store and use it to estimate active users per period and country."""
    store = open_sketch_store(spark, new_workspace_path(spark))
    ingest_sketches(Export(spark, folder, received).events(), ALL_DAYS, store)
    return approx_active_users(store.read())


def run_approx_usage_quantiles(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Estimate percentiles of weekly try-outs per device."""
    return approx_usage_quantiles(Export(spark, folder, received).events())
