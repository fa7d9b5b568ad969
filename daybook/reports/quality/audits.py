"""Audits that reconcile the stores and the published funnel against their source data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    isnull,
    lit,
    map_from_arrays,
    upper,
    when,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.dates import explode_date_range
from daybook.functions.totals import sum_if
from daybook.operators.allowlist import Allowlist
from daybook.operators.calendar import day_bounds
from daybook.operators.funnel import (
    CELL_KEY,
    COUNT_COLUMNS,
    LABEL_COLUMNS,
    PUBLISHED_KEY,
    STAGES,
    Stages,
    has_all_stages,
    aggregate_stage_counts,
)
from daybook.operators.reconciliation import compare_devices, reconcile_feature_store
from daybook.operators.requests import FEATURE, USER
from daybook.operators.rollups import ROLLUP_LABEL, explode_rollup_levels
from daybook.sources.exports import Export
from daybook.sources.published import is_soft_deleted


def store_reconciliation(
    events: DataFrame,
    allowlist: Allowlist,
    feature_store: DataFrame,
    device_store: DataFrame,
) -> DataFrame:
    """Count cells that differ from those recomputed from raw events, per store and received day.

    Covers every day from the first raw delivery to the store's last received day. A ``stale`` day
    must be re-ingested.
    """
    start_date, _ = day_bounds(events, "received_date")

    def join_date_spine(
        family: str, store: DataFrame, comparison: DataFrame
    ) -> DataFrame:
        _, end_date = day_bounds(store, "received_date")
        date_spine = store.sparkSession.range(1).select(
            explode_date_range(start_date, end_date).alias("received_date")
        )
        in_range_df = comparison.where(
            col("received_date").between(start_date, end_date)
        )
        filled_df = (
            date_spine.join(in_range_df, "received_date", "left")
            .fillna(0)
            .fillna(False)
        )
        return filled_df.select(lit(family).alias("family"), "*")

    feature_results = join_date_spine(
        FEATURE,
        feature_store,
        reconcile_feature_store(events, allowlist, feature_store),
    )
    device_results = join_date_spine(
        USER, device_store, compare_devices(events, device_store)
    )
    return feature_results.unionByName(device_results)


def published_rollup_audit(event_count: DataFrame) -> DataFrame:
    """Find ``All`` rollup rows that are missing or do not match the sum of their detail rows.

    Failed or repeated publishes cause these mismatches. So do events whose country or OS is
    literally ``All``, since the published table cannot distinguish them from a rollup.
    """
    current_rows = event_count.where(~is_soft_deleted())
    is_rollup = array_contains(array(*LABEL_COLUMNS), ROLLUP_LABEL)
    expected_rows = explode_rollup_levels(
        current_rows.where(~is_rollup), LABEL_COLUMNS
    ).drop("rollup_level")
    combined_rows = current_rows.withColumn("implied", lit(False)).unionByName(
        expected_rows.withColumn("implied", lit(True))
    )
    expected_cols = [f"expected_{name}" for name in COUNT_COLUMNS]
    totals = (
        combined_rows.where(is_rollup)
        .groupBy(*PUBLISHED_KEY)
        .agg(
            *[sum_if(~col("implied"), name).alias(name) for name in COUNT_COLUMNS],
            *[
                sum_if(col("implied"), name).alias(alias)
                for name, alias in zip(COUNT_COLUMNS, expected_cols)
            ],
        )
    )
    return totals.where(array(*COUNT_COLUMNS) != array(*expected_cols))


def funnel_loss_audit(store: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Split each date's stage counts into published counts and dropped counts by reason."""
    case_insensitive_window = Window.partitionBy(
        "date", "country", "os", "feature", upper("value")
    )
    outcome = (
        when(isnull("country") | isnull("os"), "lost_null_label")
        .when(has_all_stages(), "published")
        .when(
            has_all_stages(
                [F.sum(c).over(case_insensitive_window) for c in COUNT_COLUMNS]
            ),
            "lost_to_case",
        )
        .otherwise("lost_incomplete")
    )
    outcomes = ["published", "lost_null_label", "lost_to_case", "lost_incomplete"]
    counts_by_stage = map_from_arrays(lit(list(stages)), array(*COUNT_COLUMNS))
    return (
        aggregate_stage_counts(store, CELL_KEY, stages)
        .withColumn("fate", outcome)
        .select("date", "fate", explode(counts_by_stage).alias("e_key", "count"))
        .where(col("count") > 0)
        .groupBy("date", "e_key")
        .agg(
            F.sum("count").alias("total"),
            *[sum_if(col("fate") == name, "count").alias(name) for name in outcomes],
        )
    )


def run_store_reconciliation(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Reconcile both stores against the raw events for each received day."""
    export = Export(spark, folder, received)
    stores = export.feature_store(), export.device_store()
    return store_reconciliation(export.events(), export.allowlist(), *stores)


def run_published_rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report published rollups that do not match their detail rows."""
    return published_rollup_audit(Export(spark, folder).event_count())


def run_funnel_loss_audit(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report usage excluded from the published funnel, by reason."""
    return funnel_loss_audit(Export(spark, folder, received).feature_store())
