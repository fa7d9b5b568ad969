"""Predict final counts for dates that are still receiving late-arriving events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, try_divide, when

from daybook.days import MAX_LATENESS_DAYS
from daybook.functions.dates import days_late
from daybook.functions.totals import sum_if
from daybook.operators.calendar import day_bounds
from daybook.operators.events import named
from daybook.operators.funnel import STAGES, Stages
from daybook.sources.exports import Export


def late_count_nowcast(feature_store: DataFrame, stages: Stages = STAGES) -> DataFrame:
    """Divide each incomplete date's count by the completeness of finalised dates at the same age.

    Each stage and OS has its own completeness curve, estimated from the dates whose 30-day lateness
    window is fully covered by the feature store.
    """
    first_received, last_received = day_bounds(feature_store, "received_date")
    current_age = datediff(last_received, "date")
    is_incomplete = current_age < MAX_LATENESS_DAYS
    window = Window.partitionBy("e_key", "os")
    finalised_count = F.sum("settled_count")
    completeness = try_divide(
        finalised_count.over(window.orderBy("age")), finalised_count.over(window)
    )
    return (
        named(feature_store, *stages)
        .groupBy(
            "e_key",
            "os",
            when(is_incomplete, current_age).otherwise(days_late()).alias("age"),
        )
        .agg(
            sum_if(is_incomplete, "count").alias("seen_count"),
            sum_if(~is_incomplete & (col("date") >= first_received), "count").alias(
                "settled_count"
            ),
        )
        .withColumn("completeness", completeness)
        .where(col("seen_count") > 0)
        .select(
            date_sub(last_received, "age").alias("date"),
            "e_key",
            "os",
            "seen_count",
            "completeness",
        )
        .withColumn("predicted_count", try_divide("seen_count", "completeness"))
    )


def run_late_count_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict final counts for the last 30 dates in the feature store."""
    return late_count_nowcast(Export(spark, folder).feature_store())
