"""Reports on late-arriving events and their impact on already published metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from daybook.days import ALL_DAYS, MAX_LATENESS_DAYS, DayRange
from daybook.functions.dates import days_late
from daybook.functions.totals import sum_if
from daybook.operators.calendar import last_day
from daybook.operators.events import (
    DEVICE,
    parse_events,
    filter_identified,
    is_timely,
    filter_timely,
)
from daybook.sources.exports import Export


def lateness_profile(events: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per country and OS, to evaluate the 30-day lateness limit.

    Events beyond the limit are included. Percentiles are computed from a histogram of whole days,
    so large countries cause no skew after the first aggregation.
    """
    delay_days, total = col("late"), F.sum("count")
    group_window = Window.partitionBy("country", "os")

    def percentile(percent: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("in_group") * percent
        return F.min(when(reaches_percentile, delay_days)).alias(f"p{percent}_days")

    return (
        parse_events(events)
        .groupBy("country", "os", days_late().alias("late"))
        .count()
        .where(delay_days >= 0)
        .withColumns(
            {
                "so_far": total.over(group_window.orderBy(delay_days)),
                "in_group": total.over(group_window),
            }
        )
        .groupBy("country", "os")
        .agg(
            total.alias("events"),
            *map(percentile, (50, 90, 99)),
            (sum_if(delay_days == 0, "count") / total).alias("same_day_share"),
            (sum_if(delay_days > MAX_LATENESS_DAYS, "count") / total).alias(
                "too_late_share"
            ),
        )
    )


def late_data_restatement(events: DataFrame) -> DataFrame:
    """Count each date's distinct devices as of 0 to 30 days later, up to the last received day."""
    by_device_date = filter_identified(filter_timely(events)).groupBy("date", DEVICE)
    delay_counts = (
        by_device_date.agg(F.min(days_late()).alias("late"))
        .groupBy("date", "late")
        .count()
    )
    return (
        delay_counts.withColumn(
            "days_after", explode(sequence(lit(0), lit(MAX_LATENESS_DAYS)))
        )
        .where(date_add("date", "days_after") <= last_day(events, "received_date"))
        .groupBy("date", "days_after")
        .agg(
            sum_if(col("late") <= col("days_after"), "count").alias("known_users"),
            F.sum("count").alias("final_users"),
        )
        .withColumn("completeness", col("known_users") / col("final_users"))
    )


def device_clock_faults(events: DataFrame) -> DataFrame:
    """Find devices whose events mostly fail date validation, which suggests clock skew.

    A device with no ``kept_events`` is missing from every user count. ``usual_days_late`` is the
    most frequent delay among its dropped events, with ties broken by the smallest. It is negative
    if the clock runs ahead, and null if no dropped event has a parseable date.
    """
    is_valid = col("kept")
    delay_days = col("late")
    frequency_order = when(
        ~is_valid & delay_days.isNotNull(), struct(-col("count"), delay_days)
    )
    return (
        filter_identified(parse_events(events))
        .withColumn("kept", coalesce(is_timely(), lit(False)))
        .groupBy(DEVICE, is_valid, when(~is_valid, days_late()).alias("late"))
        .count()
        .groupBy(DEVICE)
        .agg(
            F.sum("count").alias("events"),
            sum_if(is_valid, "count").alias("kept_events"),
            sum_if(~is_valid & delay_days.isNull(), "count").alias("undated_events"),
            min_by(delay_days, frequency_order).alias("usual_days_late"),
        )
        .where(col("kept_events") * 2 < col("events"))
    )


def run_lateness_profile(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report delay percentiles per country and OS."""
    return lateness_profile(Export(spark, folder, received).events())


def run_late_data_restatement(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report how each date's active user count grew as late events arrived."""
    return late_data_restatement(Export(spark, folder, received).events())


def run_device_clock_faults(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report devices whose events are mostly dropped due to clock skew or malformed dates."""
    return device_clock_faults(Export(spark, folder, received).events())
