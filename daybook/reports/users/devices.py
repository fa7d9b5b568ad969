"""Per-device history reports. Windows operate on at most one row per device and active date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.operators.activity import active_dates, device_window
from daybook.operators.events import DEVICE, filter_identified, filter_timely
from daybook.sources.exports import Export


def activity_streaks(activity: DataFrame) -> DataFrame:
    """Compute each device's active days, consecutive-day streaks and longest inactivity gap."""
    window = device_window()
    streak_cols = {
        "streak": date_sub("date", row_number().over(window)),
        "pause": coalesce(datediff("date", lag("date").over(window)) - 1, lit(0)),
    }
    streaks = (
        active_dates(activity)
        .withColumns(streak_cols)
        .groupBy(DEVICE, "streak")
        .agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            count("*").alias("days"),
            F.max("pause").alias("pause"),
        )
    )
    return streaks.groupBy(DEVICE).agg(
        F.min("start").alias("first_date"),
        F.max("end").alias("last_date"),
        F.sum("days").alias("active_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        min_by("start", struct(-col("days"), "start")).alias("longest_streak_start"),
        F.max("pause").alias("longest_pause"),
    )


def device_country_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's country for point-in-time lookups.

    Each active date is assigned the most frequent country among the device's events on that date.
    Validity ranges are contiguous, and the latest has a null ``valid_to``.
    """
    most_frequent_country = min_by("country", struct(-col("count"), "country"))
    country_changed = col("country") != lag("country").over(device_window())
    next_valid_from = lead("valid_from").over(device_window("valid_from"))
    return (
        filter_identified(filter_timely(events))
        .where(col("country").isNotNull())
        .groupBy(DEVICE, "date", "country")
        .count()
        .groupBy(DEVICE, "date")
        .agg(most_frequent_country.alias("country"))
        .withColumn("moved", country_changed)
        .withColumn("stay", count_if("moved").over(device_window()))
        .groupBy(DEVICE, "stay", "country")
        .agg(F.min("date").alias("valid_from"), count("*").alias("active_days"))
        .withColumn("valid_to", date_sub(next_valid_from, 1))
        .select(DEVICE, "valid_from", "valid_to", "country", "active_days")
    )


def run_activity_streaks(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report each device's activity streaks and inactivity gaps."""
    return activity_streaks(Export(spark, folder, received).device_store())


def run_device_country_history(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report each device's country history with validity ranges."""
    return device_country_history(Export(spark, folder, received).events())
