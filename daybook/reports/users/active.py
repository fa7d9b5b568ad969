"""Exact counts of active devices by period, country and feature."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.bitsets import bitset_of
from daybook.functions.dates import DAILY, MONTHLY, WEEKLY, month_start, explode_periods
from daybook.functions.totals import sum_if
from daybook.operators.activity import active_dates, device_window
from daybook.operators.allowlist import Allowlist
from daybook.operators.calendar import calendar
from daybook.operators.events import (
    DEVICE,
    explode_events_and_features,
    filter_identified,
    filter_timely,
)
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.rollups import explode_rollup_levels
from daybook.sources.exports import Export

TRAILING_DAYS = (1, 7, 30)


def active_users_cube(events: DataFrame) -> DataFrame:
    """Count daily, weekly and monthly active and new devices, with all country and OS rollups.

    A device seen in several countries counts once in each and once in their rollup. It is new in
    the period containing its earliest date overall. At each rollup level, only the device's first
    row in a period is counted: the one whose previous date is null or before the period start.
    Its twelve exploded rows therefore need no shuffle or in-memory state for deduplication; each
    task holds only the counts.
    """
    dimensions = ["country", "os"]
    grouping_sets = [dimensions, ["country"], ["os"]]
    previous_dates = [
        lag("date").over(Window.partitionBy(DEVICE, *group_cols).orderBy("date"))
        for group_cols in grouping_sets
    ]
    period_activity = (
        filter_identified(filter_timely(events))
        .select(DEVICE, "date", *dimensions)
        .distinct()
        .withColumn("first_date", F.min("date").over(device_window()))
        .withColumn("previous_anywhere", lag("date").over(device_window()))
        .withColumn("previous", array(*previous_dates, "previous_anywhere"))
        .select("*", explode_periods("date", [DAILY, WEEKLY, MONTHLY]))
    )
    previous_date = col("previous")[col("rollup_level")]
    period_start = col("period_start")
    return (
        explode_rollup_levels(period_activity, dimensions)
        .where(previous_date.isNull() | (previous_date < period_start))
        .groupBy("period_start", "duration", *dimensions, "rollup_level")
        .agg(
            count("*").alias("active_users_count"),
            count_if(col("first_date") >= period_start).alias("new_users_count"),
        )
        .withColumnRenamed("period_start", "date")
    )


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day distinct device counts and stickiness per date.

    Each active date is carried forward until the device's next one, so a device counts only once.
    Rows are pre-aggregated by date and gap length before being exploded over the following days.
    """
    max_window_days = max(TRAILING_DAYS)
    gap_days = least(
        datediff(lead("date").over(device_window()), "date"), lit(max_window_days)
    )
    user_counts = [
        sum_if(col("age") < n, "count").alias(f"users_{n}d") for n in TRAILING_DAYS
    ]
    rolling_counts = (
        active_dates(activity)
        .withColumn("wait", gap_days)
        .groupBy("date", "wait")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("wait") - 1)))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*user_counts)
    )
    filled_counts = (
        calendar(filter_identified(activity), "date")
        .join(rolling_counts, "date", "left")
        .fillna(0)
    )
    return filled_counts.withColumn("stickiness", try_divide("users_1d", "users_30d"))


def activity_frequency(activity: DataFrame) -> DataFrame:
    """Count each month's devices by active days, to separate frequent from occasional users.

    ``share_at_least`` is the share of the month's devices with at least that many active days.
    """
    month_window = Window.partitionBy("month_start")
    device_total = F.sum("devices")
    cumulative_devices = device_total.over(month_window.orderBy(desc("active_days")))
    return (
        filter_identified(activity)
        .groupBy(DEVICE, month_start("date").alias("month_start"))
        .agg(bit_count(bitset_of(dayofmonth("date"))).alias("active_days"))
        .groupBy("month_start", "active_days")
        .agg(count("*").alias("devices"))
        .withColumn("share", col("devices") / device_total.over(month_window))
        .withColumn(
            "share_at_least", cumulative_devices / device_total.over(month_window)
        )
    )


def feature_penetration(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Compute the shares of daily active devices that tried and that saved each feature."""
    stage_keys = {"tryout": stages.tryout, "save": stages.save}
    active_device_count = F.max("devices").over(Window.partitionBy("date"))
    shares = {
        f"{stage}_share": col(f"{stage}_users") / active_device_count
        for stage in stage_keys
    }
    return (
        explode_events_and_features(
            filter_identified(filter_timely(events)), allowlist, *stage_keys.values()
        )
        .groupBy("date", "feature", DEVICE)
        .agg(
            *[
                bool_or(col("e_key") == event_key).alias(stage)
                for stage, event_key in stage_keys.items()
            ]
        )
        .groupBy("date", "feature")
        .agg(
            count("*").alias("devices"),
            *[count_if(s).alias(f"{s}_users") for s in stage_keys],
        )
        .withColumns({"active_users_count": active_device_count, **shares})
        .where(col("feature").isNotNull())
        .drop("devices")
    )


def run_active_users_cube(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report active and new users by period, country and OS, with all rollups."""
    return active_users_cube(Export(spark, folder, received).events())


def run_rolling_active_users(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report rolling 1-, 7- and 30-day active users for every date."""
    return rolling_active_users(Export(spark, folder, received).device_store())


def run_activity_frequency(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report monthly active users by number of active days."""
    return activity_frequency(Export(spark, folder, received).device_store())


def run_feature_penetration(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the shares of daily active users who tried and who saved each feature."""
    export = Export(spark, folder, received)
    return feature_penetration(export.events(), export.allowlist())
