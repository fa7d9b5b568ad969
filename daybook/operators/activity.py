"""Compute daily and weekly active and new user counts from raw events.

Windows partitioned by device only process one row per active date. This avoids skew: a placeholder
id that sends a third of all events has no more rows than any device that is active every day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    greatest,
    lag,
    lit,
    when,
)

from daybook.days import ALL_DAYS
from daybook.functions.dates import (
    DAILY,
    WEEKLY,
    count_received_days,
    explode_periods,
    week_start,
)
from daybook.operators.events import DEVICE, filter_identified, filter_timely


def device_days(events: DataFrame) -> DataFrame:
    """Build device store rows: the distinct received date, date and device of timely events."""
    return filter_timely(events).select("received_date", "date", DEVICE).distinct()


def active_dates(df: DataFrame) -> DataFrame:
    """Return each non-null device's distinct dates, from parsed events or device store rows."""
    return filter_identified(df).select(DEVICE, "date").distinct()


def device_window(order_by: str = "date") -> WindowSpec:
    """Return a per-device window in time order. Reduce to one row per day or week before use."""
    return Window.partitionBy(DEVICE).orderBy(order_by)


def user_counts(store: DataFrame) -> DataFrame:
    """Count daily and weekly active and new users in device store rows, using the legacy rules.

    A device counts on a date once per received date, null ids count as one device, "new" means
    first seen in the input, and periods without new devices are omitted.
    :func:`distinct_user_counts` has none of these quirks.
    """
    arrivals = store.groupBy(DEVICE, "date").agg(
        count_received_days().alias("arrivals")
    )
    counts = _count_users_by_period(arrivals, F.sum("arrivals"))
    return counts.where(col("new_users_count") > 0).orderBy("date", "duration")


def distinct_user_counts(
    df: DataFrame, start_monday: date = ALL_DAYS.start
) -> DataFrame:
    """Count distinct and new non-null devices per active day and week, from ``start_monday`` on.

    Earlier dates only show that a device is not new, so they collapse to one row before the shuffle.
    """
    start_date = lit(start_monday.isoformat()).cast("date")
    clamped = df.withColumn("date", greatest("date", date_sub(start_date, 1)))
    return _count_users_by_period(active_dates(clamped), count("*")).where(
        col("date") >= start_date
    )


def _count_users_by_period(device_dates: DataFrame, daily_active: Column) -> DataFrame:
    """Count daily and weekly users in one pass, using a device's first active date in each week."""
    previous_date = col("previous")
    daily_counts = (
        device_dates.withColumn("previous", lag("date").over(device_window()))
        .groupBy("date")
        .agg(
            daily_active.alias("active"),
            count_if(
                previous_date.isNull() | (previous_date < week_start("date"))
            ).alias("entering_week"),
            count_if(previous_date.isNull()).alias("new"),
        )
    )
    return roll_up_daily_and_weekly(daily_counts)


def roll_up_daily_and_weekly(daily_counts: DataFrame) -> DataFrame:
    """Build published rows from per-date ``active``, ``entering_week`` and ``new`` device counts."""
    active = when(col("duration") == DAILY, col("active")).otherwise(
        col("entering_week")
    )
    return (
        daily_counts.select("*", explode_periods("date", [DAILY, WEEKLY]))
        .groupBy(col("period_start").alias("date"), "duration")
        .agg(
            F.sum(active).alias("active_users_count"),
            F.sum("new").alias("new_users_count"),
        )
    )
