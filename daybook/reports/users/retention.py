"""Retention reports. ``activity`` is any table of devices and dates, and may contain duplicates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    explode_outer,
    first,
    lag,
    least,
    lit,
    product,
    when,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.dates import explode_date_range, month_start, week_start
from daybook.functions.totals import sum_if
from daybook.operators.activity import device_window
from daybook.operators.allowlist import Allowlist
from daybook.operators.calendar import calendar, fill_series, last_day
from daybook.operators.events import (
    DEVICE,
    explode_events_and_features,
    filter_identified,
    filter_timely,
)
from daybook.operators.funnel import STAGES, Stages
from daybook.sources.exports import Export

# Inclusive bounds of a device's second week, in days since its first active date.
SECOND_WEEK = (7, 13)


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of devices grouped by their first active week."""
    cohort_week = F.min("week_start").over(Window.partitionBy(DEVICE))
    retained_counts = (
        _device_weeks(activity)
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", "week_start")
        .agg(count("*").alias("retained_users"))
        .withColumn("last_date", last_day(filter_identified(activity), "date"))
    )
    weeks = explode_date_range(col("cohort_week"), col("last_date"), step=7)
    cohort_size = first("retained_users").over(
        Window.partitionBy("cohort_week").orderBy("week_start")
    )
    group_cols = ["cohort_week", "last_date"]
    return fill_series(
        retained_counts, group_cols, "week_start", "retained_users", weeks
    ).select(
        "cohort_week",
        (datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_after"),
        cohort_size.alias("cohort_size"),
        "retained_users",
        (col("retained_users") / cohort_size).alias("retention"),
    )


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Split weekly active devices into new, retained and reactivated, and count churned devices.

    Each week's totals are carried forward one week, so churn is the previous week's active count
    minus the current week's retained count.
    """
    device_weeks = _device_weeks(activity)
    gap_days = col("gap")
    is_current_week = col("carried") == 0
    retained_count = sum_if(is_current_week & (gap_days == 7), "count")
    weekly_counts = (
        device_weeks.distinct()
        .withColumn("previous", lag("week_start").over(device_window("week_start")))
        .groupBy("week_start", datediff("week_start", "previous").alias("gap"))
        .count()
        .withColumn("carried", explode(lit([0, 7])))
        .groupBy(date_add("week_start", "carried").alias("week_start"))
        .agg(
            sum_if(is_current_week, "count").alias("active_count"),
            sum_if(is_current_week & gap_days.isNull(), "count").alias("new_count"),
            retained_count.alias("retained_count"),
            sum_if(is_current_week & (gap_days > 7), "count").alias("returned_count"),
            (sum_if(~is_current_week, "count") - retained_count).alias("lost_count"),
        )
    )
    return (
        calendar(device_weeks, "week_start", step=7)
        .join(weekly_counts, "week_start", "left")
        .fillna(0)
    )


def first_feature_retention(
    events: DataFrame,
    allowlist: Allowlist,
    prior_activity: DataFrame,
    stages: Stages = STAGES,
) -> DataFrame:
    """Compute second-week retention of new devices, by the features tried on their first day.

    Excludes devices seen earlier in ``prior_activity`` and those whose second week is incomplete.
    Devices with no try-outs on their first day are grouped under a null feature.
    """
    age_days = datediff("date", "first_date")
    devices = (
        explode_events_and_features(
            filter_identified(filter_timely(events)), allowlist, stages.tryout
        )
        .select(DEVICE, "date", "feature")
        .distinct()
        .withColumn("first_date", F.min("date").over(Window.partitionBy(DEVICE)))
        .groupBy(DEVICE, "first_date")
        .agg(
            bool_or(age_days.between(*SECOND_WEEK)).alias("returned"),
            collect_list(when(age_days == 0, col("feature"))).alias("features"),
        )
        .where(
            date_add("first_date", SECOND_WEEK[1]) <= last_day(events, "received_date")
        )
    )
    return (
        _filter_new_devices(devices, prior_activity)
        .withColumn("feature", explode_outer("features"))
        .groupBy("feature")
        .agg(
            count("*").alias("new_users"), count_if("returned").alias("retained_users")
        )
        .withColumn("retention", col("retained_users") / col("new_users"))
    )


def time_to_first_save(
    events: DataFrame, prior_activity: DataFrame, stages: Stages = STAGES
) -> DataFrame:
    """Estimate the share of each month's new devices that save a look within ``days_after`` days.

    Uses the Kaplan-Meier estimator, since a raw share would understate the latest cohort. Devices
    with no save by the last delivery are right-censored: they count as at risk (``waiting``) only
    for the days they were observed. Returns one row per cohort and day on which the share rises.
    """
    first_save = F.min(when(col("e_key") == stages.save, col("date")))
    devices = (
        filter_identified(filter_timely(events))
        .groupBy(DEVICE)
        .agg(F.min("date").alias("first_date"), first_save.alias("first_save"))
    )
    observed_days = datediff(
        coalesce("first_save", last_day(events, "received_date")), "first_date"
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("days_after")
    at_risk_window = cohort_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    survival_factor = 1 - col("first_saves") / col("waiting")
    return (
        _filter_new_devices(devices, prior_activity)
        .withColumns(
            {"cohort_month": month_start("first_date"), "days_after": observed_days}
        )
        .groupBy("cohort_month", "days_after")
        .agg(count("*").alias("leaving"), count("first_save").alias("first_saves"))
        .withColumn("waiting", F.sum("leaving").over(at_risk_window))
        .withColumn("saved_share", 1 - product(survival_factor).over(cohort_window))
        .where(col("first_saves") > 0)
        .select("cohort_month", "days_after", "waiting", "first_saves", "saved_share")
    )


def _filter_new_devices(devices: DataFrame, prior_activity: DataFrame) -> DataFrame:
    """Keep devices that have no record in ``prior_activity`` before their ``first_date``."""
    first_seen = prior_activity.groupBy(DEVICE).agg(F.min("date").alias("known_since"))
    is_new = least("known_since", "first_date") == col("first_date")
    return devices.join(first_seen, DEVICE, "left").where(is_new).drop("known_since")


def _device_weeks(activity: DataFrame) -> DataFrame:
    return filter_identified(activity).select(
        DEVICE, week_start("date").alias("week_start")
    )


def run_cohort_retention(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report weekly retention for each weekly cohort of new users."""
    return cohort_retention(Export(spark, folder, received).device_store())


def run_growth_accounting(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report new, retained, reactivated and churned users per week."""
    return growth_accounting(Export(spark, folder, received).device_store())


def run_first_feature_retention(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report second-week retention by the features tried on the first day."""
    export = Export(spark, folder, received)
    return first_feature_retention(
        export.events(), export.allowlist(), export.device_store()
    )


def run_time_to_first_save(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the time to first save for each monthly cohort of new users."""
    export = Export(spark, folder, received)
    return time_to_first_save(export.events(), export.device_store())
