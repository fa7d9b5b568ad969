"""Predict which recently active devices will be inactive for the next two weeks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, log1p, when

from daybook.days import Day, DayRange, add_days, parse_day
from daybook.functions.totals import sum_if
from daybook.models.logistic import fit_logistic_regression
from daybook.operators.events import DEVICE, filter_identified, filter_timely_within
from daybook.session import materialize
from daybook.sources.exports import Export

RECENT_DAYS = 28
HORIZON_DAYS = 14

# Training snapshots are taken this many days before the cutoff. Each lag must be at least the
# horizon, so that the training labels are known by the cutoff.
TRAINING_LAGS = (HORIZON_DAYS, HORIZON_DAYS + 7)

# Windows for counting active days, given as ranges of days before a cutoff.
LOOKBACK_WINDOWS = {
    "last_week": (0, 6),
    "last_fortnight": (0, 13),
    "recent": (0, 27),
    "earlier": (28, 55),
}


def churn_prediction(events: DataFrame, cutoff: Day) -> DataFrame:
    """Predict 14-day churn probability for each device active in the 28 days up to ``cutoff``.

    ``churned`` is the ground-truth label, included for evaluation. No data dated after the cutoff
    leaks into the model or the scores.
    """
    snapshots = materialize(_build_device_snapshots(events, cutoff))
    feature_cols = [
        col("days_idle").cast("double"),
        *map(log1p, ["days_idle", "days_known", "recent_events", *LOOKBACK_WINDOWS]),
    ]
    probability = fit_logistic_regression(
        snapshots.where(col("lag") > 0), "churned", feature_cols
    )
    cutoff_snapshot = snapshots.where(col("lag") == 0)
    return cutoff_snapshot.select(
        DEVICE, "days_idle", "churned", probability.alias("churn_probability")
    )


def _build_device_snapshots(events: DataFrame, cutoff: Day) -> DataFrame:
    """Build features and labels for recently active devices at the cutoff and each training lag."""
    age = col("age")
    is_recent = age.between(0, RECENT_DAYS - 1)
    max_lookback = max(end for _, end in LOOKBACK_WINDOWS.values()) + max(TRAINING_LAGS)
    date_range = DayRange(
        *(add_days(parse_day(cutoff), days) for days in (-max_lookback, HORIZON_DAYS))
    )
    return (
        filter_identified(filter_timely_within(events, date_range))
        .groupBy(DEVICE, datediff(lit(parse_day(cutoff)), "date").alias("age"))
        .count()
        .withColumn("lag", explode(lit([0, *TRAINING_LAGS])))
        .withColumn("age", age - col("lag"))
        .groupBy(DEVICE, "lag")
        .agg(
            F.min(when(is_recent, age)).alias("days_idle"),
            F.max(when(is_recent, age)).alias("days_known"),
            sum_if(is_recent, "count").alias("recent_events"),
            *[
                count_if(age.between(*bounds)).alias(name)
                for name, bounds in LOOKBACK_WINDOWS.items()
            ],
            (count_if(age.between(-HORIZON_DAYS, -1)) == 0).alias("churned"),
        )
        .where(col("recent_events") > 0)
    )


def run_churn_prediction(
    spark: SparkSession, folder: str, cutoff: Day = "2024-05-10"
) -> DataFrame:
    """Predict each recently active device's churn probability for the two weeks after the cutoff."""
    return churn_prediction(Export(spark, folder).events(), cutoff)
