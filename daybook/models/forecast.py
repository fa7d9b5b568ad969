"""Forecast daily active devices per country using a linear trend and day-of-week seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    regr_sxx,
    regr_sxy,
    weekday,
)

from daybook.days import MAX_LATENESS_DAYS
from daybook.functions.dates import explode_date_range
from daybook.operators.calendar import day_bounds, fill_series
from daybook.operators.events import DEVICE, filter_identified, filter_timely
from daybook.sources.exports import Export

# Separating trend from day-of-week seasonality takes two observations of each weekday.
MIN_TRAINING_DAYS = 14


def active_users_forecast(events: DataFrame, days_ahead: int = 14) -> DataFrame:
    """Forecast active devices per country for the 30-day lateness window plus ``days_ahead`` days.

    Training uses only finalised dates, since incomplete ones would look like a decline. Least
    squares with one intercept per weekday has a closed-form solution: the slope is pooled across
    weekdays, and each weekday's line passes through that weekday's mean. All countries can
    therefore be fitted with aggregations.
    """
    train_start, last_received = day_bounds(events, "received_date")
    train_end = date_sub(last_received, MAX_LATENESS_DAYS)
    is_training = (
        col("date").between(train_start, train_end) & col("country").isNotNull()
    )
    daily_users = (
        filter_identified(filter_timely(events))
        .where(
            is_training & (datediff(train_end, train_start) + 1 >= MIN_TRAINING_DAYS)
        )
        .groupBy("country", "date")
        .agg(count_distinct(DEVICE).alias("users"))
    )
    day_offset = datediff("date", train_end)
    country_window = Window.partitionBy("country")
    horizon = explode_date_range(
        date_add(train_end, 1), date_add(last_received, days_ahead)
    )
    prediction = col("mean_users") + col("slope") * (day_offset - col("mean_day"))
    return (
        fill_series(
            daily_users,
            ["country"],
            "date",
            "users",
            explode_date_range(train_start, train_end),
        )
        .groupBy("country", weekday("date").alias("weekday"))
        .agg(
            avg(day_offset).alias("mean_day"),
            avg("users").alias("mean_users"),
            regr_sxy("users", day_offset).alias("sxy"),
            regr_sxx("users", day_offset).alias("sxx"),
        )
        .withColumn(
            "slope",
            F.sum("sxy").over(country_window) / F.sum("sxx").over(country_window),
        )
        .withColumn("date", horizon)
        .where(weekday("date") == col("weekday"))
        .select("country", "date", prediction.alias("predicted_users"))
    )


def run_active_users_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily active users per country, up to two weeks after the last received date."""
    return active_users_forecast(Export(spark, folder).events())
