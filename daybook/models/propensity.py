"""Predict whether a device will save a product on the same day it tries it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, log

from daybook.days import Day, parse_day
from daybook.models.logistic import fit_logistic_regression
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import DEVICE, device_products
from daybook.operators.funnel import STAGES, Stages
from daybook.session import materialize_as_parquet
from daybook.sources.exports import Export

# Prior weight, in trials, for smoothing product and device save rates towards the global rate.
PRIOR_TRIALS = 30


def save_propensity(
    events: DataFrame, allowlist: Allowlist, score_from: Day, stages: Stages = STAGES
) -> DataFrame:
    """Predict the save probability of trials on or after ``score_from``, training on earlier ones.

    A trial is a (date, device, product) with at least one try-out. The model uses the product's
    save rate, the device's save rate and the device's try-out activity on that date. ``saved`` is
    the ground-truth label, included for evaluation; saves on or after ``score_from`` do not leak
    into the scores.
    """
    is_training = col("date") < parse_day(score_from)
    trials = materialize_as_parquet(
        device_products(events, allowlist, stages.tryout, stages.save)
        .groupBy("date", DEVICE, "product")
        .agg(
            count_if(col("e_key") == stages.tryout).alias("tryouts"),
            bool_or(col("e_key") == stages.save).alias("saved"),
        )
        .where(col("tryouts") > 0)
    )
    smoothed_rate = (count_if("saved") + 1) / (count("*") + 2)
    global_rate = trials.where(is_training).agg(smoothed_rate).first()[0]
    encoded_trials = trials
    for key, prefix in (("product", "product"), (DEVICE, "device")):
        encoding = _target_encode(trials, key, is_training, global_rate)
        prefixed_encoding = encoding.toDF(
            key, "date", f"{prefix}_trials", f"{prefix}_log_odds"
        )
        encoded_trials = encoded_trials.join(
            materialize_as_parquet(prefixed_encoding), [key, "date"]
        )
    feature_cols = [
        col("product_log_odds"),
        col("device_log_odds"),
        log("tryouts"),
        log("device_trials"),
    ]
    probability = fit_logistic_regression(
        encoded_trials.where(is_training), "saved", feature_cols
    )
    return encoded_trials.where(~is_training).select(
        "date", DEVICE, "product", "saved", probability.alias("save_probability")
    )


def _target_encode(
    trials: DataFrame, key: str, is_training: Column, global_rate: float
) -> DataFrame:
    """Compute the trial count and leave-one-date-out save log-odds per ``key`` and date.

    The log-odds use only other training dates, so a trial's label cannot leak into its features.
    """
    daily_counts = trials.groupBy(key, "date").agg(
        count("*").alias("trials"),
        count_if(is_training & col("saved")).alias("saves"),
        count_if(is_training & ~col("saved")).alias("passes"),
    )

    def sum_other_dates(col_name: str, prior: float) -> Column:
        return (
            F.sum(col_name).over(Window.partitionBy(key))
            - col(col_name)
            + PRIOR_TRIALS * prior
        )

    odds = sum_other_dates("saves", global_rate) / sum_other_dates(
        "passes", 1 - global_rate
    )
    return daily_counts.select(key, "date", "trials", log(odds))


def run_save_propensity(
    spark: SparkSession, folder: str, score_from: Day = "2024-05-01"
) -> DataFrame:
    """Predict the save probability of each recent product trial."""
    export = Export(spark, folder)
    return save_propensity(export.events(), export.allowlist(), score_from)
