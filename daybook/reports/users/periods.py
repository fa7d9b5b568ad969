"""Period-over-period metrics per market, against the preceding date range of equal length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from daybook.days import DayRange, add_days
from daybook.functions.totals import sum_if
from daybook.operators.events import DEVICE, filter_timely_within
from daybook.operators.funnel import STAGES, Stages

STAGE_COUNT_COLUMNS = ("tryouts", "captures", "saves")


def with_previous_period(period: DayRange) -> DayRange:
    """Extend ``period`` to include the preceding period of equal length."""
    return DayRange(
        add_days(period.start, (period.start - period.end).days - 1), period.end
    )


def period_comparison(
    events: DataFrame, period: DayRange, stages: Stages = STAGES
) -> DataFrame:
    """Compare users, stage counts and save rate with the previous period, per country and OS.

    Previous-period columns are prefixed with ``previous_``. Events are assigned by event date, even
    if they arrived after the period ended. Both periods are computed in a single scan.
    """
    stage_counts = [
        count_if(col("e_key") == s).alias(name)
        for s, name in zip(stages, STAGE_COUNT_COLUMNS)
    ]
    device_stats = (
        filter_timely_within(events, with_previous_period(period))
        .groupBy("country", "os", DEVICE, period.covers("date").alias("is_current"))
        .agg(*stage_counts)
        .withColumn("users", col(DEVICE).isNotNull().cast("long"))
    )
    metrics = []
    for prefix, in_period in (
        ("", col("is_current")),
        ("previous_", ~col("is_current")),
    ):
        totals = {
            name: sum_if(in_period, name) for name in ("users", *STAGE_COUNT_COLUMNS)
        }
        totals["save_rate"] = try_divide(totals["saves"], totals["tryouts"])
        metrics += [total.alias(prefix + name) for name, total in totals.items()]
    return device_stats.groupBy("country", "os").agg(*metrics)
