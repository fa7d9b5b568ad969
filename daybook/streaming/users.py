"""Update active and new user counts, including when late events change a first-seen date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    date_add,
    inline,
    lit,
    struct,
    weekday,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.bitsets import bitset_of, each_number, smallest
from daybook.functions.dates import week_start
from daybook.functions.totals import sum_if
from daybook.operators.activity import roll_up_daily_and_weekly
from daybook.operators.events import DEVICE, filter_identified, filter_timely
from daybook.schemas import BOOLEAN, DATE, LONG, TEXT, columns
from daybook.session import materialize_as_parquet
from daybook.sources.published import PublishedTable, PublishScope
from daybook.sources.tables import DayPartitionedTable
from daybook.streaming.batches import Batch, for_each_batch

# A row is appended whenever a device's week gains an active day. ``weekdays`` is a bitset of active
# days (Monday is bit 0), and ``is_first`` marks the device's first week as of that write.
DEVICE_WEEKS = columns(week=DATE, f_device_id=TEXT, weekdays=LONG, is_first=BOOLEAN)

# Running totals per date, stored in the same commit as the rows that changed them.
TOTALS_KEY = "totals"
DAILY_TOTALS_SCHEMA = columns(date=DATE, active=LONG, entering_week=LONG, new=LONG)


def publish_users(
    events: DataFrame, target: PublishedTable, checkpoint: str
) -> DataStreamWriter:
    """After each batch, republish distinct and new device counts from its earliest week onwards.

    Later weeks are included because a device may have counted as new in one of them. Totals are
    updated with deltas from the batch's devices; no other device is shuffled or written.
    """
    spark = events.sparkSession
    path = f"{checkpoint}/device_weeks"
    state_table = DayPartitionedTable(
        spark, path, DEVICE_WEEKS, "week", sort_by=["is_first"]
    )

    def republish(batch: Batch) -> None:
        if not batch.is_in(state_table):
            _ingest_batch(batch, state_table)
        totals = state_table.version().progress[TOTALS_KEY].items()
        rows = [(date.fromisoformat(day), *counts) for day, counts in totals]
        affected_range = DayRange(min(batch.days), ALL_DAYS.end)
        daily_totals = (
            spark.createDataFrame(rows, DAILY_TOTALS_SCHEMA)
            .coalesce(1)
            .where(affected_range.covers("date"))
        )
        target.publish(
            roll_up_daily_and_weekly(daily_totals), [PublishScope(affected_range)]
        )

    return for_each_batch(events, checkpoint, _device_weeks, "week", republish)


def _device_weeks(events: DataFrame) -> DataFrame:
    grouped = filter_identified(filter_timely(events)).groupBy(
        week_start("date").alias("week"), DEVICE
    )
    return grouped.agg(bitset_of(weekday("date")).alias("weekdays"))


def _ingest_batch(batch: Batch, state_table: DayPartitionedTable) -> None:
    changes = materialize_as_parquet(_changed_weeks(state_table, batch))
    totals = dict(state_table.version().progress.get(TOTALS_KEY, {}))
    for day, *deltas in _compute_daily_deltas(changes).collect():
        previous_counts = totals.get(day.isoformat(), [0] * len(deltas))
        totals[day.isoformat()] = [
            count + delta for count, delta in zip(previous_counts, deltas)
        ]
    weeks_with_new_days = changes.where(
        ~col("before.weekdays").eqNullSafe(col("after.weekdays"))
    )
    rows = weeks_with_new_days.select("week", DEVICE, "after.*")
    state_table.replace_days((), rows, {**batch.progress, TOTALS_KEY: totals})
    state_table.compact(_merge_device_weeks)


def _merge_device_weeks(rows: DataFrame) -> DataFrame:
    aggregations = bit_or("weekdays").alias("weekdays"), bool_or("is_first").alias(
        "is_first"
    )
    return rows.groupBy("week", DEVICE).agg(*aggregations)


def _changed_weeks(state_table: DayPartitionedTable, batch: Batch) -> DataFrame:
    """Return ``before`` and ``after`` states of changed weeks, including former first weeks."""
    candidates = state_table.read(batch.days).unionByName(
        state_table.read().where("is_first")
    )
    existing = candidates.join(batch.rows, DEVICE, "left_semi").withColumn(
        "held", col("weekdays")
    )
    merged = (
        existing.unionByName(batch.rows, allowMissingColumns=True)
        .repartition(DEVICE)
        .groupBy(DEVICE, "week")
        .agg(bit_or("held").alias("held"), bit_or("weekdays").alias("weekdays"))
    )

    def build_state(weekdays: Column) -> Column:
        first_week = F.min(when(weekdays.isNotNull(), col("week"))).over(
            Window.partitionBy(DEVICE)
        )
        return struct(
            weekdays.alias("weekdays"), (col("week") == first_week).alias("is_first")
        )

    states = {"before": build_state(col("held")), "after": build_state(col("weekdays"))}
    return (
        merged.withColumns(states)
        .where("before != after")
        .select(DEVICE, "week", *states)
    )


def _compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Compute each date's count deltas as the ``after`` contribution minus the ``before`` one."""
    states = [
        col(name).withField("sign", lit(sign))
        for name, sign in (("before", -1), ("after", 1))
    ]
    weeks = changes.select("week", inline(array(*states)))
    days = each_number(weeks, col("weekdays"), "day", below=7)
    is_first_active_day = col("day") == smallest(col("weekdays"))
    return days.groupBy(date_add("week", "day")).agg(
        F.sum("sign"),
        sum_if(is_first_active_day, "sign"),
        sum_if(is_first_active_day & col("is_first"), "sign"),
    )
