"""Sessionize device activity into spells of continued use, merging any that late events bridge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_if,
    datediff,
    flatten,
    size,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from daybook.days import ALL_DAYS, DayRange, add_days, week_start_of
from daybook.functions.dates import week_start
from daybook.operators.activity import device_window
from daybook.operators.events import DEVICE, filter_identified, filter_timely
from daybook.schemas import DATE, LONG, TEXT, columns
from daybook.sources.ledger import Ledger
from daybook.streaming.batches import Batch, for_each_batch

# Maximum number of days between consecutive active dates in the same spell.
MAX_GAP_DAYS = 7

SPELLS = columns(
    f_device_id=TEXT, first_date=DATE, last_date=DATE, active_days=LONG, events=LONG
)


def open_spells_table(spark: SparkSession, path: str) -> Ledger:
    """Open the table of spells and their active ``dates``, partitioned by last active week."""
    return Ledger(
        spark, path, columns(SPELLS, dates=ArrayType(DATE), last_week=DATE), "last_week"
    )


def track_spells(
    events: DataFrame, spells: Ledger, checkpoint: str
) -> DataStreamWriter:
    """Merge each batch into the recent spells of its devices, without rewriting other rows.

    Spark's session windows would emit a spell only once it is closed, over five weeks after its
    last event. This table also includes open spells.
    """

    def merge_batch(batch: Batch) -> None:
        if not batch.is_in(spells.entries):
            lookback_range = DayRange(
                week_start_of(add_days(min(batch.days), -MAX_GAP_DAYS)), ALL_DAYS.end
            )
            existing = spells.read(lookback_range, keys=batch.rows.select(DEVICE))
            intervals = existing.select(*batch.rows.columns).unionByName(batch.rows)
            spells.replace(existing, _merge_spells(intervals), batch.progress)
            spells.compact()

    return for_each_batch(
        events, checkpoint, _build_daily_spells, "first_date", merge_batch
    )


def _build_daily_spells(events: DataFrame) -> DataFrame:
    daily_counts = (
        filter_identified(filter_timely(events)).groupBy(DEVICE, "date").count()
    )
    return daily_counts.select(
        DEVICE,
        col("date").alias("first_date"),
        col("date").alias("last_date"),
        array("date").alias("dates"),
        col("count").alias("events"),
    )


def _merge_spells(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or nearby spells. A device has at most two input rows per active date."""
    window = device_window("first_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "starts_spell", datediff("first_date", max_previous_end) > MAX_GAP_DAYS
        )
        .withColumn("spell", count_if("starts_spell").over(window))
        .groupBy(DEVICE, "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            sort_array(array_distinct(flatten(collect_list("dates")))).alias("dates"),
            F.sum("events").alias("events"),
        )
        .withColumn("active_days", size("dates").cast("long"))
        .withColumn("last_week", week_start("last_date"))
    )
