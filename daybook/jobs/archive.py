"""A compact archive of finalized counts, which late events can no longer change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.days import ALL_DAYS, MAX_LATENESS_DAYS, DayRange, add_days
from daybook.functions.dates import count_received_days
from daybook.operators.calendar import day_span
from daybook.operators.funnel import LABEL_COLUMNS
from daybook.schemas import DATE, LONG, TEXT, columns
from daybook.sources.tables import DayPartitionedTable

ARCHIVE_SCHEMA = columns(
    date=DATE,
    e_key=TEXT,
    **dict.fromkeys(LABEL_COLUMNS, TEXT),
    count=LONG,
    received_days=LONG
)


def archive_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the archive table, partitioned by event date."""
    return DayPartitionedTable(
        spark, path, ARCHIVE_SCHEMA, "date", sort_by=["e_key", "feature"]
    )


def get_unarchived_range(
    archive: DayPartitionedTable, rebuild: bool = False
) -> DayRange:
    """Return the event dates left to archive. The range also bounds their received dates."""
    archived_days = [] if rebuild else archive.days()
    return (
        DayRange(add_days(archived_days[-1], 1), ALL_DAYS.end)
        if archived_days
        else ALL_DAYS
    )


def archive_finalized_dates(
    store_df: DataFrame, archive: DayPartitionedTable, rebuild: bool = False
) -> None:
    """Aggregate per-delivery counts into one archive row per finalized date, event and label set.

    A date is finalized once the store's latest received date is at least 30 days after it. Only
    dates after the last archived date are added; pass ``rebuild`` after re-ingesting data that
    affects archived dates.
    """
    received_range = day_span(store_df, "received_date")
    if received_range is None:
        return
    start = get_unarchived_range(archive, rebuild).start
    end = add_days(received_range.end, -MAX_LATENESS_DAYS)
    if start > end:
        return
    event_dates = DayRange(start, end)
    finalized_df = store_df.where(
        event_dates.covers("date") & event_dates.received_days().covers("received_date")
    )
    aggregated_df = finalized_df.groupBy("date", "e_key", *LABEL_COLUMNS).agg(
        F.sum("count").alias("count"), count_received_days().alias("received_days")
    )
    archive.replace_days(event_dates, aggregated_df)
