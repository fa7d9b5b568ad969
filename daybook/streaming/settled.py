"""Final event counts, emitted once for each date when late events can no longer change them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, count_if, explode, window
from pyspark.sql.streaming import DataStreamWriter

from daybook.days import MAX_LATENESS_DAYS
from daybook.functions.dates import date_to_utc_timestamp, utc_timestamp_to_date
from daybook.operators.events import filter_timely
from daybook.schemas import DATE, LONG, TEXT, columns

SETTLED_COUNTS = columns(
    date=DATE, e_key=TEXT, country=TEXT, os=TEXT, events=LONG, late_events=LONG
)


def emit_settled_days(
    events: DataFrame, path: str, checkpoint: str
) -> DataStreamWriter:
    """Append a date's counts to Parquet once a timely event is received over 30 days after it.

    Events must arrive in received-date order. Spark uses one column for both the window and the
    watermark, but here counts are grouped by event date while time advances by received date. Each
    late event gets an extra row on its received date that advances the watermark but isn't counted.
    """
    watermark_dates = array_distinct(array("date", "received_date"))
    is_event_date = col("stamp") == col("date")
    final_counts = (
        filter_timely(events)
        .select(
            "e_key",
            "country",
            "os",
            "date",
            "received_date",
            explode(watermark_dates).alias("stamp"),
        )
        .withColumn("instant", date_to_utc_timestamp("stamp"))
        .withWatermark("instant", f"{MAX_LATENESS_DAYS} days")
        .groupBy(window("instant", "1 day"), "e_key", "country", "os")
        .agg(
            count_if(is_event_date).alias("events"),
            count_if(is_event_date & (col("received_date") > col("date"))).alias(
                "late_events"
            ),
        )
        .where(col("events") > 0)
        .withColumn("date", utc_timestamp_to_date("window.start"))
        .select(*SETTLED_COUNTS.names)
    )
    return final_counts.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )
