"""Delivery reports: missing days, duplicates, volume anomalies and input sizes of queued runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode_outer,
    lit,
    map_entries,
    nullif,
    sequence,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    year,
)

from daybook.days import ALL_DAYS, MAX_LATENESS_DAYS, DayRange
from daybook.functions.dates import explode_date_range
from daybook.functions.totals import sum_if
from daybook.operators.calendar import day_bounds, fill_series, with_missing_days
from daybook.operators.events import (
    DEVICE,
    parse_events,
    is_timely,
    named,
    filter_timely,
)
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.requests import STATUS_OK, validate_requests
from daybook.sources.exports import Export


def delivery_calendar(events: DataFrame) -> DataFrame:
    """Return each calendar day's delivery status and counts of received and ingestible events.

    Check this before running an update, which clears any day that is ``missing`` or ``unusable``.
    """
    flagged_events = parse_events(events).withColumn("kept", is_timely())
    daily_stats = flagged_events.groupBy("received_date").agg(
        count("*").alias("events"),
        count_distinct("a_complex_time").alias("deliveries"),
        count_if("kept").alias("kept_events"),
        count_distinct(when(col("kept"), col(DEVICE))).alias("kept_devices"),
        F.min(when(col("kept"), col("date"))).alias("oldest_date"),
    )
    status = (
        when(col("events") == 0, "missing")
        .when(col("kept_events") == 0, "unusable")
        .otherwise("ok")
    )
    return (
        with_missing_days(daily_stats, "received_date")
        .fillna(0)
        .withColumn("status", status)
    )


def repeated_events(events: DataFrame) -> DataFrame:
    """Count duplicate events per received day, as an upper bound on redelivered events.

    Events have no id, so they are compared by content, ignoring map entry order. Grouping by a
    SHA-256 digest of the content avoids shuffling the maps.
    """
    sorted_entries = sort_array(map_entries("e_segment_map")).alias("entries")
    content = struct(
        "e_key", "f_timestamp_day", "f_country", "f_os", DEVICE, sorted_entries
    )
    digest = unhex(sha2(to_json(content), 256))
    first_received = F.min("received_date").over(Window.partitionBy("digest"))
    is_first = col("is_first")
    return (
        events.groupBy(digest.alias("digest"), "received_date")
        .count()
        .withColumn("is_first", col("received_date") == first_received)
        .groupBy("received_date")
        .agg(
            F.sum("count").alias("events"),
            count_if(is_first).alias("first_copies"),
            (sum_if(is_first, "count") - count_if(is_first)).alias("same_day_repeats"),
            sum_if(~is_first, "count").alias("later_day_repeats"),
        )
    )


def volume_anomalies(
    events: DataFrame,
    lookback_days: int = 28,
    z_threshold: int = 3,
    stages: Stages = STAGES,
) -> DataFrame:
    """Compute z-scores of daily event counts per country and stage against a trailing window.

    Days without events are zero-filled so that outages are detected. The moments stay integral
    until the last step, so a constant history has a null z-score and a day exactly on the
    threshold is not flagged.
    """
    days = explode_date_range(*day_bounds(events, "received_date"))
    group_cols = ["country", "e_key"]
    daily_counts = (
        named(filter_timely(events), *stages)
        .groupBy(*group_cols, "date")
        .agg(count("*").alias("events"))
    )
    lookback_window = (
        Window.partitionBy(*group_cols).orderBy("date").rowsBetween(-lookback_days, -1)
    )
    event_count = col("events").cast("decimal(18, 0)")
    total = col("total")
    moments = {
        "days": count("*").over(lookback_window),
        "total": F.sum(event_count).over(lookback_window),
        "squares": F.sum(event_count * event_count).over(lookback_window),
    }
    # With n = lookback_days, the deviation is scaled by n and the sample variance by n * (n - 1).
    deviation = (lookback_days * event_count - total).cast("double")
    variance = nullif(
        (lookback_days * col("squares") - total * total).cast("double"), lit(0)
    )
    is_anomaly = (
        deviation * deviation * (lookback_days - 1)
        > z_threshold**2 * lookback_days * variance
    )
    return (
        fill_series(daily_counts, group_cols, "date", "events", days)
        .withColumns(moments)
        .where(col("days") == lookback_days)
        .select(
            "date",
            *group_cols,
            "events",
            (total.cast("double") / lookback_days).alias("baseline"),
            (deviation / sqrt(variance * lookback_days / (lookback_days - 1))).alias(
                "z_score"
            ),
            coalesce(is_anomaly, lit(False)).alias("is_anomaly"),
        )
    )


def request_plan(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return each queued request's status and, if valid, its range, window and raw event count.

    Events are pre-aggregated by day, and the range join uses the year as an equi-join key. A range
    spanning decades therefore expands to a few rows instead of being compared with every day.
    """
    daily_counts = events.groupBy("received_date").count()
    years = sequence(year("range_start"), year("range_end"))
    request_years = validate_requests(requests).withColumn("year", explode_outer(years))
    in_range = col("received_date").between(col("range_start"), col("range_end"))
    is_valid = col("status") == STATUS_OK
    return (
        request_years.join(
            daily_counts, (year("received_date") == col("year")) & in_range, "left"
        )
        .groupBy("request_id", "status", "family", "range_start", "range_end")
        .agg(
            date_sub("range_start", MAX_LATENESS_DAYS).alias("window_start"),
            when(is_valid, coalesce(F.sum("count"), lit(0))).alias("events"),
            when(is_valid, count("received_date")).alias("days_present"),
        )
    )


def run_delivery_calendar(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report received and ingestible event counts for every calendar day."""
    return delivery_calendar(Export(spark, folder, received).events())


def run_repeated_events(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report first occurrences and duplicate events per received day."""
    return repeated_events(Export(spark, folder, received).events())


def run_volume_anomalies(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Flag days on which a country's stage volume deviates from the previous four weeks."""
    return volume_anomalies(Export(spark, folder, received).events())


def run_request_plan(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the validation status, date range and raw event count of each queued request."""
    export = Export(spark, folder, received)
    return request_plan(export.run_requests(), export.events())
