"""Detect anomalous devices, such as bots, test rigs and ids shared by many phones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    concat,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    map_entries,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.functions.totals import sum_columns
from daybook.operators.events import DEVICE, filter_identified, filter_timely
from daybook.session import materialize
from daybook.sources.exports import Export

# Maps each signal to the anomaly type that a high value indicates.
ANOMALY_TYPES = {
    "peak_daily_origins": "shared_id",
    "events_per_active_day": "bot",
    "peak_to_mean_events": "burst",
    "copies_per_event": "replayed_events",
    "events": "test_rig",
}

# Lower bound on a signal's log-scale spread, since some signals are identical for most devices.
# With this floor, a device needs at least about four times the median to be flagged.
MIN_SPREAD = 0.4

# The interquartile range of a standard normal distribution.
NORMAL_IQR = 1.349


def detect_anomalous_devices(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each device's signals, ``score`` and, above ``threshold``, anomaly type (``suspicion``).

    Only timely events are scored, since all others are excluded from the counts. The score is the
    maximum robust z-score across the log-transformed signals. It is based on the median and IQR,
    so outliers cannot mask themselves by distorting the scale.
    """
    device_signals = materialize(_compute_device_signals(events))
    quartiles = device_signals.agg(
        *[
            percentile_approx(log(name), [0.25, 0.5, 0.75]).alias(name)
            for name in ANOMALY_TYPES
        ]
    ).first()

    def score_signal(signal: str) -> Column:
        q1, median, q3 = quartiles[signal] or (0.0, 0.0, 0.0)
        z_score = (log(signal) - median) / max((q3 - q1) / NORMAL_IQR, MIN_SPREAD)
        return struct(z_score.alias("z"), lit(ANOMALY_TYPES[signal]).alias("suspicion"))

    top_anomaly = greatest(*map(score_signal, ANOMALY_TYPES))
    return device_signals.select(
        "*",
        greatest(top_anomaly["z"], lit(0.0)).alias("score"),
        (top_anomaly["z"] > threshold).alias("is_unusual"),
        when(top_anomaly["z"] > threshold, top_anomaly["suspicion"]).alias("suspicion"),
    )


def _compute_device_signals(events: DataFrame) -> DataFrame:
    """Aggregate activity signals per device. An origin is a (country, OS) pair seen on one date."""
    content_hash = xxhash64("e_key", sort_array(map_entries("e_segment_map")))
    return (
        filter_identified(filter_timely(events))
        .groupBy(DEVICE, "date", "country", "os")
        .agg(
            count("*").alias("events"), count_distinct(content_hash).alias("different")
        )
        .groupBy(DEVICE, "date")
        .agg(
            *sum_columns("events", "different"),
            count(concat("country", "os")).alias("origins")
        )
        .groupBy(DEVICE)
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("active_days"),
            F.max("origins").alias("peak_daily_origins"),
            avg("events").alias("events_per_active_day"),
            (F.max("events") / avg("events")).alias("peak_to_mean_events"),
            (F.sum("events") / F.sum("different")).alias("copies_per_event"),
        )
    )


def run_unusual_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's anomaly score and suspected anomaly type."""
    return detect_anomalous_devices(Export(spark, folder).events())
