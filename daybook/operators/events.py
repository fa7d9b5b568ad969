"""Parse and filter raw events, and extract feature and product usage for downstream counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    explode_outer,
    lit,
    map_filter,
    map_keys,
    map_values,
    transform,
    upper,
    when,
)

from daybook.days import MAX_LATENESS_DAYS, DayRange
from daybook.functions.dates import days_late, valid_day
from daybook.functions.evaluation import evaluate_once
from daybook.functions.labels import (
    SEPARATOR,
    split_value,
    distinct_pieces,
    feature_name,
    has_product,
    is_sku_key,
    product_ids,
)
from daybook.operators.allowlist import Allowlist

DEVICE = "f_device_id"


def parse_events(events: DataFrame) -> DataFrame:
    """Add the parsed ``date`` (null if invalid) and rename raw columns to ``country`` and ``os``."""
    parsed = events.withColumn("date", evaluate_once(valid_day(col("f_timestamp_day"))))
    return parsed.withColumnsRenamed({"f_country": "country", "f_os": "os"})


def is_timely() -> Column:
    """Return whether an event arrived 0 to 30 days after its date; null if it has no date."""
    return days_late().between(0, MAX_LATENESS_DAYS)


def filter_timely(events: DataFrame) -> DataFrame:
    """Parse events and keep those that arrived 0 to 30 days after a valid event date."""
    return parse_events(events).where(is_timely())


def filter_timely_within(events: DataFrame, dates: DayRange) -> DataFrame:
    """Return timely events within ``dates``, with a received date filter that can be pushed down."""
    received = events.where(dates.received_days().covers("received_date"))
    return filter_timely(received).where(dates.covers("date"))


def filter_identified(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null device id. Empty and all-zero ids count as ordinary devices."""
    return df.where(col(DEVICE).isNotNull())


def named(events: DataFrame, *event_names: str) -> DataFrame:
    """Keep rows whose event name exactly matches one of ``event_names``."""
    return events.where(col("e_key").isin(*event_names))


def explode_feature_values(events: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Return one row per event, allowlisted key (``feature``) and distinct raw token (``value``)."""
    return allowlist.entries(events).withColumn(
        "value", explode(distinct_pieces(col("value")))
    )


def explode_events_and_features(
    events: DataFrame, allowlist: Allowlist, *event_names: str
) -> DataFrame:
    """Emit every event with a null ``feature``, plus a row per feature used for ``event_names``.

    This lets a single scan count both devices per feature and total devices.
    """
    used_entries = map_filter("feature_map", lambda _, value: has_product(value))
    features = when(
        col("e_key").isin(*event_names), transform(map_keys(used_entries), feature_name)
    )
    null_feature = array(lit(None).cast("string"))
    feature = explode_outer(coalesce(concat(null_feature, features), null_feature))
    return (
        allowlist.with_feature_map(events)
        .withColumn("feature", feature)
        .drop("feature_map")
    )


def with_products(
    events: DataFrame, allowlist: Allowlist, skus_only: bool = False
) -> DataFrame:
    """Add ``products``, the distinct products across an event's allowlisted keys."""
    feature_map = col("feature_map")
    if skus_only:
        feature_map = map_filter(feature_map, lambda key, _: is_sku_key(key))
    products = product_ids(concat_ws(SEPARATOR, map_values(feature_map)))
    return (
        allowlist.with_feature_map(events)
        .withColumn("products", products)
        .drop("feature_map")
    )


def collapse_feature_entries(events: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Concatenate each event's allowlisted values under one allowlisted key, dropping other entries.

    This keeps the same products in far less space, but loses which feature each came from.
    """
    values = concat_ws(SEPARATOR, map_values("feature_map"))
    entry = evaluate_once(create_map(lit(min(allowlist.keys, default="")), values))
    return (
        allowlist.with_feature_map(events)
        .withColumn("e_segment_map", entry)
        .drop("feature_map")
    )


def product_uses(events: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Return one row per event and distinct ``product``."""
    # With a plain explode, Spark adds a size filter that builds every array a second time.
    exploded = with_products(events, allowlist).withColumn(
        "product", explode_outer("products")
    )
    return exploded.where(col("product").isNotNull()).drop("products")


def product_mentions(events: DataFrame, allowlist: Allowlist) -> DataFrame:
    """Return one row per occurrence of a ``product`` in an event, with its key as ``feature``.

    Unlike :func:`product_uses`, this does not deduplicate products within an event. It costs half
    as much, so prefer it when counting devices rather than events.
    """
    entries = allowlist.entries(events)
    tokens = entries.withColumn("value", explode(split_value(col("value"))))
    return (
        tokens.where(col("value") != "")
        .withColumn("product", upper("value"))
        .drop("value")
    )


def filter_device_events(events: DataFrame, *event_names: str) -> DataFrame:
    """Keep raw events that are timely, have a device id and match one of ``event_names``."""
    return named(filter_identified(filter_timely(events)), *event_names)


def device_products(
    events: DataFrame, allowlist: Allowlist, *event_names: str
) -> DataFrame:
    """Return product mentions in timely device events matching ``event_names``, with duplicates."""
    return product_mentions(filter_device_events(events, *event_names), allowlist)
