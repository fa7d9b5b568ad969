"""Profiling reports for the map keys and product ids sent by the apps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    map_filter,
    map_values,
    size,
    struct,
    trim,
    upper,
    when,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.labels import SEPARATOR, feature_name, is_sku_key, product_ids
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import named, filter_timely
from daybook.operators.funnel import STAGES, Stages
from daybook.sources.exports import Export


def segment_key_census(events: DataFrame, feature_keys: DataFrame) -> DataFrame:
    """Profile every observed or allowlisted map key, to find unlisted and unused keys."""
    entries = events.select(
        "received_date", explode("e_segment_map").alias("map_key", "value")
    )
    observed_keys = entries.groupBy("map_key").agg(
        count("*").alias("entries"),
        count_if(isnull("value")).alias("null_values"),
        count_if(col("value").contains(SEPARATOR)).alias("multi_values"),
        count_distinct("value").alias("distinct_values"),
        F.max(length("value")).alias("longest_value"),
        F.min("received_date").alias("first_received"),
        F.max("received_date").alias("last_received"),
    )
    allowlisted_keys = feature_keys.select(
        col("feature_key").alias("map_key"), lit(True).alias("listed")
    )
    key_profile = (
        allowlisted_keys.distinct().join(observed_keys, "map_key", "full").fillna(False)
    )
    return key_profile.fillna(
        0, ["entries", "null_values", "multi_values", "distinct_values"]
    )


def value_spelling_variants(store: DataFrame) -> DataFrame:
    """Find product ids whose counts are split across variants differing only in case or padding."""
    variant_counts = store.groupBy("feature", "value").agg(
        F.sum("count").alias("count")
    )
    most_frequent = F.min(struct((-col("count")).alias("minus_count"), "value"))
    return (
        variant_counts.withColumn("canonical_value", upper(trim("value")))
        .where(trim("value") != "")
        .groupBy("feature", "canonical_value")
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("total"),
            most_frequent["value"].alias("main_spelling"),
            (F.sum("count") + most_frequent["minus_count"]).alias("other_count"),
        )
        .where(col("spellings") > 1)
    )


def sku_shades(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Map each SKU to its most frequently saved shade, linking the funnel's SKU and item rows.

    Uses only save events with exactly one SKU and one shade for a feature. A low ``agreement``
    suggests that an id was reused or is reported incorrectly.
    """

    def is_feature_shade_key(key: Column, _: Column) -> Column:
        return (feature_name(key) == col("feature")) & ~is_sku_key(key)

    def extract_single_product_id(col_name: str) -> Column:
        ids = product_ids(col(col_name))
        return when(size(ids) == 1, ids[0]).alias(col_name)

    skus = map_filter("feature_map", lambda key, _: is_sku_key(key))
    shades = concat_ws(
        SEPARATOR, map_values(map_filter("feature_map", is_feature_shade_key))
    )
    most_frequent = F.min(struct((-col("count")).alias("minus_count"), "shade"))
    return (
        allowlist.with_feature_map(named(filter_timely(events), stages.save))
        .select("feature_map", explode(skus).alias("key", "sku"))
        .withColumn("feature", feature_name(col("key")))
        .withColumn("shade", shades)
        .groupBy(
            "feature",
            extract_single_product_id("sku"),
            extract_single_product_id("shade"),
        )
        .count()
        .dropna()
        .groupBy("feature", "sku")
        .agg(
            most_frequent["shade"].alias("shade"),
            F.sum("count").alias("saves"),
            (-most_frequent["minus_count"] / F.sum("count")).alias("agreement"),
        )
    )


def run_segment_key_census(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report value statistics for every observed or allowlisted map key."""
    export = Export(spark, folder, received)
    return segment_key_census(export.events(), export.feature_keys())


def run_value_spelling_variants(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report product ids with multiple spellings, and the most frequent spelling of each."""
    return value_spelling_variants(Export(spark, folder, received).feature_store())


def run_sku_shades(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report the SKU-to-shade mapping inferred from save events."""
    export = Export(spark, folder, received)
    return sku_shades(export.events(), export.allowlist())
