"""Reports on distinct devices per product.

The feature store has no device IDs, so these reports read raw events. They shuffle by product and
device together, or by device with hot keys salted, to avoid skew from both popular products and
shared device IDs.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    getbit,
    isnull,
    lit,
    min_by,
    unix_date,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.bitsets import CAPACITY, counted_from, smallest
from daybook.functions.dates import month_start, week_start
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import (
    DEVICE,
    device_products,
    filter_identified,
    named,
    collapse_feature_entries,
)
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.rollups import ROLLUP_LABEL, count_distinct_cube
from daybook.operators.skew import repartition_with_salt, top_n_per_group
from daybook.operators.stretches import active_weeks, day_sets, week_stretches
from daybook.session import SMALL_SPLIT_BYTES, materialize_with_split_size
from daybook.sources.exports import Export


def trending_products(
    events: DataFrame, allowlist: Allowlist, top_n: int = 20, stages: Stages = STAGES
) -> DataFrame:
    """Return each week's top products by week-over-week gain in distinct try-out devices."""
    tryouts = device_products(events, allowlist, stages.tryout)
    weekly_df = tryouts.groupBy("product", week_start("date").alias("week_start")).agg(
        count_distinct(DEVICE).alias("devices")
    )
    product_window = Window.partitionBy("product").orderBy(unix_date("week_start"))
    previous_devices = F.sum("devices").over(product_window.rangeBetween(-7, -7))
    growth_df = (
        weekly_df.withColumn("previous_devices", coalesce(previous_devices, lit(0)))
        .withColumn("gain", col("devices") - col("previous_devices"))
        .where(col("gain") > 0)
    )
    top_df = top_n_per_group(
        growth_df, ["week_start"], [desc("gain"), "product"], top_n
    )
    return top_df.select(
        "week_start", "place", "product", "devices", "previous_devices", "gain"
    )


def product_reach_cube(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Count exact monthly distinct devices per stage, cubed over country, OS and product.

    A device has many products but usually one country and OS, so products are rolled up first:
    each row is also counted under a null product in the same aggregation. Stages are encoded as a
    bitmask to keep that aggregation's hash table small.

    All device-level steps share one shuffle by device. Events are exploded into product rows only
    after it, since a task may have to buffer its entire shuffle output.
    """
    dimensions = ["country", "os"]
    stage_mask = sum(
        (col("e_key") == name).cast("int") * 2**n for n, name in enumerate(stages)
    )
    stage_flags = {
        f"{stage}_devices": getbit("stages", lit(n)) == 1
        for n, stage in enumerate(stages._fields)
    }
    funnel_events = collapse_feature_entries(
        named(filter_identified(events), *stages), allowlist
    )
    partitioned_df, salt_cols = repartition_with_salt(
        funnel_events, DEVICE, events, spread_by="f_timestamp_day"
    )
    device_stages = (
        device_products(partitioned_df, allowlist, *stages)
        .withColumns({"month_start": month_start("date"), "stages": stage_mask})
        .withColumn("product", explode(array("product", lit(None))))
        .groupBy("month_start", *dimensions, DEVICE, *salt_cols, "product")
        .agg(bit_or("stages").alias("stages"))
        .withColumns(stage_flags)
    )
    cube = count_distinct_cube(
        device_stages,
        ["product", "month_start"],
        dimensions,
        DEVICE,
        list(stage_flags),
        salt_cols,
    )
    return cube.select(
        "month_start",
        *dimensions,
        coalesce("product", lit(ROLLUP_LABEL)).alias("product"),
        (col("rollup_level") * 2 + isnull("product").cast("int")).alias("rollup_level"),
        *stage_flags,
    )


def device_funnel(
    events: DataFrame,
    allowlist: Allowlist,
    within_days: int = 7,
    stages: Stages = STAGES,
) -> DataFrame:
    """Count devices per product that converted from first try-out to capture and then to save.

    Both conversions must occur within ``within_days`` days (at most 62) of the first try-out.
    """

    def mask_to_conversion_window(stage: str) -> Column:
        return counted_from(col(stage), col("tried")).bitwiseAND(
            2 ** (within_days + 1) - 1
        )

    group_keys = ["product", DEVICE]
    stride_days = CAPACITY - within_days
    product_events = device_products(events, allowlist, *stages)
    days_to_capture = col("captured")
    return (
        day_sets(product_events, group_keys, stages._asdict(), stride_days, within_days)
        .withColumn("tried", smallest(col("tryout")))
        .where(col("tried") < stride_days)
        .withColumn("captured", smallest(mask_to_conversion_window("capture")))
        .withColumn(
            "saved",
            days_to_capture
            + smallest(
                counted_from(mask_to_conversion_window("save"), days_to_capture)
            ),
        )
        .groupBy(*group_keys)
        .agg(*[min_by(name, "start").alias(name) for name in ("captured", "saved")])
        .groupBy("product")
        .agg(
            count("*").alias("tried_devices"),
            count("captured").alias("captured_devices"),
            count("saved").alias("saved_devices"),
            avg("saved").alias("mean_days_to_save"),
        )
    )


def product_new_users(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Count weekly active, new and cumulative devices for each product."""
    product_events = device_products(events, allowlist, *stages)
    cumulative_window = Window.partitionBy("product").orderBy("week_start")
    return (
        active_weeks(product_events, ["product", DEVICE], week_stretches(events))
        .groupBy("product", "week_start")
        .agg(count("*").alias("devices"), count_if("is_first").alias("new_devices"))
        .withColumn("cumulative_devices", F.sum("new_devices").over(cumulative_window))
    )


def run_trending_products(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each week's top 20 products by gain in distinct try-out devices."""
    export = Export(spark, folder, received)
    return trending_products(export.events(), export.allowlist())


def run_product_reach_cube(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Count monthly distinct devices per stage at every rollup level."""
    export = Export(spark, folder, received)
    report = product_reach_cube(export.events(), export.allowlist())
    # Use smaller splits: buffered shuffle events need more memory than a hash table of their keys.
    return materialize_with_split_size(report, export.events(), SMALL_SPLIT_BYTES // 2)


def run_device_funnel(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Count devices that captured and saved each product within a week of first trying it."""
    export = Export(spark, folder, received)
    return device_funnel(export.events(), export.allowlist())


def run_product_new_users(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Return weekly adoption metrics for each product."""
    export = Export(spark, folder, received)
    report = product_new_users(export.events(), export.allowlist())
    # Use small splits: a task keeps every product-device pair in memory, and most are unique.
    return materialize_with_split_size(report, export.events())
