"""Approximate product reach, heavy hitters and audience overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
    unix_date,
)

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.totals import distinct_sketch
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import (
    DEVICE,
    filter_device_events,
    device_products,
    named,
    product_uses,
    filter_timely,
)
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.similarity import find_similar_sets
from daybook.sources.exports import Export

# 2^13 HLL registers: 1.2% standard error, and nearly exact below about 700 devices.
REACH_SKETCH_BITS = 13

# A frequent-items sketch of this size has an error below 1/2,000 of total uses.
TRACKED_PRODUCTS = 6_000

# Even with a million input splits, no task merges more than a thousand sketches per stage.
MERGE_GROUPS = 1_000


def approx_product_reach(
    events: DataFrame,
    allowlist: Allowlist,
    window_days: int = 28,
    stages: Stages = STAGES,
) -> DataFrame:
    """Return try-outs and estimated rolling ``window_days`` reach per product and try-out date.

    The window merges one small sketch per date instead of duplicating each device for every day.
    """
    tryouts = product_uses(filter_device_events(events, stages.tryout), allowlist)
    daily_df = tryouts.groupBy("product", "date").agg(
        count("*").alias("tryouts"),
        distinct_sketch(DEVICE, REACH_SKETCH_BITS).alias("devices"),
    )
    window = (
        Window.partitionBy("product")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    reach = hll_sketch_estimate(hll_union_agg("devices").over(window))
    return daily_df.select(
        "product", "date", "tryouts", reach.alias("estimated_devices")
    )


def approx_heavy_products(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Find each stage's heavy hitters: all products with at least 1/200 of uses, none below 1/400.

    Each task emits one sketch per stage, so the long tail of products is never shuffled. Sketches
    are merged in two levels. The 1/300 threshold is further from both bounds than the sketch error.
    """
    threshold_denominator = 300
    sketch = expr(f"approx_top_k_accumulate(product, {TRACKED_PRODUCTS})")
    combine_sql = f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})"
    top_k = expr(f"approx_top_k_estimate({combine_sql}, {2 * threshold_denominator})")
    return (
        product_uses(named(filter_timely(events), *stages), allowlist)
        .groupBy("e_key", (spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .agg(count("*").alias("uses"), sketch.alias("sketch"))
        .groupBy("e_key")
        .agg(F.sum("uses").alias("all_uses"), top_k.alias("top"))
        .select("e_key", "all_uses", inline("top").alias("product", "estimated_uses"))
        .where(col("estimated_uses") * threshold_denominator >= col("all_uses"))
        .drop("all_uses")
    )


def approx_similar_products(
    events: DataFrame,
    allowlist: Allowlist,
    min_devices: int = 5,
    stages: Stages = STAGES,
) -> DataFrame:
    """Find product pairs whose try-out device sets have a Jaccard similarity of about 0.5 or more.

    The threshold is 0.45 so that a slight underestimate does not drop a pair at 0.5.
    """
    tryouts = device_products(events, allowlist, stages.tryout)
    pairs = find_similar_sets(tryouts, "product", DEVICE, min_devices, floor=0.45)
    return pairs.toDF("product_a", "product_b", "similarity")


def run_approx_product_reach(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Estimate the distinct devices that tried each product in the trailing 28 days."""
    export = Export(spark, folder, received)
    return approx_product_reach(export.events(), export.allowlist())


def run_approx_heavy_products(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Find the most frequently used products in each funnel stage."""
    export = Export(spark, folder, received)
    return approx_heavy_products(export.events(), export.allowlist())


def run_approx_similar_products(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Find product pairs that are tried by largely the same devices."""
    export = Export(spark, folder, received)
    return approx_similar_products(export.events(), export.allowlist())
