"""SKU loyalty and switching: which SKUs devices save next after saving a given SKU."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.labels import feature_name, is_sku_key
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import DEVICE, device_products
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.pairs import JoinSide, cross_join_within_groups
from daybook.operators.skew import skew_safe_join
from daybook.session import materialize_as_parquet
from daybook.sources.exports import Export

CHOICE_KEYS = [DEVICE, "feature", "date"]


def product_switching(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Compute weighted transitions between saved SKUs per feature, including self-transitions.

    A choice is the set of SKUs a device saves for one feature on one date. A transition links it to
    the device's next choice, regardless of the time gap. Each transition has weight 1, split evenly
    across its SKU pairs, so saving many SKUs gives a device no extra weight. ``share`` is a pair's
    fraction of the source SKU's outflow; for a self-transition, it measures loyalty to that SKU.
    """
    sku_saves = device_products(events, allowlist, stages.save).where(
        is_sku_key(col("feature"))
    )
    labelled_df = sku_saves.withColumn("feature", feature_name(col("feature")))
    saved_skus = materialize_as_parquet(
        labelled_df.select(*CHOICE_KEYS, "product").distinct()
    )
    transitions = materialize_as_parquet(_build_transitions(saved_skus))

    source_df = saved_skus.withColumnRenamed("product", "from_sku").join(
        transitions, CHOICE_KEYS
    )
    next_saves = saved_skus.withColumnsRenamed(
        {"product": "to_sku", "date": "next_date"}
    )
    target_df = next_saves.join(transitions, [DEVICE, "feature", "next_date"])
    pairs = cross_join_within_groups(
        JoinSide(source_df, "from_sku", "skus"),
        JoinSide(target_df, "to_sku", "next_skus"),
        CHOICE_KEYS,
    )
    flows = pairs.groupBy("feature", "from_sku", "to_sku").agg(
        count_distinct(DEVICE).alias("devices"),
        F.sum(1 / (col("skus") * col("next_skus"))).alias("weight"),
    )
    outflows = source_df.groupBy("feature", "from_sku").agg(
        F.sum(1 / col("skus")).alias("outflow")
    )
    joined_df = skew_safe_join(flows, outflows, ["feature", "from_sku"])
    return joined_df.select(
        *flows.columns, (col("weight") / col("outflow")).alias("share")
    )


def run_product_switching(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Report loyalty to each saved SKU and the SKUs that devices switch to."""
    export = Export(spark, folder, received)
    return product_switching(export.events(), export.allowlist())


def _build_transitions(saved_skus: DataFrame) -> DataFrame:
    """Return each choice that has a successor, with the SKU counts of both.

    Choices are aggregated first, so each window partition has only one row per date.
    """
    window = Window.partitionBy(DEVICE, "feature").orderBy("date")
    lead_cols = {f"next_{name}": lead(name).over(window) for name in ("date", "skus")}
    choices = saved_skus.groupBy(*CHOICE_KEYS).agg(count("*").alias("skus"))
    return choices.withColumns(lead_cols).where(col("next_date").isNotNull())
