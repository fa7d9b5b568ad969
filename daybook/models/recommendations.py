"""Recommend the untried products that are most popular among devices with similar preferences.

This is a mixture model: each device is assigned to one cluster, and each cluster has its own
product ranking. Training and serving are both linear in the size of the interaction history. There
is no device-product cross join and no self-join of a device's products.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sqrt,
    struct,
)

from daybook.days import ALL_DAYS, Day, DayRange, add_days, parse_day
from daybook.functions.bitsets import CAPACITY, bitset_of, each_number
from daybook.functions.labels import feature_name
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import DEVICE, device_products
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.skew import skew_safe_join, with_distributed_row_number
from daybook.session import materialize_as_parquet
from daybook.sources.exports import Export

NUM_CLUSTERS = 16
CLUSTER_ITERATIONS = 2

# Prior weight, in tried products, for smoothing each cluster's ranking towards global popularity.
PRIOR_TRYOUTS = 500


def product_recommendations(
    events: DataFrame,
    allowlist: Allowlist,
    before: Day,
    places: int = 10,
    min_devices: int = 3,
    stages: Stages = STAGES,
) -> DataFrame:
    """Recommend the top untried products per device, training on try-outs earlier than ``before``.

    Only products tried by at least ``min_devices`` devices are candidates. ``score`` is the
    product's smoothed share of all interactions in the device's cluster.
    """
    train_range = DayRange(ALL_DAYS.start, add_days(parse_day(before), -1))
    received_events = events.where(train_range.received_days().covers("received_date"))
    tryouts = device_products(received_events, allowlist, stages.tryout).where(
        train_range.covers("date")
    )
    history, device_lookup, product_lookup = _build_interactions(tryouts, min_devices)
    devices = materialize_as_parquet(_init_clusters(history))
    for _ in range(CLUSTER_ITERATIONS):
        devices = materialize_as_parquet(_reassign_clusters(history, devices))

    rankings = materialize_as_parquet(_rank_candidates(history, devices))
    ranked_history = history.join(devices, DEVICE).join(rankings, ["taste", "product"])
    top_candidates = _top_untried_ranks(devices, ranked_history, places).join(
        rankings, ["taste", "rank"]
    )
    recommendations = top_candidates.select(DEVICE, "place", "product", "score")
    return _decode_ids(
        _decode_ids(recommendations, device_lookup, DEVICE), product_lookup, "product"
    )


def _build_interactions(
    tryouts: DataFrame, min_devices: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct device-candidate interactions, plus the device and product lookup tables.

    Each interaction has one ``feature`` that the product was tried under. Training shuffles these
    rows many times, so the long ids are encoded as integers; the lookups map ``name`` to
    ``number``. Candidates are numbered in name order, so that ties are broken by name.
    """
    feature_hash = F.min(F.hash(feature_name(col("feature"))))
    interactions = materialize_as_parquet(
        tryouts.groupBy(DEVICE, "product").agg(feature_hash.alias("feature"))
    )
    device_counts = interactions.groupBy(col("product").alias("name")).count()
    candidates = device_counts.where(col("count") >= min_devices).select("name")
    product_lookup = materialize_as_parquet(
        with_distributed_row_number(candidates, [], ["name"], "number")
    )
    device_ids = interactions.select(col(DEVICE).alias("name")).distinct()
    device_lookup = materialize_as_parquet(
        device_ids.withColumn("number", monotonically_increasing_id())
    )
    history = _encode_ids(
        _encode_ids(interactions, product_lookup, "product"), device_lookup, DEVICE
    )
    return materialize_as_parquet(history), device_lookup, product_lookup


def _encode_ids(df: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
    """Replace ``id_col`` with its integer id from ``lookup``, dropping unmatched rows."""
    joined = df.join(lookup, col(id_col) == col("name"))
    return joined.withColumn(id_col, col("number")).select(*df.columns)


def _decode_ids(df: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
    """Restore the original ids in ``id_col``. Inverse of :func:`_encode_ids`."""
    joined = df.join(lookup, col(id_col) == col("number"))
    return joined.withColumn(id_col, col("name")).select(*df.columns)


def _init_clusters(history: DataFrame) -> DataFrame:
    """Assign each device an initial cluster (``taste``) based on its most distinctive feature."""
    global_counts = history.groupBy("feature").agg(count("*").alias("overall"))
    feature_counts = skew_safe_join(
        history.groupBy(DEVICE, "feature").count(), global_counts, ["feature"]
    )
    top_feature = max_by("feature", struct(col("count") / sqrt("overall"), "feature"))
    return feature_counts.groupBy(DEVICE).agg(
        pmod(top_feature, NUM_CLUSTERS).alias("taste"), F.sum("count").alias("tried")
    )


def _fit_groups(history: DataFrame, devices: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return each product's smoothed device counts by cluster (``fans``) and the cluster totals."""
    cluster_counts = dict(devices.groupBy("taste").sum("tried").collect())
    prior = count("*") * (PRIOR_TRYOUTS / max(sum(cluster_counts.values()), 1))
    smoothed_counts = array(
        *[count_if(col("taste") == cluster) + prior for cluster in range(NUM_CLUSTERS)]
    )
    products = (
        history.join(devices, DEVICE)
        .groupBy("product")
        .agg(smoothed_counts.alias("fans"))
    )
    return materialize_as_parquet(products), [
        cluster_counts.get(cluster, 0) + PRIOR_TRYOUTS
        for cluster in range(NUM_CLUSTERS)
    ]


def _reassign_clusters(history: DataFrame, devices: DataFrame) -> DataFrame:
    """Reassign each device to the cluster that maximises its history's leave-one-out likelihood."""
    products, cluster_totals = _fit_groups(history, devices)

    def compute_log_likelihood(cluster: int) -> Column:
        is_member = (col("taste") == cluster).cast("int")
        other_devices_total = cluster_totals[cluster] - is_member * col("tried")
        return F.sum(log((col("fans")[cluster] - is_member) / other_devices_total))

    log_likelihoods = array(*map(compute_log_likelihood, range(NUM_CLUSTERS)))
    best_cluster = (array_position("fits", array_max("fits")) - 1).cast("int")
    joined = history.join(devices, DEVICE).join(products, "product")
    scored = joined.groupBy(DEVICE, "tried").agg(log_likelihoods.alias("fits"))
    return scored.select(DEVICE, best_cluster.alias("taste"), "tried")


def _rank_candidates(history: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute each candidate's ``score`` and ``rank`` within each cluster."""
    products, cluster_totals = _fit_groups(history, devices)
    scores = products.select(
        "product", posexplode("fans").alias("taste", "fans")
    ).select(
        "taste",
        "product",
        (col("fans") / lit(cluster_totals)[col("taste")]).alias("score"),
    )
    return with_distributed_row_number(
        scores, ["taste"], [desc("score"), "product"], "rank"
    )


def _top_untried_ranks(
    devices: DataFrame, history: DataFrame, places: int
) -> DataFrame:
    """Return each device's top cluster ranks that are not in its ``history``, numbered by ``place``.

    Only the first ``places`` + ``tried`` ranks need to be checked. Ranks are packed into bitsets of
    63 per row, which keeps the data small even for a device that tried every product.
    """
    last_block = floor((col("tried") + places - 1) / CAPACITY)
    blocks = devices.withColumn("block", explode(sequence(lit(0), last_block)))
    tried_ranks = history.where(col("rank") <= col("tried") + places).withColumn(
        "block", floor((col("rank") - 1) / CAPACITY)
    )
    tried_bitset = coalesce(
        bitset_of(pmod(col("rank") - 1, CAPACITY).cast("int")), lit(0)
    )
    device_window = Window.partitionBy(DEVICE).orderBy("block")
    untried_count = CAPACITY - bit_count("taken")
    candidate_blocks = (
        blocks.unionByName(tried_ranks, allowMissingColumns=True)
        .groupBy(DEVICE, "taste", "block")
        .agg(tried_bitset.alias("taken"))
        .withColumn(
            "free_before", F.sum(untried_count).over(device_window) - untried_count
        )
        .where(col("free_before") < places)
    )
    return (
        each_number(candidate_blocks, bitwise_not("taken"), "nth")
        .withColumn("rank", col("block") * CAPACITY + col("nth") + 1)
        .withColumn("place", row_number().over(device_window.orderBy("rank")))
        .where(col("place") <= places)
    )


def run_product_recommendations(
    spark: SparkSession, folder: str, before: Day = "2024-05-01"
) -> DataFrame:
    """Recommend ten untried products for each device."""
    export = Export(spark, folder)
    return product_recommendations(export.events(), export.allowlist(), before)
