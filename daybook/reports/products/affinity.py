"""Product affinity reports, based on products saved together in the same look."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, count, size, when

from daybook.days import ALL_DAYS, DayRange
from daybook.functions.labels import SEPARATOR
from daybook.operators.allowlist import Allowlist
from daybook.operators.centrality import page_rank
from daybook.operators.events import named, filter_timely, with_products
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.graphs import connected_components
from daybook.operators.looks import (
    get_distinct_looks,
    find_frequent_itemsets,
    filter_class_representatives,
    members,
    count_distinct_neighbours,
    count_looks_per_product,
    count_cooccurrences,
    with_equivalence_classes,
)
from daybook.operators.skew import skew_safe_join
from daybook.session import materialize
from daybook.sources.exports import Export


def saved_looks(
    events: DataFrame,
    allowlist: Allowlist,
    skus_only: bool = False,
    stages: Stages = STAGES,
) -> DataFrame:
    """Return the distinct looks from on-time save events, the input to the other reports here."""
    return get_distinct_looks(
        with_products(named(filter_timely(events), stages.save), allowlist, skus_only)
    )


def product_pairs(looks: DataFrame, min_looks: int = 3) -> DataFrame:
    """Return product pairs co-occurring in at least ``min_looks`` looks, with confidence and lift."""
    frequent_products = count_looks_per_product(looks).where(col("looks") >= min_looks)
    total_looks = looks.agg(F.sum("weight")).scalar()
    confidence = col("looks_both") / col("a.looks")
    return count_cooccurrences(looks, frequent_products, min_looks).select(
        col("a.product").alias("product_a"),
        col("b.product").alias("product_b"),
        "looks_both",
        col("a.looks").alias("looks_a"),
        col("b.looks").alias("looks_b"),
        confidence.alias("confidence"),
        (confidence * total_looks / col("b.looks")).alias("lift"),
    )


def frequent_sku_sets(
    looks: DataFrame,
    min_looks: int = 3,
    support_denominator: int = 500,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent SKU itemsets as candidates for bundles.

    An itemset needs at least ``min_looks`` looks and a support of ``1 / support_denominator``.
    """
    total_looks = looks.agg(F.sum("weight")).first()[0] or 0
    itemsets = find_frequent_itemsets(
        looks, max(min_looks, math.ceil(total_looks / support_denominator)), max_size
    )
    return itemsets.select(
        array_join("products", SEPARATOR).alias("skus"),
        size("products").alias("set_size"),
        "looks",
        (col("looks") / total_looks).alias("support"),
    )


def product_groups(
    looks: DataFrame, min_looks: int = 2, jaccard_denominator: int = 5
) -> DataFrame:
    """Group products into the connected components of their co-occurrence graph.

    Two products share an edge if they co-occur in at least ``min_looks`` looks and their Jaccard
    similarity is at least ``1 / jaccard_denominator``. A group is labelled by its smallest product.
    """
    products = materialize(with_equivalence_classes(looks))
    is_frequent = col("looks") >= min_looks
    nodes = (
        filter_class_representatives(products)
        .where(is_frequent)
        .select("product", "looks")
    )
    intersection_size = col("looks_both")
    union_size = col("a.looks") + col("b.looks") - intersection_size
    edges = count_cooccurrences(looks, nodes, min_looks).where(
        intersection_size * jaccard_denominator >= union_size
    )
    components = connected_components(
        edges.select("a.product", "b.product").toDF("a", "b")
    )
    node = when(is_frequent, col("leader")).otherwise(col("product"))
    labelled_df = skew_safe_join(
        products.withColumn("node", node), components, ["node"], "left"
    ).select("product", coalesce("root", "node").alias("group_label"))
    group_sizes = labelled_df.groupBy("group_label").agg(count("*").alias("group_size"))
    return skew_safe_join(labelled_df, group_sizes, ["group_label"])


def product_rank(
    looks: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's PageRank, with edges weighted by the number of shared looks."""
    memberships = materialize(members(looks.where(size("products") > 1)))
    ranked_df = page_rank(memberships, damping, tolerance).join(
        count_distinct_neighbours(memberships), "product"
    )
    return ranked_df.select("product", "partners", "strength", "score")


def run_product_pairs(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Return pairs of products that are saved together, with confidence and lift."""
    return product_pairs(_load_saved_looks(Export(spark, folder, received)))


def run_frequent_sku_sets(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Return sets of two to four SKUs that are frequently saved together."""
    return frequent_sku_sets(
        _load_saved_looks(Export(spark, folder, received), skus_only=True)
    )


def run_product_groups(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the connected component that each saved product belongs to."""
    return product_groups(_load_saved_looks(Export(spark, folder, received)))


def run_product_rank(
    spark: SparkSession, folder: str, received: DayRange = ALL_DAYS
) -> DataFrame:
    """Return each product's PageRank centrality across saved looks."""
    return product_rank(_load_saved_looks(Export(spark, folder, received)))


def _load_saved_looks(export: Export, skus_only: bool = False) -> DataFrame:
    return saved_looks(export.events(), export.allowlist(), skus_only)
