"""Connected components using iterative joins and aggregations.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from daybook.operators.skew import skew_safe_join
from daybook.session import materialize_as_parquet


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge ``a``, ``b`` into two rows of ``node`` and ``neighbour``."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select("*", inline(array(*directions))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
    logarithmic in the path length.
    """
    current_edges = materialize_as_parquet(
        edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize_as_parquet(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = symmetrize_edges(edges).groupBy(col("node").alias("b"))
    min_nodes = neighbourhoods.agg(F.min(least("node", "neighbour")).alias("smallest"))
    return (
        skew_safe_join(edges, min_nodes, ["b"])
        .select("a", col("smallest").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    rewired_edges = skew_safe_join(edges, min_nodes, ["a"]).select(
        explode(array("a", "b")).alias("moved"), "smallest"
    )
    return rewired_edges.toDF("a", "b").where(col("a") != col("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            count("*").alias("links"),
            bool_or(col("neighbour") <= col("node")).alias("is_leaf"),
        )
    )
    return degrees.where(col("is_leaf") & (col("links") > 1)).isEmpty()
