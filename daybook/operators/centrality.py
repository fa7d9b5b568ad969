"""PageRank over products, with each edge weighted by the number of looks its products share."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from daybook.operators.looks import LookBlocks, build_look_blocks, sum_over_neighbours
from daybook.session import materialize_as_parquet

STEPS_PER_CHECKPOINT = 5


def page_rank(memberships: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each ``product``'s ``strength`` and its ``score``, within a relative ``tolerance``.

    ``memberships`` lists the members of looks with two or more products. Edges are never built, so
    an iteration is linear in the memberships. An undirected graph has a real spectrum, so Chebyshev
    acceleration (Golub and Varga, 1961) applies and needs about a third of the steps of plain power
    iteration.
    """
    strength = F.sum(col("weight") * (col("look_size") - 1)).alias("strength")
    products = materialize_as_parquet(memberships.groupBy("product").agg(strength))
    num_products, total_strength = products.agg(count("*"), F.sum("strength")).first()
    reset_prob = (1 - damping) / max(num_products, 1)
    initial_score = reset_prob + damping * col("strength") / (total_strength or 1)
    state = products.withColumns(
        {
            "score": initial_score,
            "previous": initial_score,
            "boost": lit(None).cast("double"),
        }
    )
    # A relative residual can propagate for this many iterations before it is negligible compared
    # with the minimum score.
    error_factor = 2 + math.log(reset_prob * (1 - damping), damping)
    residual = math.inf if num_products else 0
    blocks = build_look_blocks(memberships)
    while residual * error_factor > tolerance / (1 + tolerance):
        for _ in range(STEPS_PER_CHECKPOINT):
            state = _page_rank_iteration(blocks, state, reset_prob, damping)
        state = materialize_as_parquet(state)
        residual = state.agg(F.max("residual")).first()[0]
    return state.select("product", "strength", col("previous").alias("score"))


def _page_rank_iteration(
    blocks: LookBlocks, state: DataFrame, reset_prob: float, damping: float
) -> DataFrame:
    score = col("score")
    previous = col("previous")
    inflows = sum_over_neighbours(blocks, state, {"inflow": score / col("strength")})
    power_update = reset_prob + damping * col("inflow")
    chebyshev_weight = 1 / (1 - damping**2 / 4 * col("boost"))
    return inflows.select(
        "product",
        "strength",
        coalesce(
            previous + chebyshev_weight * (power_update - previous), power_update
        ).alias("score"),
        score.alias("previous"),
        coalesce(chebyshev_weight, lit(2.0)).alias("boost"),
        when(score > 0, F.abs(power_update / score - 1))
        .otherwise(1.0)
        .alias("residual"),
    )
