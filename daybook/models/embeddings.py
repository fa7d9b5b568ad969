"""Learn product embeddings, so that products with similar co-occurrences have similar vectors."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
)

from daybook.functions.evaluation import evaluate_once
from daybook.functions.vectors import dot, length
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import named, filter_timely, with_products
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.looks import (
    get_distinct_looks,
    build_look_blocks,
    members,
    count_looks_per_product,
    sum_over_neighbours,
    with_equivalence_classes,
)
from daybook.session import materialize_as_parquet
from daybook.sources.exports import Export


def get_used_looks(
    events: DataFrame, allowlist: Allowlist, stages: Stages = STAGES
) -> DataFrame:
    """Return the distinct looks that were tried, captured or saved."""
    return get_distinct_looks(
        with_products(named(filter_timely(events), *stages), allowlist)
    )


def product_embeddings(
    looks: DataFrame, dimensions: int = 24, steps: int = 14, seed: int = 7
) -> DataFrame:
    """Compute a unit-norm ``embedding`` and a look count for each product in ``looks``.

    Embeddings are initialised randomly, then iteratively set to the mean direction of co-occurring
    products (Rychalska et al., 2021). Whitening keeps them from collapsing to one direction. Two
    lipsticks never share a look, but get similar vectors if they co-occur with the same blushes.
    Each iteration is linear in the number of look-product pairs. Products that only occur together
    share a vector, and a product with no co-occurrences gets a zero vector.
    """
    multi_product_looks = looks.where(size("products") > 1)
    # Down-weight large looks and popular products, whose co-occurrences are less informative.
    damped_weight = col("weight") / sqrt(col("look_size") - 1)
    blocks = build_look_blocks(
        members(multi_product_looks).withColumn("weight", damped_weight)
    )
    dim_indices = sequence(lit(1), lit(dimensions))
    random_init = transform(
        dim_indices, lambda dim: F.hash("leader", dim, lit(seed)) / 2.0**31
    )
    product_weight = (col("strength") ** -0.25).alias("voice")
    vectors = materialize_as_parquet(
        with_equivalence_classes(multi_product_looks).select(
            "product", product_weight, random_init.alias("embedding")
        )
    )

    weighted_cols = {
        f"x{dim}": col("voice") * col("own")[dim] for dim in range(dimensions)
    }
    unit_vector = transform("sum", lambda x: x / greatest("length", lit(1e-300))).alias(
        "embedding"
    )
    for _ in range(0 if vectors.isEmpty() else steps):
        whitened = vectors.withColumn(
            "own", evaluate_once(_whiten_embeddings(vectors, dimensions))
        )
        sums = sum_over_neighbours(
            blocks, whitened, weighted_cols, drop=["embedding", "own"]
        )
        with_norms = sums.withColumn("sum", array(*weighted_cols)).withColumn(
            "length", evaluate_once(length("sum"))
        )
        vectors = materialize_as_parquet(
            with_norms.select("product", "voice", unit_vector)
        )

    embedding = coalesce("embedding", array_repeat(lit(0.0), dimensions)).alias(
        "embedding"
    )
    products = count_looks_per_product(looks).join(vectors, "product", "left")
    return products.select("product", "looks", embedding)


def _whiten_embeddings(vectors: DataFrame, dimensions: int) -> Column:
    """Return ``embedding`` centred and decorrelated. Only covariance statistics are collected."""
    components = vectors.select("embedding", posexplode(array_append("embedding", 1.0)))
    moment_exprs = [
        expr(f"sum(col * embedding[{dim}]) / (count(*) + 1)")
        for dim in range(dimensions)
    ]
    moments = np.array(sorted(components.groupBy("pos").agg(*moment_exprs).collect()))[
        :, 1:
    ]
    mean = moments[-1]
    eigenvalues, eigenvectors = np.linalg.eigh(moments[:-1] - np.outer(mean, mean))
    whitening_matrix = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-6))
    ) @ eigenvectors.T
    affine_json = json.dumps(np.c_[whitening_matrix, -whitening_matrix @ mean].tolist())
    affine_matrix = from_json(lit(affine_json), "array<array<double>>")
    return transform(
        affine_matrix, lambda row: dot(row, array_append("embedding", 1.0))
    )


def nearest_products(
    embeddings: DataFrame, product: str, places: int = 10
) -> DataFrame:
    """Return the nearest neighbours of ``product`` by embedding, which are its likely substitutes."""
    query_row = embeddings.where(col("product") == product).first()
    if query_row is None:
        raise KeyError(f"{product!r} is in no look")
    candidates = embeddings.where(col("product") != product)
    scored = candidates.select(
        "product", dot("embedding", lit(query_row.embedding)).alias("similarity")
    )
    return scored.orderBy(desc("similarity"), "product").limit(places)


def run_product_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train product embeddings on the looks that were tried, captured or saved."""
    export = Export(spark, folder)
    return product_embeddings(get_used_looks(export.events(), export.allowlist()))
