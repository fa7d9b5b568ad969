"""Cluster devices into segments by their distribution of try-outs across features."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
)

from daybook.functions.labels import feature_name
from daybook.functions.vectors import distance, mean_vector
from daybook.operators.allowlist import Allowlist
from daybook.operators.events import DEVICE, filter_device_events
from daybook.operators.funnel import STAGES, Stages
from daybook.operators.skew import skew_safe_join
from daybook.session import materialize, run_concurrently
from daybook.sources.exports import Export

# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def device_segments(
    events: DataFrame,
    allowlist: Allowlist,
    num_segments: int = 8,
    stages: Stages = STAGES,
) -> DataFrame:
    """Assign each device a k-means ``segment`` and compute its ``distance`` from the centroid.

    Devices are clustered on their profile, the share of their try-outs per feature, so heavy and
    light users with the same preferences fall into the same segment.
    """
    entries = allowlist.entries(filter_device_events(events, stages.tryout))
    feature_counts = materialize(
        entries.groupBy(DEVICE, feature_name(col("feature")).alias("feature"))
        .count()
        .groupBy(DEVICE)
        .agg(
            F.sum("count").alias("uses"),
            map_from_entries(collect_list(struct("feature", "count"))).alias("mix"),
        )
    )
    # Safe to collect: the number of features is bounded by the number of allowlisted keys.
    distinct_features = feature_counts.select(
        explode(map_keys("mix")).alias("feature")
    ).distinct()
    features = sorted(row.feature for row in distinct_features.collect())
    if not features:
        return feature_counts.select(
            DEVICE, "uses", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    shares = [coalesce(col("mix")[name], lit(0)) / col("uses") for name in features]
    assignments = _cluster_profiles(
        feature_counts.select(DEVICE, "uses", array(*shares).alias("profile")),
        num_segments,
    )
    centroids = assignments.groupBy("segment").agg(
        mean_vector("profile", len(features)).alias("mean")
    )
    return skew_safe_join(assignments, centroids, ["segment"]).select(
        DEVICE, "uses", "segment", distance("profile", "mean").alias("distance")
    )


def _cluster_profiles(profiles: DataFrame, num_segments: int) -> DataFrame:
    train_df = materialize(profiles.withColumn("features", array_to_vector("profile")))
    make_estimator = partial(
        KMeans, k=num_segments, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    fit_tasks = [partial(make_estimator(seed=seed).fit, train_df) for seed in SEEDS]
    models = run_concurrently(train_df.sparkSession, *fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(train_df)


def run_device_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each device to one of eight preference segments."""
    export = Export(spark, folder)
    return device_segments(export.events(), export.allowlist())
