"""Skew-resistant joins, rankings and shuffles that stay parallel in the presence of hot keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from daybook.session import materialize

# Target number of source events per task after repartitioning by key, low enough to hold several
# hash tables in memory at once. A key with more than a quarter of this count is considered hot.
EVENTS_PER_TASK = 50_000
MAX_HOT_KEYS = 1_000

# With only one salt value per task, hash collisions would overload some tasks and leave others idle.
SALTS_PER_TASK = 8


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key values, such as group totals, onto ``df``. The join is null-safe.

    A window over the keys would send a hot key to a single task. So would a plain join with an
    aggregate on the same keys, because Spark reuses the aggregate's partitioning and cannot split
    it. Packing the join keys into a struct forces a separate shuffle on each side, which lets
    adaptive query execution either broadcast a small lookup or split the skewed partitions.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_keys", join_key).drop(*keys)
    return (
        df.withColumn("_keys", join_key)
        .join(keyed_lookup_df, "_keys", how)
        .drop("_keys")
    )


def repartition_with_salt(
    df: DataFrame, key: str, events: DataFrame, spread_by: str
) -> tuple[DataFrame, list[str]]:
    """Repartition by ``key``, salting non-null hot keys to spread them across all partitions.

    Returns the DataFrame and the names of the added salt columns (empty if no key is hot). Any
    grouping that includes the key and the salt then needs no further shuffle. For hot keys the salt
    is derived from ``spread_by`` and the input partition ID; for all other keys it is null.

    Hot keys and the partition count are determined from key counts in ``events``, the source of
    ``df``. This costs an extra single-column scan and collects at most ``MAX_HOT_KEYS`` keys.
    """
    key_counts = events.select(key).dropna().rollup(key).count()
    top_counts = dict(key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    num_partitions = max(
        ceil(total / EVENTS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = [
        value for value, count in top_counts.items() if count > EVENTS_PER_TASK / 4
    ]
    if not hot_keys:
        return df.repartition(num_partitions, key), []
    salt = pmod(
        F.hash(spread_by, spark_partition_id()), num_partitions * SALTS_PER_TASK
    )
    salted_df = df.select(when(col(key).isin(hot_keys), salt).alias("_salt"), "*")
    return salted_df.repartition(num_partitions, key, "_salt"), ["_salt"]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``places``
    rows from each input partition, regardless of the group's size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= places)


def with_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based ``row_number`` per group without sending each group to a single task.

    A range sort spreads each group across partitions, and the window runs only over the
    per-partition row counts.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy(*keys, "_part").agg(
        F.max("_id").alias("last"), F.count("*").alias("rows")
    )
    running_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets = partition_stats.select(
        *keys, "_part", (running_count - col("last")).alias("_shift")
    )
    joined_df = skew_safe_join(sorted_df, offsets, [*keys, "_part"])
    return joined_df.select(*df.columns, (col("_id") + col("_shift")).alias(name))
