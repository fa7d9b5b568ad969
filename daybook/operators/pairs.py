"""Generate pairs within groups, in blocks of bounded size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

TILE_SIZE = 128


class JoinSide(NamedTuple):
    """One side of a join: group members and the names of their ``item`` and group size columns."""

    members: DataFrame
    item: str
    size: str


def self_join_within_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    size_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row per pair of items ``a`` < ``b`` within a group, along with ``group_cols``.

    Use this as a last resort after pruning: callers should first remove members that cannot be part
    of a result, and aggregate the pairs in the task that generates them. Large groups are hashed
    into tiles, and each pair of tiles gets its own shuffle key, so no task ever holds or pairs a
    whole large group. ``size_col`` holds an upper bound on the size of the row's group.
    """
    num_tiles = ceil(col(size_col) / tile_size).cast("int")
    tile = col("_tile")
    low_tile = col("_low")
    high_tile = col("_high")
    blocks = (
        members.withColumn("_tile", pmod(F.hash(item_col), num_tiles))
        .withColumn("_other", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns({"_low": least(tile, "_other"), "_high": greatest(tile, "_other")})
        .groupBy(*group_cols, low_tile, high_tile)
        .agg(
            collect_list(when(tile == low_tile, col(item_col))).alias("_lows"),
            collect_list(when(tile != low_tile, col(item_col))).alias("_highs"),
        )
    )
    right_items = when(low_tile == high_tile, col("_lows")).otherwise(col("_highs"))
    return (
        blocks.withColumn("_x", explode("_lows"))
        .withColumn("_y", explode(right_items))
        .where((low_tile < high_tile) | (col("_x") < col("_y")))
        .select(
            *group_cols, least("_x", "_y").alias("a"), greatest("_x", "_y").alias("b")
        )
    )


def cross_join_within_groups(
    left: JoinSide,
    right: JoinSide,
    group_cols: Sequence[str],
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cross join the left and right items of each group, keeping ``group_cols`` and both sizes.

    Use this when the pairs themselves are the result. Each side must have both size columns. Items
    are hashed into tiles, and each pair of tiles gets its own join key, so a huge group is
    distributed across the cluster while a small one is not replicated at all.
    """

    def count_tiles(side: JoinSide) -> Column:
        return ceil(col(side.size) / tile_size).cast("int")

    def with_tile_keys(side: JoinSide, other_side: JoinSide) -> DataFrame:
        return side.members.select(
            *shared_cols,
            side.item,
            pmod(F.hash(side.item), count_tiles(side)).alias(f"_{side.item}_tile"),
            explode(sequence(lit(0), count_tiles(other_side) - 1)).alias(
                f"_{other_side.item}_tile"
            ),
        )

    shared_cols = [*group_cols, left.size, right.size]
    tile_cols = [f"_{side.item}_tile" for side in (left, right)]
    return (
        with_tile_keys(left, right)
        .join(with_tile_keys(right, left), [*shared_cols, *tile_cols])
        .drop(*tile_cols)
    )
