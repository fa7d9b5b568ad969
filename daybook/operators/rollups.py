"""Cube aggregations over label columns, with ``All`` in place of a rolled-up label.

``rollup_level`` is a bitmask of the rolled-up labels, with the last label as the lowest bit.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    getbit,
    grouping_id,
    least,
    lit,
    when,
)

from daybook.functions.totals import sum_columns

ROLLUP_LABEL = "All"


def cube_with_rollup_level(
    df: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    aggregations: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``keys`` and each subset of ``label_cols``, keeping null and ``All`` distinct."""
    subsets = [
        subset
        for size in range(len(label_cols) + 1)
        for subset in combinations(label_cols, size)
    ]
    cube = df.groupingSets(
        [[*keys, *subset] for subset in subsets], *keys, *label_cols
    ).agg(grouping_id().cast("int").alias("rollup_level"), *aggregations)
    return _fill_rollup_labels(cube, label_cols)


def count_distinct_cube(
    df: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    id_col: str,
    flag_cols: Sequence[str],
    salt_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct ids that have each flag, by ``keys`` and each subset of ``label_cols``.

    ``df`` must have one row per keys, labels and non-null ``id_col``. Distinct counts are not
    additive in general, but they are for ids with a single combination of labels, as most ids have.
    One aggregation pre-aggregates those ids and counts each remaining id once in every rollup. A
    second rolls up the pre-aggregated counts and sums both kinds.

    Input partitioned by ``id_col`` and ``salt_cols`` is pre-aggregated within its partitions. An id
    with a non-null salt may have rows in other tasks, so it is never pre-aggregated.
    """
    # The window sorts in this order. With the keys first, rows that share them are adjacent in
    # later shuffles, so their long strings compress well.
    needs_dedup = count("*").over(Window.partitionBy(*keys, id_col, *salt_cols)) > 1
    for salt_col in salt_cols:
        needs_dedup |= col(salt_col).isNotNull()
    masked = df.withColumn(id_col, when(needs_dedup, col(id_col)))
    is_additive = col(id_col).isNull()
    level = col("rollup_level")
    # Spark pushes this filter below the aggregation, so additive rows are only held at level 0.
    partial_counts = (
        cube_with_rollup_level(
            masked,
            [*keys, id_col],
            label_cols,
            [count_if(f).alias(f) for f in flag_cols],
        )
        .where(~is_additive | (level == 0))
        .withColumns({flag: least(flag, when(~is_additive, 1)) for flag in flag_cols})
        .withColumnRenamed("rollup_level", "_counted_at")
    )
    return (
        explode_rollup_levels(partial_counts, label_cols)
        .where(is_additive | (level == col("_counted_at")))
        .groupBy(*keys, *label_cols, "rollup_level")
        .agg(*sum_columns(*flag_cols))
    )


def explode_rollup_levels(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Replicate each row for every ``rollup_level``, to be grouped by the caller.

    This saves a shuffle over :func:`cube_with_rollup_level` in two cases. When grouping without the
    level, a literal ``All`` label is summed with the rollup, as in the published funnel. And input
    partitioned by a key keeps its partitioning, whereas grouping sets always shuffle their copies.
    """
    levels = explode(lit(list(range(2 ** len(label_cols)))))
    return _fill_rollup_labels(df.withColumn("rollup_level", levels), label_cols)


def _fill_rollup_labels(df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    label_exprs = {
        label: when(getbit("rollup_level", lit(bit)) == 1, ROLLUP_LABEL).otherwise(
            col(label)
        )
        for bit, label in enumerate(reversed(label_cols))
    }
    return df.withColumns(label_exprs)
