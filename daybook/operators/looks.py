"""Product co-occurrence in looks, where a look is the set of products in a single event.

A look may contain any number of products and is never truncated. Sums over a product's neighbours
use per-look totals, so they need no pairs. When pairs are required, exact reductions limit their
number: identical looks are merged into one weighted look, infrequent products are pruned, products
that occur in exactly the same looks share one representative, and a product's widest looks are
only searched for candidate pairs generated from narrower ones.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_xor,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daybook.functions.totals import sum_columns
from daybook.operators.graphs import symmetrize_edges
from daybook.operators.pairs import self_join_within_groups
from daybook.operators.skew import skew_safe_join, top_n_per_group
from daybook.session import materialize, materialize_as_parquet

# In looks with more products than this, neighbours are counted per group instead of per product.
WIDE_LOOK_THRESHOLD = 64

MEMBERS_PER_BLOCK = 400_000
BLOCK_SCHEMA = (
    "block long, products array<string>, members array<int>, starts array<int>, "
    "weights array<double>"
)


def get_distinct_looks(events: DataFrame) -> DataFrame:
    """Return each distinct non-empty set of ``products``, with its event count as ``weight``."""
    looks = events.groupBy(sort_array("products").alias("products"))
    return materialize(looks.agg(count("*").alias("weight"))).where(
        F.size("products") > 0
    )


def members(looks: DataFrame) -> DataFrame:
    """Return one row per look and ``product``. The ``look`` id is a 128-bit hash of its products."""
    hash_parts = [
        xxhash64(lit(part), "products").alias(part) for part in ("high", "low")
    ]
    return looks.select(
        struct(*hash_parts).alias("look"),
        "weight",
        F.size("products").alias("look_size"),
        "products",
    ).select("look", "weight", "look_size", explode("products").alias("product"))


def count_looks_per_product(looks: DataFrame) -> DataFrame:
    """Count the ``looks`` that contain each ``product``."""
    return members(looks).groupBy("product").agg(F.sum("weight").alias("looks"))


def with_equivalence_classes(looks: DataFrame) -> DataFrame:
    """Like :func:`count_looks_per_product`, but also assign each product an equivalence class.

    Products are equivalent if they occur in exactly the same looks. ``twins`` is the class size,
    including the product itself, and ``leader`` is its smallest product. A look of ten thousand
    custom shades thus reduces to one representative before pairs are generated. ``strength`` is
    the weighted degree: the number of other products across all of a product's looks.
    """
    products = (
        members(looks)
        .groupBy("product")
        .agg(
            F.sum("weight").alias("looks"),
            F.sum(col("weight") * (col("look_size") - 1)).alias("strength"),
            bit_xor("look.high").alias("high"),
            bit_xor("look.low").alias("low"),
        )
    )
    class_keys = ["looks", "strength", "high", "low"]
    classes = products.groupBy(*class_keys).agg(
        F.min("product").alias("leader"), count("*").alias("twins")
    )
    return skew_safe_join(products, classes, class_keys).drop("high", "low")


def filter_class_representatives(products: DataFrame) -> DataFrame:
    """Keep the representative row of each class from :func:`with_equivalence_classes`."""
    return products.where(col("product") == col("leader"))


class LookBlocks(NamedTuple):
    """Whole looks ``packed`` into one row per block, and product indices per block (``slots``)."""

    packed: DataFrame
    slots: DataFrame


def build_look_blocks(
    memberships: DataFrame, block_members: int = MEMBERS_PER_BLOCK
) -> LookBlocks:
    """Hash looks into blocks of about ``block_members`` members, for :func:`sum_over_neighbours`.

    Blocks are dictionary-encoded: each product is listed once, and members index into that list.
    """

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("high", "low", "product")]
        )
        high = table["high"].to_numpy()
        low = table["low"].to_numpy()
        offsets = np.flatnonzero(
            np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        )
        encoded = table["product"].combine_chunks().dictionary_encode()
        arrays = {
            "products": encoded.dictionary,
            "members": encoded.indices,
            "starts": pa.array(offsets, pa.int32()),
            "weights": pa.array(table["weight"].to_numpy()[offsets], pa.float64()),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
        }
        return pa.table({"block": table["block"][:1], **row})

    num_blocks = memberships.count() // block_members + 1
    block_id = pmod("look.high", num_blocks).alias("block")
    grouped = memberships.select(block_id, "look.*", "weight", "product").groupBy(
        "block"
    )
    packed = materialize_as_parquet(grouped.applyInArrow(pack_block, BLOCK_SCHEMA))
    slots = materialize_as_parquet(
        packed.select("block", posexplode("products").alias("slot", "product"))
    )
    return LookBlocks(packed.drop("products"), slots)


def sum_over_neighbours(
    blocks: LookBlocks,
    products: DataFrame,
    values: Mapping[str, Column],
    drop: Sequence[str] = (),
) -> DataFrame:
    """For every product, sum each of ``values`` over the other products in each of its looks.

    Looks are weighted by ``weight``. Subtracting a product's own value from the look total takes
    linear time, and no look is larger than its source event. A product's values are shuffled once
    to each block that contains it, and the block returns one partial sum however many of its looks
    contain the product. Columns of ``products`` are passed through, except those in ``drop``.
    """

    def aggregate_block(block: pa.Table, product_rows: pa.Table) -> pa.Table:
        member_slots, offsets, weights = (
            block[name][0].values.to_numpy()
            for name in ("members", "starts", "weights")
        )
        look_sizes = np.diff(offsets, append=len(member_slots))
        weights = np.repeat(weights, look_sizes)
        slots = product_rows["slot"].to_numpy()
        slot_values = np.zeros(member_slots.max() + 1)
        result = {name: product_rows[name] for name in group_cols}
        for name in value_cols:
            slot_values[slots] = product_rows[name].fill_null(0).to_numpy()
            member_values = slot_values[member_slots]
            neighbour_sums = (
                np.repeat(np.add.reduceat(member_values, offsets), look_sizes)
                - member_values
            )
            result[name] = np.bincount(member_slots, weights * neighbour_sums)[slots]
        return pa.table(result)

    value_cols = list(values)
    group_cols = products.drop(*drop).columns
    value_exprs = [value.cast("double").alias(name) for name, value in values.items()]
    block_values = blocks.slots.join(products, "product").select(
        "block", "slot", *group_cols, *value_exprs
    )
    cogrouped = blocks.packed.groupBy("block").cogroup(block_values.groupBy("block"))
    partial_sums = cogrouped.applyInArrow(
        aggregate_block, block_values.drop("block", "slot").schema.toNullable()
    )
    return partial_sums.groupBy(*group_cols).agg(*sum_columns(*value_cols))


def count_distinct_neighbours(
    memberships: DataFrame, wide: int = WIDE_LOOK_THRESHOLD
) -> DataFrame:
    """Return the exact neighbour count (``partners``) of each ``product`` that shares a look.

    Products in the same wide looks form a group (``circle``), and wide looks pair groups rather
    than products. A pair from a narrow look adds a neighbour unless its groups share a wide look.
    """
    is_wide = col("look_size") > wide
    hash_parts = [
        bit_xor(when(is_wide, col("look")[part])).alias(part)
        for part in ("high", "low")
    ]
    products = materialize_as_parquet(
        memberships.groupBy("product").agg(struct(*hash_parts).alias("circle"))
    )
    group_members = skew_safe_join(memberships, products, ["product"])

    groups = (
        group_members.where(is_wide)
        .groupBy("look", "circle")
        .agg(count("*").alias("size"))
    )
    group_items = groups.withColumns(
        {
            "item": struct("circle", "size"),
            "items": count("*").over(Window.partitionBy("look")),
        }
    )
    group_edges = symmetrize_edges(
        self_join_within_groups(group_items, ["look"], "item", "items")
        .select("a", "b")
        .distinct()
    )
    adjacency = materialize_as_parquet(
        groups.select(
            "circle", col("circle").alias("other"), (col("size") - 1).alias("size")
        )
        .distinct()
        .union(group_edges.select("node.circle", "neighbour.circle", "neighbour.size"))
    )
    wide_counts = skew_safe_join(
        products, adjacency.groupBy("circle").agg(*sum_columns("size")), ["circle"]
    )

    narrow_items = group_members.where(~is_wide).withColumn(
        "item", struct("product", "circle")
    )
    pairs = symmetrize_edges(
        self_join_within_groups(narrow_items, ["look"], "item", "look_size")
        .drop("look")
        .distinct()
    )
    narrow_edges = pairs.select(
        "node.*", col("neighbour.circle").alias("other"), lit(1).alias("size")
    )
    narrow_counts = skew_safe_join(
        narrow_edges, adjacency, ["circle", "other"], "left_anti"
    ).drop("other")
    all_counts = wide_counts.unionByName(narrow_counts)
    return all_counts.groupBy("product").agg(F.sum("size").alias("partners"))


def count_cooccurrences(
    looks: DataFrame, products: DataFrame, min_looks: int
) -> DataFrame:
    """Count shared looks (``looks_both``) for pairs of ``products`` sharing at least ``min_looks``.

    ``a`` and ``b`` are structs of whole ``products`` rows, ordered by its first column.

    As in prefix filtering for set similarity joins, each product skips its widest looks while their
    cumulative weight is below ``min_looks``. A pair that meets the threshold is thus still generated
    from its narrowest shared look, and the few looks that either product skipped are then looked up.
    """
    memberships = skew_safe_join(members(looks), products, ["product"])
    items = materialize(memberships.withColumn("item", struct(*products.columns)))
    widest_first = [desc("look_size"), "look"]
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("product").orderBy(*widest_first)
    )
    widest = top_n_per_group(
        items.drop("item"), ["product"], widest_first, min_looks - 1
    )
    skipped = materialize_as_parquet(
        widest.withColumn("so_far", cumulative_weight).where(col("so_far") < min_looks)
    )
    prefix_items = items.join(skipped, ["product", "look"], "left_anti")
    prefix_pairs = self_join_within_groups(
        prefix_items, ["look", "weight"], "item", "look_size"
    )
    candidates = materialize(
        prefix_pairs.groupBy("a", "b").agg(F.sum("weight").alias("looks_both"))
    )

    def with_join_key(side: str, pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("product", col(f"{side}.product"))

    skipped_by_either = (
        with_join_key("a", candidates)
        .union(with_join_key("b", candidates))
        .join(skipped, "product")
    )
    uncounted = skipped_by_either.select(
        "a", "b", "look", col("weight").alias("looks_both")
    ).distinct()
    for side in "ab":
        uncounted = with_join_key(side, uncounted).join(
            items, ["product", "look"], "left_semi"
        )
    totals = (
        candidates.union(uncounted.select(*candidates.columns))
        .groupBy("a", "b")
        .agg(*sum_columns("looks_both"))
    )
    return totals.where(col("looks_both") >= min_looks)


def find_frequent_itemsets(
    looks: DataFrame, min_looks: int, max_size: int
) -> DataFrame:
    """Find sorted itemsets of 2 to ``max_size`` ``products`` in at least ``min_looks`` looks.

    As in Apriori, itemsets grow one product at a time, by joining two frequent itemsets that differ
    in their last product. FP-growth has no size limit, so it would never finish on a repeated wide
    look.
    """
    itemset_keys = ["prefix", "product"]
    itemsets_by_size = []
    candidates = members(looks).withColumn("prefix", array().cast("array<string>"))
    for size in range(1, max_size + 1):
        support = candidates.groupBy(*itemset_keys).agg(F.sum("weight").alias("looks"))
        itemsets_by_size.append(materialize(support.where(col("looks") >= min_looks)))
        if size < max_size:
            frequent = materialize(
                skew_safe_join(
                    candidates, itemsets_by_size[-1], itemset_keys, "left_semi"
                )
            )
            join_keys = ["look", "weight", "look_size", "prefix"]
            extended_cols = {
                "prefix": array_append("prefix", col("a")),
                "product": col("b"),
            }
            pairs = self_join_within_groups(frequent, join_keys, "product", "look_size")
            candidates = pairs.withColumns(extended_cols).drop("a", "b")
    itemsets = reduce(DataFrame.unionByName, itemsets_by_size[1:])
    return itemsets.select(
        array_append("prefix", col("product")).alias("products"), "looks"
    )
