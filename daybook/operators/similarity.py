"""Set similarity join that finds heavily overlapping sets without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from daybook.operators.skew import skew_safe_join, with_distributed_row_number
from daybook.session import materialize_as_parquet

# A candidate pair must share one rare element, plus one per this many elements of its smaller set.
ELEMENTS_PER_REQUIRED_MATCH = 10


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    element_col: str,
    min_size: int,
    floor: float,
    sought: float = 0.5,
) -> DataFrame:
    """Find sets ``a`` < ``b`` whose estimated Jaccard ``similarity`` is at least ``floor``.

    ``df`` lists the elements of each set and may contain duplicates. Every pair whose true
    similarity reaches ``sought`` becomes a candidate. Theta sketches then score each at a cost
    independent of set size: exactly up to 4,096 elements, and within about 0.02 beyond that.
    """
    elements = materialize_as_parquet(
        df.select(
            col(set_col).alias("set"), xxhash64(element_col).alias("element")
        ).distinct()
    )
    sketches = materialize_as_parquet(
        elements.groupBy("set")
        .agg(count("*").alias("size"), theta_sketch_agg("element").alias("sketch"))
        .where(col("size") >= min_size)
    )
    pairs = generate_candidate_pairs(
        skew_safe_join(elements, sketches.drop("sketch"), ["set"]), sought
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs, sketches.select("set", "sketch").toDF(side, f"sketch_{side}"), [side]
        )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = (
        theta_sketch_estimate("sketch_a")
        + theta_sketch_estimate("sketch_b")
        - intersection_size
    )
    scored_pairs = pairs.select(
        "a", "b", least(intersection_size / union_size, lit(1.0)).alias("similarity")
    )
    return scored_pairs.where(col("similarity") >= floor)


def generate_candidate_pairs(elements: DataFrame, sought: float) -> DataFrame:
    """Return sets ``a`` < ``b`` that may reach ``sought``, from ``set``, ``size``, ``element`` rows.

    Uses prefix filtering (Wang, Li and Feng, 2012): with each set ordered rarest first, a pair's
    first few shared elements must come early enough for the remainder (``rest``) to reach the
    required overlap. An element found in most sets, such as a placeholder device id, sorts last
    and so generates no candidates.
    """
    frequencies = elements.groupBy("element").agg(count("*").alias("holders"))
    frequency_desc = [desc("holders"), "element"]
    ranked = with_distributed_row_number(
        skew_safe_join(elements, frequencies, ["element"]),
        ["set"],
        frequency_desc,
        "rest",
    )

    def get_required_matches(smaller_size: Column) -> Column:
        return 1 + F.floor(
            smaller_size * min(sought / 2, 1 / ELEMENTS_PER_REQUIRED_MATCH)
        )

    def is_in_prefix(
        remaining: Column, smaller_size: Column, total_size: Column
    ) -> Column:
        return (remaining + get_required_matches(smaller_size) - 1) * (
            1 + sought
        ) >= sought * total_size

    size, remaining = col("size"), col("rest")
    shared_elements = ranked.where(col("holders") > 1)
    larger_set_prefixes = materialize_as_parquet(
        shared_elements.where(is_in_prefix(remaining, size, size * (1 + sought)))
    )
    smaller_set_prefixes = larger_set_prefixes.where(
        is_in_prefix(remaining, size, size * 2)
    )
    matches = smaller_set_prefixes.alias("a").join(
        larger_set_prefixes.alias("b"), "element"
    )
    a, b = (struct(f"{side}.size", f"{side}.set") for side in "ab")
    return (
        matches.where(
            (a < b)
            & is_in_prefix(least("a.rest", "b.rest"), a["size"], a["size"] + b["size"])
        )
        .groupBy(
            least("a.set", "b.set").alias("a"), greatest("a.set", "b.set").alias("b")
        )
        .agg(
            (count("*") >= F.min(get_required_matches(a["size"]))).alias("is_witnessed")
        )
        .where("is_witnessed")
        .select("a", "b")
    )
