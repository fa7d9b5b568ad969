"""Test that neighbour sums are exact and shuffle each product once per block of looks."""

from collections import Counter
from itertools import combinations, permutations

from pyspark.sql import functions as F

from daybook.operators.looks import build_look_blocks, members, sum_over_neighbours


def test_block_sums_match_pairwise_sums_with_one_slot_per_product(spark):
    looks = [
        (list(look), 1 + n % 3) for n, look in enumerate(combinations("abcdefgh", 3))
    ]
    expected = Counter()
    for look, weight in looks:
        for product, neighbour in permutations(look, 2):
            expected[product] += weight * ord(neighbour)

    looks_df = spark.createDataFrame(
        looks, "products array<string>, weight long"
    ).coalesce(2)
    blocks = build_look_blocks(members(looks_df), block_members=60)
    assert blocks.packed.count() == 3
    assert blocks.slots.count() <= 3 * 8
    products_df = blocks.slots.select("product").distinct()
    totals_df = sum_over_neighbours(blocks, products_df, {"total": F.ascii("product")})
    assert dict(totals_df.collect()) == expected
