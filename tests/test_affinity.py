"""Test product pairs, groups, PageRank and frequent itemsets against brute-force results."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from daybook.models.embeddings import product_embeddings
from daybook.operators.graphs import connected_components
from daybook.operators.looks import (
    members,
    count_distinct_neighbours,
    count_looks_per_product,
    count_cooccurrences,
)
from daybook.operators.pairs import self_join_within_groups
from daybook.reports.products import affinity
from daybook.statements import load_statement
from tests.rows import (
    ALLOWLIST,
    assert_same_rows,
    make_event,
    frame,
    query_duckdb,
    collect_tuples,
)

# Covers a long chain, a star, products that always co-occur (with and without other neighbours),
# an isolated product and an empty look.
LOOK_PATTERNS = [
    *[[f"C{n:02}", f"C{n + 1:02}"] for n in range(40)] * 2,
    *[["HUB", f"S{n}"] for n in range(30)],
    *[["T1", "T2", "T3"], ["T1", "T2", "HUB"], ["U1", "U2"], ["LONE"], ["HUB"], []],
    *[["😀", "Ａ"]] * 2,
]


def make_saved_looks(spark, looks):
    save_events = [make_event(name="save", value="^".join(look)) for look in looks]
    return affinity.saved_looks(frame(spark, save_events), ALLOWLIST)


@pytest.fixture(scope="module", params=["shapes", "awkward", "sf0.01"])
def looks(request, spark, exports):
    """Return the same saved looks as a DataFrame and as lists of products."""
    if request.param == "shapes":
        return make_saved_looks(spark, LOOK_PATTERNS), LOOK_PATTERNS
    export = exports[request.param]
    saves_sql = f"FROM ({load_statement('product_uses')}) WHERE e_key = 'save'"
    looks_table = query_duckdb(
        export.folder, f"SELECT list(product) {saves_sql} GROUP BY event_no"
    )
    return (
        affinity.saved_looks(export.events(), export.allowlist()),
        looks_table[0].to_pylist(),
    )


def shared(looks):
    return Counter(pair for look in looks for pair in combinations(sorted(look), 2))


def test_product_groups_match_connected_components(looks):
    looks_df, product_lists = looks
    look_counts = Counter(product for look in product_lists for product in look)
    groups = {product: {product} for product in look_counts}
    for (a, b), pair_count in shared(product_lists).items():
        if (
            pair_count >= 2
            and 5 * pair_count >= look_counts[a] + look_counts[b] - pair_count
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [(product, min(group), len(group)) for product, group in groups.items()]
    assert_same_rows(affinity.product_groups(looks_df), expected)


def test_product_rank_matches_exact_pagerank(looks):
    looks_df, product_lists = looks
    pair_counts = shared(product_lists)
    index = {
        product: n
        for n, product in enumerate({p for pair in pair_counts for p in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), pair_count in pair_counts.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = pair_count
    weighted_degree = weights.sum(axis=0)
    degree = np.count_nonzero(weights, axis=0)
    coefficients = np.eye(len(index)) - 0.85 * weights / weighted_degree
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))
    expected = [
        (p, int(degree[n]), int(weighted_degree[n]), float(scores[n]))
        for p, n in index.items()
    ]
    assert_same_rows(affinity.product_rank(looks_df), expected, tolerance=0.001)


def test_large_look_avoids_pair_explosion(spark):
    large_look = [f"P{number:05}" for number in range(30_000)]
    looks_df = make_saved_looks(spark, [large_look, large_look, ["P00001", "P00002"]])
    assert collect_tuples(affinity.product_pairs(looks_df)) == [
        ("P00001", "P00002", 3, 3, 3, 1.0, 1.0)
    ]
    assert collect_tuples(affinity.frequent_sku_sets(looks_df)) == [
        ("P00001^P00002", 2, 3, 1.0)
    ]
    assert collect_tuples(
        affinity.product_groups(looks_df).drop("product").distinct()
    ) == [("P00000", 30_000)]
    ranks_df = (
        affinity.product_rank(looks_df)
        .groupBy("partners")
        .agg(count("*"), F.sum("score"))
    )
    assert_same_rows(ranks_df, [(29_999, 30_000, 1.0)])


def test_wide_look_optimization_preserves_neighbour_counts(looks):
    looks_df, product_lists = looks
    expected = Counter(product for pair in shared(product_lists) for product in pair)
    assert_same_rows(
        count_distinct_neighbours(members(looks_df), wide=2), expected.items()
    )


@pytest.mark.parametrize("min_looks", [1, 2, 3])
def test_wide_look_optimization_preserves_cooccurrence_counts(looks, min_looks):
    looks_df, product_lists = looks
    pairs_df = count_cooccurrences(
        looks_df, count_looks_per_product(looks_df), min_looks
    )
    expected = [
        (*pair, pair_count)
        for pair, pair_count in shared(product_lists).items()
        if pair_count >= min_looks
    ]
    assert_same_rows(
        pairs_df.select("a.product", "b.product", "looks_both").toDF(*"abn"), expected
    )


def test_full_catalogue_look_avoids_pair_explosion(spark):
    """No two products share the same set of looks, so merging can't reduce the 800M pairs."""
    catalogue = [f"P{number:05}" for number in range(40_000)]
    adjacent_pairs = list(zip(catalogue, catalogue[1:]))
    looks_df = make_saved_looks(spark, [catalogue, catalogue, *adjacent_pairs])
    pairs_df = affinity.product_pairs(looks_df)
    expected = [(*pair, 3) for pair in adjacent_pairs]
    assert_same_rows(pairs_df.select("product_a", "product_b", "looks_both"), expected)
    ranks_df = (
        affinity.product_rank(looks_df)
        .groupBy("partners")
        .agg(count("*"), F.sum("score"))
    )
    assert_same_rows(ranks_df, [(39_999, 40_000, 1.0)])
    assert (
        product_embeddings(looks_df, steps=2).where("embedding[0] != 0").count()
        == 40_000
    )


def test_frequent_itemsets_are_capped_at_four_products(spark):
    look = [f"P{number:02}" for number in range(30)]
    size_counts_df = (
        affinity.frequent_sku_sets(make_saved_looks(spark, [look] * 3))
        .groupBy("set_size")
        .count()
    )
    assert_same_rows(size_counts_df, [(2, 435), (3, 4_060), (4, 27_405)])


@pytest.mark.parametrize("tile_size", [1, 4, 100])
def test_tiled_self_join_emits_each_pair_exactly_once(spark, tile_size):
    rows = [(size, item, size + 3) for size in (1, 2, 25) for item in range(size)]
    df = spark.createDataFrame(rows, "team long, item long, at_most long")
    expected = [
        (size, a, b) for size in (2, 25) for a, b in combinations(range(size), 2)
    ]
    assert_same_rows(
        self_join_within_groups(df, ["team"], "item", "at_most", tile_size), expected
    )


def test_connected_components_of_shuffled_chains(spark, capsys):
    chains = np.random.default_rng(1).permutation(600).reshape(3, 200).tolist()
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(
        [*edges, edges[0], (7, 7), (999, 999)], "a long, b long"
    )
    components = defaultdict(set)
    roots_df = connected_components(edges_df)
    for node, root in collect_tuples(roots_df):
        components[root] |= {node, root}
    assert components == {min(chain): set(chain) for chain in chains}

    # A size estimate that compounds across iterations stalls the query planner on longer chains.
    roots_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)
