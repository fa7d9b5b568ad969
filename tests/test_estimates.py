"""Test that approximate results match exact results within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from daybook.operators.similarity import generate_candidate_pairs, find_similar_sets
from daybook.reports.estimates import products, users
from daybook.statements import load_statement
from tests.rows import (
    KEY,
    ALLOWLIST,
    day,
    make_event,
    frame,
    query_duckdb,
    collect_tuples,
)

ACTIVE_EVENTS_SQL = (
    f"(FROM ({load_statement('timely_events')}) WHERE f_device_id IS NOT NULL)"
)
PRODUCT_USES_SQL = f"({load_statement('product_uses')})"
TRYOUTS_SQL = (
    f"(FROM {PRODUCT_USES_SQL} WHERE e_key = 'tryout' AND f_device_id IS NOT NULL)"
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, exports):
    return exports[request.param].folder


def rows_to_dict(rows):
    """Map each row's leading columns to its last column, asserting that keys are unique."""
    rows = collect_tuples(rows)
    values_by_key = {row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def generate_events(spark, count, **columns):
    """Generate ``count`` copies of an event, overriding ``columns`` with expressions of ``id``."""
    events_df = frame(spark, [make_event()]).withColumn(
        "id", explode(sequence(lit(1), lit(count)))
    )
    return events_df.repartition(8).withColumns(columns).drop("id")


def test_active_users(spark, folder):
    exact_sql = f"""
        SELECT date_trunc(unit, date)::DATE, duration, country, count(DISTINCT f_device_id)
        FROM (
            SELECT *, unnest(['day', 'week', 'month']) AS unit,
                unnest(['daily', 'weekly', 'monthly']) AS duration
            FROM {ACTIVE_EVENTS_SQL}
        )
        GROUP BY ALL
    """
    expected = rows_to_dict(query_duckdb(folder, exact_sql))
    estimated = rows_to_dict(users.run_approx_active_users(spark, folder))
    assert estimated.keys() == expected.keys()
    assert all(
        abs(estimated[key] - n) <= max(2, 0.05 * n) for key, n in expected.items()
    )


def test_sketch_size_is_bounded_and_ingest_overwrites_partition(spark, tmp_path):
    store = users.open_sketch_store(spark, tmp_path)
    for count in (400_000, 200_000):
        events_df = generate_events(spark, count, f_device_id=col("id").cast("string"))
        users.ingest_sketches(events_df, {day(0)}, store)
    assert len(store.read().first().devices) < 17_000
    for row in users.approx_active_users(store.read()).collect():
        assert row.estimated_users == pytest.approx(200_000, rel=0.05)


def test_product_reach(spark, folder):
    exact_sql = f"""
        WITH tried AS {TRYOUTS_SQL}
        SELECT product, d.date, tryouts, count(DISTINCT f_device_id)
        FROM (SELECT product, date, count(*) AS tryouts FROM tried GROUP BY ALL) d
        JOIN tried t USING (product)
        WHERE d.date - t.date BETWEEN 0 AND 27
        GROUP BY ALL
    """
    expected = rows_to_dict(query_duckdb(folder, exact_sql))
    estimated = rows_to_dict(products.run_approx_product_reach(spark, folder))
    assert estimated.keys() == expected.keys()
    errors = [(abs(estimated[key] - n), n) for key, n in expected.items()]
    assert all(error <= max(3, 0.15 * n) for error, n in errors)
    assert sum(error <= max(2, 0.05 * n) for error, n in errors) >= 0.99 * len(errors)


def test_heavy_products(spark, folder):
    exact_sql = f"""
        SELECT e_key, product, count(*), (sum(count(*)) OVER (PARTITION BY e_key))::BIGINT
        FROM {PRODUCT_USES_SQL} WHERE e_key IN ('tryout', 'capture', 'save') GROUP BY e_key, product
    """
    estimated = rows_to_dict(products.run_approx_heavy_products(spark, folder))
    for stage, product, usage_count, total in collect_tuples(
        query_duckdb(folder, exact_sql)
    ):
        if (stage, product) in estimated:
            assert usage_count >= total / 400
            assert abs(estimated.pop((stage, product)) - usage_count) <= math.ceil(
                total / 1000
            )
        else:
            assert usage_count < total / 200
    assert not estimated


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product = (
        when(row_id % 200 == 0, "heavy彩")
        .when(row_id % 401 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    events_df = generate_events(
        spark, 600_000, e_segment_map=create_map(lit(KEY), product)
    )
    estimated = rows_to_dict(products.approx_heavy_products(events_df, ALLOWLIST))
    assert estimated == {("tryout", "HEAVY彩"): pytest.approx(3_000, abs=600)}


def test_usage_quantiles(spark, folder):
    exact_sql = f"""
        SELECT week, os, list(tryouts)
        FROM (
            SELECT date_trunc('week', date)::DATE AS week, os, f_device_id,
                count(*) FILTER (e_key = 'tryout') AS tryouts
            FROM {ACTIVE_EVENTS_SQL} GROUP BY ALL
        )
        GROUP BY ALL
    """
    groups = rows_to_dict(query_duckdb(folder, exact_sql))
    result_df = users.run_approx_usage_quantiles(spark, folder)
    for week, os_name, device_count, *estimates in collect_tuples(result_df):
        tryout_counts = groups.pop((week, os_name))
        assert device_count == len(tryout_counts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in tryout_counts
            assert (
                sum(count < estimate for count in tryout_counts)
                <= (quantile + 0.005) * device_count
            )
            assert (
                sum(count <= estimate for count in tryout_counts)
                >= (quantile - 0.005) * device_count
            )
    assert not groups


def test_similar_products(spark, folder):
    exact_sql = f"""
        WITH audiences AS (
            SELECT *, count(*) OVER (PARTITION BY product) AS size
            FROM (SELECT DISTINCT product, f_device_id FROM {TRYOUTS_SQL}) QUALIFY size >= 5
        )
        SELECT a.product, b.product, count(*) / (a.size + b.size - count(*)) AS similarity
        FROM audiences a JOIN audiences b ON a.f_device_id = b.f_device_id AND a.product < b.product
        GROUP BY a.product, b.product, a.size, b.size HAVING similarity >= 0.4
    """
    expected = rows_to_dict(query_duckdb(folder, exact_sql))
    estimated = rows_to_dict(products.run_approx_similar_products(spark, folder))
    assert estimated.keys() <= expected.keys()
    assert all(
        abs(similarity - expected[pair]) <= 0.1
        for pair, similarity in estimated.items()
    )
    similar_pairs = {pair for pair, similarity in expected.items() if similarity >= 0.5}
    assert similar_pairs and len(similar_pairs & estimated.keys()) >= 0.95 * len(
        similar_pairs
    )


def test_finds_similar_sets_when_sketches_are_in_estimation_mode(spark):
    ranges = [("a", 0, 29_999), ("b", 10_000, 39_999), ("c", 25_000, 54_999)]
    sets_df = spark.createDataFrame(ranges, "name string, first long, last long")
    elements_df = sets_df.select(
        "name", explode(sequence("first", "last")).alias("element")
    )
    estimated = rows_to_dict(
        find_similar_sets(elements_df, "name", "element", min_size=5, floor=0.45)
    )
    assert estimated == {("a", "b"): pytest.approx(0.5, abs=0.04)}


@pytest.mark.parametrize("everywhere", [2, 3])
def test_elements_shared_by_all_sets_generate_no_candidate_pairs(spark, everywhere):
    """Of 4,000 five-element sets, only the first two overlap beyond the elements shared by all."""
    set_id = floor(col("id") / 5)
    position = col("id") % 5
    element = when(position < everywhere, -position).otherwise(
        5 * greatest(set_id, lit(1)) + position
    )
    elements_df = (
        spark.range(20_000)
        .select(set_id, lit(5), element)
        .toDF("set", "size", "element")
    )
    assert collect_tuples(generate_candidate_pairs(elements_df, sought=0.5)) == [(0, 1)]
