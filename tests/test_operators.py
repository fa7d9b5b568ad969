"""Test the counting rules on datasets small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, desc, lit, pmod, when

from daybook import schemas
from daybook.operators.activity import device_days, distinct_user_counts, user_counts
from daybook.operators.allowlist import MAX_KEYS, Allowlist
from daybook.operators.events import product_mentions, product_uses, filter_timely
from daybook.operators.funnel import (
    COUNT_COLUMNS,
    LABEL_COLUMNS,
    Stages,
    count_feature_usage,
    funnel_counts,
)
from daybook.operators.rollups import count_distinct_cube, cube_with_rollup_level
from daybook.operators.skew import skew_safe_join, with_distributed_row_number
from daybook.reports.products.usage import feature_cube_all_cells
from tests.rows import (
    KEY,
    ALLOWLIST,
    assert_same_rows,
    day,
    make_event,
    frame,
    collect_tuples,
    make_funnel_events,
)


def published(spark, events, **options):
    counts = funnel_counts(
        count_feature_usage(frame(spark, events), ALLOWLIST), **options
    )
    return {
        row[:4]: row[4:]
        for row in collect_tuples(counts.select(*LABEL_COLUMNS, *COUNT_COLUMNS))
    }


def test_filter_timely_keeps_events_zero_to_thirty_days_late(spark):
    events = [make_event(received=days_late) for days_late in (-1, 0, 30, 31)]
    events += [
        make_event(f_timestamp_day=invalid_date) for invalid_date in (None, "soon")
    ]
    assert collect_tuples(
        filter_timely(frame(spark, events)).select("received_date")
    ) == [(day(0),), (day(30),)]


def test_counts_each_value_once_per_event_for_allowlisted_keys_only(spark):
    ignored_maps = [None, {}, {KEY: None}, {"mode": "a"}, {KEY.upper(): "a"}]
    events = [
        make_event(value="a"),
        make_event(value="a^a"),
        *[make_event(e_segment_map=m) for m in ignored_maps],
    ]
    counts = count_feature_usage(frame(spark, events), ALLOWLIST)
    assert collect_tuples(counts) == [
        (day(0), day(0), "tryout", "US", "ios", KEY, "a", 2)
    ]


def test_product_mentions_keeps_duplicates_and_product_uses_deduplicates(spark):
    entries = {KEY: "^a^A^b^", "blush_item_guid": "a", "mode": "c"}
    events = frame(
        spark,
        [
            make_event(e_segment_map=entries),
            make_event(value=""),
            make_event(value=None),
        ],
    )
    assert_same_rows(product_mentions(events, ALLOWLIST).select("product"), zip("AAAB"))
    assert_same_rows(product_uses(events, ALLOWLIST).select("product"), zip("AB"))


def test_complete_cell_is_published_under_all_sixteen_rollups(spark):
    rows = published(spark, [make_event(received=3), *make_funnel_events()])
    assert len(rows) == 16
    assert set(rows.values()) == {(2, 1, 1)}
    assert {("US", "ios", "lipstick", "A"), ("All", "All", "All", "All")} <= set(rows)


def test_cells_missing_a_stage_or_label_are_not_published(spark):
    assert (
        published(spark, make_funnel_events()[:2] + make_funnel_events(country=None))
        == {}
    )


def test_case_variants_are_summed_only_if_each_completes_the_funnel(spark):
    events = (
        make_funnel_events(value="ab")
        + make_funnel_events(value="AB")
        + make_funnel_events(value="Ab")[:2]
    )
    assert published(spark, events)["US", "ios", "lipstick", "AB"] == (2, 2, 2)


def test_country_named_all_merges_with_rollup_unless_levels_are_kept(spark):
    events = make_funnel_events(country="All") + make_funnel_events() * 2
    assert published(spark, events)["All", "ios", "lipstick", "A"] == (4, 4, 4)
    cube = feature_cube_all_cells(count_feature_usage(frame(spark, events), ALLOWLIST))
    colliding_cells = cube.where("country = 'All' AND rollup_level IN (0, 8)")
    assert_same_rows(
        colliding_cells.select("rollup_level", "save_count"), [(0, 1), (8, 3)]
    )


def test_funnel_supports_custom_stage_names(spark):
    events = [make_event(name=name) for name in ("Try", "Try", "Snap", "Keep", "save")]
    rows = published(spark, events, stages=Stages("Try", "Snap", "Keep"))
    assert set(rows.values()) == {(2, 1, 1)}


def test_user_counts_and_distinct_user_counts_differ_as_documented(spark):
    events = [
        make_event(),
        make_event(),
        make_event(received=2),
        make_event(on=1),
        make_event(device=None),
        make_event(on=7),
    ]
    store = device_days(frame(spark, events))
    assert collect_tuples(user_counts(store)) == [
        (day(0), "daily", 3, 2),
        (day(0), "weekly", 2, 2),
    ]
    daily = [(day(0), "daily", 1, 1), (day(1), "daily", 1, 0), (day(7), "daily", 1, 0)]
    weekly = [(day(0), "weekly", 1, 1), (day(7), "weekly", 1, 0)]
    assert_same_rows(distinct_user_counts(store), daily + weekly)


def test_user_counts_are_sorted_by_date_and_duration(exports):
    rows = collect_tuples(user_counts(exports["sf0.01"].device_store()))
    assert rows == sorted(rows)


def test_allowlist_rejects_table_exceeding_max_keys(spark):
    keys = spark.range(MAX_KEYS + 1).select(
        col("id").cast("string").alias("feature_key")
    )
    with pytest.raises(ValueError, match="list of feature keys"):
        Allowlist.from_table(keys)


def test_empty_allowlist_produces_no_counts(spark):
    empty_allowlist = Allowlist.from_table(frame(spark, [], schemas.FEATURE_KEYS))
    assert count_feature_usage(frame(spark, [make_event()]), empty_allowlist).isEmpty()


def test_skew_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 4)], "key string, n long")
    totals = df.groupBy("key").agg(F.sum("n").alias("total"))
    assert_same_rows(
        skew_safe_join(df, totals, ["key"]), [(None, 1, 3), (None, 2, 3), ("a", 4, 4)]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn("hot", col("id") >= 10)
    expected = [(n, n >= 10, 1000 - n if n >= 10 else 10 - n) for n in range(1000)]
    assert_same_rows(
        with_distributed_row_number(df, ["hot"], [desc("id")], "place"), expected
    )


@pytest.mark.parametrize("labels", [[], ["x"], ["x", "y", "z"]])
def test_count_distinct_cube_counts_duplicate_members_once_per_rollup(spark, labels):
    def pick_by_hash(name, *values):
        return array(*map(lit, values))[pmod(F.hash("id", lit(name)), len(values))]

    columns = {name: pick_by_hash(name, "a", "All", None) for name in ("key", *labels)}
    columns |= {
        "member": pick_by_hash("member", *range(60)),
        "flag": pick_by_hash("flag", True, False, None),
    }
    df = spark.range(300).withColumns(columns)
    distinct_count = count_distinct(when(col("flag"), col("member")))
    assert_same_rows(
        count_distinct_cube(df, ["key"], labels, "member", ["flag"]),
        cube_with_rollup_level(df, ["key"], labels, [distinct_count]),
    )
