"""Test product audience reports over multi-year histories and across time bucket boundaries."""

import random
import re
from datetime import date
from math import ceil

import pytest

from daybook import session
from daybook.catalog import catalog
from daybook.operators import skew
from daybook.operators.allowlist import Allowlist
from daybook.operators.funnel import Stages
from daybook.reports.products.audience import (
    device_funnel,
    product_new_users,
    product_reach_cube,
)
from daybook.statements import load_statement
from tests.rows import (
    KEY,
    ALLOWLIST,
    assert_same_rows,
    day,
    make_event,
    frame,
    query_duckdb,
    write_export,
)
from tests.test_execution import get_query_plan, steps
from tests.writes import shuffled_columns, written_plans


@pytest.mark.parametrize("days", [0, 7, 40, 62])
def test_funnel_enforces_conversion_window_for_any_start_day(spark, days):
    events = []
    for start in range(70):
        journeys = {
            "just in time": [("tryout", 0), ("capture", days), ("save", days)],
            "saved late": [("tryout", 0), ("capture", 0), ("save", days + 1)],
            "saved first": [("tryout", 0), ("save", days - 1), ("capture", days)],
            "second try": [("tryout", -63), ("tryout", 0), ("capture", 0), ("save", 0)],
        }
        events += [
            make_event(
                on=start + day_offset, name=name, value=product, device=str(start)
            )
            for product, funnel_steps in journeys.items()
            for name, day_offset in funnel_steps
        ]
    expected = [
        ("JUST IN TIME", 70, 70, 70, float(days)),
        ("SAVED LATE", 70, 70, 0, None),
        ("SAVED FIRST", 70, 70, 0, None),
        ("SECOND TRY", 70, 0, 0, None),
    ]
    assert_same_rows(
        device_funnel(frame(spark, events), ALLOWLIST, within_days=days), expected
    )


@pytest.mark.parametrize("days", [-1, 63])
def test_funnel_rejects_out_of_range_conversion_window(spark, days):
    with pytest.raises(ValueError, match="at most 63 days"):
        device_funnel(frame(spark, []), ALLOWLIST, within_days=days)


@pytest.mark.parametrize(
    "name", ["device_funnel", "product_new_users", "product_reach_cube"]
)
def test_multi_year_history_matches_reference_sql(spark, tmp_path, name):
    rng = random.Random(1)
    events = [
        make_event(
            on=rng.randrange(-1500, 0),
            name=rng.choice(["tryout", "capture", "save"]),
            value=rng.choice(["a", "b^All", "a^c"]),
            device=rng.choice(["hot", "hot", "", None, str(rng.randrange(300))]),
            country=rng.choice(["US", "US", "All", None]),
        )
        for _ in range(4000)
    ]
    write_export(tmp_path, app_events=events, feature_keys=[(KEY,)])
    assert_same_rows(
        catalog()[name](spark, str(tmp_path)),
        query_duckdb(tmp_path, load_statement(name)),
    )


def make_edge_case_events():
    """Build events covering null and empty values across all columns, each included twice."""
    rng = random.Random(2)
    events = [
        make_event(
            on=rng.randrange(40),
            received=rng.randrange(40),
            name=rng.choice(["tryout", "capture", "save", "Save", None]),
            value=rng.choice(["a", "A^a", "b^^All", "^", "", None]),
            device=rng.choice(
                ["", None, str(rng.randrange(40)), str(rng.randrange(400))]
            ),
            country=rng.choice(["US", "DE", "All", "", None]),
            f_os=rng.choice(["ios", "web", "All", None]),
        )
        for _ in range(3000)
    ]
    events += [make_event(e_segment_map=segment_map) for segment_map in (None, {})]
    events += [make_event(f_timestamp_day=None), make_event(received_date=None)]
    return events * 2


@pytest.mark.parametrize("name", ["product_new_users", "product_reach_cube"])
def test_null_empty_and_duplicate_rows_match_reference_sql(spark, tmp_path, name):
    write_export(tmp_path, app_events=make_edge_case_events(), feature_keys=[(KEY,)])
    assert_same_rows(
        catalog()[name](spark, str(tmp_path)),
        query_duckdb(tmp_path, load_statement(name)),
    )


@pytest.mark.parametrize("hot_keys", [0, 1, 1000])
def test_reach_cube_shuffles_by_device_once_and_counts_salted_devices_once(
    spark, tmp_path, monkeypatch, hot_keys
):
    monkeypatch.setattr(skew, "EVENTS_PER_TASK", 160)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", hot_keys)
    write_export(tmp_path, app_events=make_edge_case_events(), feature_keys=[(KEY,)])
    with written_plans() as plans:
        cube_df = catalog()["product_reach_cube"](spark, str(tmp_path))
    (plan,) = plans
    assert "product" not in shuffled_columns(plans)[0]
    assert ("_salt" in plan) == bool(hot_keys)
    assert steps(plan)[: steps(plan).index("Window")].count("Exchange") == 1
    assert_same_rows(
        cube_df, query_duckdb(tmp_path, load_statement("product_reach_cube"))
    )


def test_reach_cube_rolls_up_products_in_a_single_scan(exports):
    operators = steps(
        get_query_plan(product_reach_cube(exports["awkward"].events(), ALLOWLIST))
    )
    assert operators.count("Scan") == 1
    assert "Union" not in operators


def test_reach_cube_sorts_once_with_product_as_leading_key(exports):
    plan = get_query_plan(product_reach_cube(exports["awkward"].events(), ALLOWLIST))
    (sort_order,) = re.findall(
        r"^\(\d+\) Sort\s+Input.*\s+Arguments: (.*)", plan, re.MULTILINE
    )
    assert re.findall(r"(\w+)#", sort_order) == [
        "product",
        "month_start",
        "f_device_id",
    ]


def test_reach_cube_expands_only_recurring_devices_then_shuffles_twice(exports):
    operators = steps(
        get_query_plan(product_reach_cube(exports["awkward"].events(), ALLOWLIST))
    )
    assert operators[operators.index("Expand") + 1] == "Filter"
    assert operators[operators.index("Window") :].count("Exchange") == 2


@pytest.mark.parametrize(("keys", "products"), [("xyz", "ABC"), ("y", ""), ("", "")])
def test_reach_cube_extracts_products_from_allowlisted_keys_only(spark, keys, products):
    events_df = frame(
        spark, [make_event(e_segment_map={"w": "d", "x": "a^^b", "y": None, "z": "c^"})]
    )
    cube_df = product_reach_cube(events_df, Allowlist.of(keys)).where(
        "rollup_level = 0"
    )
    assert_same_rows(
        cube_df.select("product", "tryout_devices"), [(name, 1) for name in products]
    )


def test_reach_cube_allows_same_event_name_for_two_stages(spark):
    events = [
        make_event(name="look"),
        make_event(name="look", device="e"),
        make_event(name="keep"),
    ]
    cube_df = product_reach_cube(
        frame(spark, events), ALLOWLIST, Stages("look", "keep", "keep")
    )
    counts_df = cube_df.select("tryout_devices", "capture_devices", "save_devices")
    assert_same_rows(counts_df, [(2, 1, 1)] * 8)


def test_new_users_shuffles_device_rows_once_without_sorting_them(spark):
    events_df = frame(
        spark, [make_event(on=day_offset) for day_offset in (0, 500, 1000)]
    )
    plan = get_query_plan(product_new_users(events_df, ALLOWLIST))
    assert not {"ObjectHashAggregate", "SortAggregate"} & set(steps(plan))
    assert not re.search(r"^\(\d+\) Sort\s+Input.*f_device_id", plan, re.MULTILINE)
    assert sum("f_device_id" in columns for columns in shuffled_columns([plan])) == 1


@pytest.mark.parametrize(("usual", "small"), [("128m", 1024), ("1k", 16 << 20)])
def test_new_users_uses_one_partition_per_small_split_and_restores_session_config(
    spark, tmp_path, monkeypatch, settings, usual, small
):
    monkeypatch.setattr(session, "SMALL_SPLIT_BYTES", small)
    original_conf = {
        session.MAX_PARTITION_BYTES_KEY: usual,
        session.SHUFFLE_PARTITIONS_KEY: "2",
    }
    settings(original_conf)
    write_export(tmp_path, app_events=make_edge_case_events(), feature_keys=[(KEY,)])
    with written_plans() as plans:
        report_df = catalog()["product_new_users"](spark, str(tmp_path))
    n_splits = ceil((tmp_path / "app_events.parquet").stat().st_size / 1024)
    assert n_splits > 2
    assert re.findall(r"hashpartitioning\(.*f_device_id#\d+, (\d+)\)", plans[0]) == [
        str(n_splits)
    ]
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf
    assert_same_rows(
        report_df, query_duckdb(tmp_path, load_statement("product_new_users"))
    )


@pytest.mark.parametrize("weeks", [62, 63, 64, 130])
def test_device_counts_as_new_once_across_week_bucket_boundaries(spark, weeks):
    events = [make_event(on=6, received=36, device=device) for device in ("loyal", "0")]
    for week in range(6, weeks):
        events += [
            make_event(on=7 * week, device=device) for device in ("loyal", str(week))
        ]
    expected = [("A", day(0), 2, 2, 2)]
    expected += [("A", day(7 * week), 2, 1, week - 3) for week in range(6, weeks)]
    assert_same_rows(product_new_users(frame(spark, events), ALLOWLIST), expected)
