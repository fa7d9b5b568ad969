"""Test reports against small inputs with hand-calculated expected results."""

from datetime import date

import pytest

from daybook.catalog import catalog
from tests.rows import (
    KEY,
    assert_same_rows,
    day,
    make_event,
    collect_tuples,
    write_export,
)

QUERIES = catalog()
SHADE_KEY = "lipstick_item_guid"
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables, with one feature key duplicated."""

    def run_query(query_name, app_events=(), **tables):
        keys = [(KEY,), (KEY,), (SHADE_KEY,)]
        export_dir = write_export(
            tmp_path, app_events=app_events, feature_keys=keys, **tables
        )
        return collect_tuples(QUERIES[query_name](spark, str(export_dir)))

    return run_query


def make_feature_store_row(
    count, event_name="tryout", value="a", on=0, received=None, country="US", os="ios"
):
    """Build a feature store row. The received date defaults to the event date."""
    return (
        day(on if received is None else received),
        day(on),
        event_name,
        country,
        os,
        KEY,
        value,
        count,
    )


def make_device_store_rows(device, *day_offsets):
    """Build one device store row per day offset, each received on its event date."""
    return [(day(offset), day(offset), device) for offset in day_offsets]


def test_device_clock_faults(report):
    events = [
        *[make_event(on=offset, received=0, device="ahead") for offset in (5, 9, 0)],
        *[
            make_event(f_timestamp_day=raw_date, device="undated")
            for raw_date in (None, "soon")
        ],
        *[make_event(received=delay, device="only half") for delay in (0, 31)],
        make_event(received=31, device=None),
    ]
    expected = [("ahead", 3, 1, 0, -9), ("undated", 2, 0, 2, None)]
    assert_same_rows(report("device_clock_faults", events), expected)


def test_sku_shades(report):
    valid_pairs = [
        ("s", "red"),
        ("S", "Red^red"),
        ("s", "pink"),
        ("t", "b"),
        ("t", "a"),
    ]
    invalid_pairs = [("s^t", "red"), ("s", "red^pink"), ("u", None), (None, "red")]
    saves = [
        make_event(name="save", e_segment_map={KEY: sku, SHADE_KEY: shade})
        for sku, shade in valid_pairs + invalid_pairs
    ]
    tryout = make_event(e_segment_map={KEY: "t", SHADE_KEY: "b"})
    expected = [("lipstick", "S", "RED", 3, 2 / 3), ("lipstick", "T", "A", 2, 0.5)]
    assert_same_rows(report("sku_shades", [*saves, tryout]), expected)


def test_product_concentration(report):
    """The top two counts (6 and 2 of 10) total exactly 80%; pairwise differences 4, 4 and 0 give a Gini of 8 / 30."""
    march_rows = [
        make_feature_store_row(4),
        make_feature_store_row(2, value="A"),
        make_feature_store_row(2, value="b"),
        make_feature_store_row(2, value="c"),
    ]
    other_rows = [
        make_feature_store_row(9, "save"),
        make_feature_store_row(9, value=""),
        make_feature_store_row(1, on=28, country=None),
    ]
    feature = "lipstick", "sku"
    expected = [(MARCH, *feature, 10, 3, 2, 8 / 30), (APRIL, *feature, 1, 1, 1, 0.0)]
    assert_same_rows(
        report("product_concentration", feature_store=march_rows + other_rows), expected
    )


def test_activity_frequency(report):
    store = (
        make_device_store_rows("a", 0, 0, 1, 28)
        + make_device_store_rows("b", 0)
        + make_device_store_rows("", 3)
        + make_device_store_rows("c", 4, 5)
        + make_device_store_rows(None, 0)
    )
    expected = [
        (MARCH, 1, 2, 0.5, 1.0),
        (MARCH, 2, 2, 0.5, 0.5),
        (APRIL, 1, 1, 1.0, 1.0),
    ]
    assert_same_rows(report("activity_frequency", device_store=store), expected)


def test_time_to_first_save(report):
    """One of four devices saves on day 0. By day 4 the newest is censored, and one of the two at risk saves."""
    saves = [(0, "at once"), (4, "later"), (5, "later"), (0, "known"), (0, None)]
    visits = [(0, "later"), (0, "never"), (8, "newest")]
    events = [
        make_event(offset, name="save", device=device) for offset, device in saves
    ]
    events += [make_event(offset, device=device) for offset, device in visits]
    rows = report(
        "time_to_first_save", events, device_store=make_device_store_rows("known", -1)
    )
    assert_same_rows(
        rows, [(MARCH, 0, 4, 1, 1 / 4), (MARCH, 4, 2, 1, 1 - 3 / 4 * 1 / 2)]
    )


def test_request_plan(report):
    request_args = [
        ("users", "update", "2024-03-04", ""),
        ("feature", "initial", "junk", None),
        (None, "Update", "junk", None),
        (None, "update", "2024-02-30", None),
        (None, "update", "2024-03-05", "2024-03-04"),
        ("User", "init", None, None),
    ]
    requests = [
        (request_id, day(2), *args) for request_id, args in enumerate(request_args)
    ]
    events = [
        make_event(),
        make_event(f_timestamp_day=None),
        make_event(on=2),
        make_event(on=3),
    ]
    error_statuses = enumerate(["bad_mode", "bad_date", "bad_range", "bad_family"], 2)
    expected = [
        (0, "ok", "user", day(0), day(0), day(-30), 2, 1),
        (1, "ok", "feature", date(1990, 1, 1), day(2), date(1989, 12, 2), 3, 2),
        *[(request_id, status, *[None] * 6) for request_id, status in error_statuses],
    ]
    assert_same_rows(report("request_plan", events, run_requests=requests), expected)


def test_delivery_calendar(report):
    events = [
        make_event(on=-30, received=0, a_complex_time="am"),
        make_event(on=-31, received=0, a_complex_time="pm", device="too late"),
        make_event(device=None),
        make_event(on=3, received=2),
    ]
    expected = [
        (day(0), 3, 2, 2, 1, day(-30), "ok"),
        (day(1), 0, 0, 0, 0, None, "missing"),
        (day(2), 1, 0, 0, 0, None, "unusable"),
    ]
    assert_same_rows(report("delivery_calendar", events), expected)


def test_lateness_profile(report):
    events = [
        make_event(received=delay) for delay in (0, 0, 0, 0, 0, 1, 1, 1, 30, 31, -1)
    ]
    rows = report("lateness_profile", [*events, make_event(received=2, country=None)])
    expected = [
        ("US", "ios", 10, 0, 30, 31, 0.5, 0.1),
        (None, "ios", 1, 2, 2, 2, 0.0, 0.0),
    ]
    assert_same_rows(rows, expected)


def test_late_data_restatement(report):
    arrivals = [(1, "a"), (2, "a"), (2, "b"), (3, None)]
    rows = report(
        "late_data_restatement",
        [make_event(received=delay, device=device) for delay, device in arrivals],
    )
    expected = [
        (day(0), delay, known_users, 2, known_users / 2)
        for delay, known_users in enumerate([0, 1, 2, 2])
    ]
    assert_same_rows(rows, expected)


def test_segment_key_census(report):
    segment_maps = [{KEY: "a^😀", "mode": None}, {KEY: "a^😀"}, {KEY: ""}, {}, None]
    events = [
        make_event(received=40 + i, e_segment_map=segment_map)
        for i, segment_map in enumerate(segment_maps)
    ]
    expected = [
        (KEY, True, 3, 0, 2, 2, 3, day(40), day(42)),
        ("mode", False, 1, 1, 0, 0, None, day(40), day(40)),
        (SHADE_KEY, True, 0, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(report("segment_key_census", events), expected)


def test_repeated_events(report):
    arrivals = [
        (0, {"a": "1", "b": None}),
        (0, {"b": None, "a": "1"}),
        (0, {}),
        (1, {}),
        (1, None),
    ]
    events = [
        make_event(received=delay, e_segment_map=segment_map, country=None)
        for delay, segment_map in arrivals
    ]
    rows = report("repeated_events", events)
    assert_same_rows(rows, [(day(0), 3, 2, 1, 0), (day(1), 2, 1, 0, 1)])


def test_store_reconciliation(report):
    events = [make_event(value="a^b^c", country=None), make_event(country=None)]
    feature_rows = [
        *[make_feature_store_row(1, country=None)] * 2,
        make_feature_store_row(2, value="b", country=None),
        make_feature_store_row(1, on=2),
    ]
    stores = {
        "feature_store": feature_rows,
        "device_store": make_device_store_rows("d", -1, 0),
    }
    rows = report("store_reconciliation", events, **stores)
    expected = [
        ("feature", day(0), 1, 0, 1, 1, True),
        ("feature", day(1), 0, 0, 0, 0, False),
        ("feature", day(2), 0, 1, 0, 0, True),
        ("user", day(0), 0, 0, 0, 1, False),
    ]
    assert_same_rows(rows, expected)


def test_published_rollup_audit(report):
    """One rollup is correct, one is duplicated and one is flagged as not latest; the other twelve are missing."""

    def make_row(country, os, value, latest=1):
        return day(0), country, os, "lipstick", value, "sku", 3, 2, 1, latest

    correct_row = make_row("All", "ios", "A")
    duplicate_row = make_row("US", "All", "A")
    published_rows = [
        make_row("US", "ios", "A"),
        correct_row,
        duplicate_row,
        duplicate_row,
        make_row("US", "ios", "All", latest=0),
    ]
    mismatches = {
        row[:6]: row[6:]
        for row in report("published_rollup_audit", event_count=published_rows)
    }
    assert mismatches.pop(duplicate_row[:6]) == (6, 4, 2, 3, 2, 1)
    assert (
        correct_row[:6] not in mismatches
        and list(mismatches.values()) == [(0, 0, 0, 3, 2, 1)] * 13
    )


def test_funnel_loss_audit(report):
    tryouts = [
        make_feature_store_row(1),
        make_feature_store_row(2, os=None),
        make_feature_store_row(4, value="A"),
        make_feature_store_row(8, value="b"),
    ]
    store = [
        *tryouts,
        make_feature_store_row(3, "capture"),
        make_feature_store_row(5, "save"),
    ]
    rows = report("funnel_loss_audit", feature_store=store)
    expected = [
        ("tryout", 15, 1, 2, 4, 8),
        ("capture", 3, 3, 0, 0, 0),
        ("save", 5, 5, 0, 0, 0),
    ]
    assert_same_rows(rows, [(day(0), *stage) for stage in expected])


def test_value_spelling_variants(report):
    variant_counts = [
        ("a", 1),
        ("a", 2),
        ("A", 3),
        (" a ", 1),
        ("\ta", 9),
        ("", 9),
        (" ", 9),
    ]
    store = [
        make_feature_store_row(count, value=value) for value, count in variant_counts
    ]
    assert report("value_spelling_variants", feature_store=store) == [
        (KEY, "A", 3, 7, "A", 4)
    ]


def test_feature_conversion_by_period(report):
    store = [
        make_feature_store_row(3),
        make_feature_store_row(1, value="A", on=6, os=None),
        make_feature_store_row(2, "capture"),
    ]
    store += [
        make_feature_store_row(1, "save"),
        make_feature_store_row(3, "save", value=""),
    ]
    products = [("A", 4, 2, 1, 0.5, 0.25, 0.25), ("", 0, 0, 3, None, None, None)]
    periods = [("weekly", day(0)), ("monthly", MARCH)]
    expected = [
        (*period, "lipstick", "sku", *row) for period in periods for row in products
    ]
    assert_same_rows(
        report("feature_conversion_by_period", feature_store=store), expected
    )


def test_top_products(report):
    store = [
        make_feature_store_row(1, "save", value, country=None)
        for value in [*"abcdefghijklL", ""]
    ]
    store += [make_feature_store_row(7, value=value, country=None) for value in "kz"]
    ranked = [("L", 2, 0), ("K", 1, 7), *[(value, 1, 0) for value in "ABCDEFGH"]]
    expected = [
        (MARCH, None, "lipstick", "sku", rank, *product, product[1] / 13)
        for rank, product in enumerate(ranked, 1)
    ]
    assert_same_rows(report("top_products", feature_store=store), expected)


def test_trending_products(report):
    tryouts = [
        (0, "b^a", "x"),
        (6, "A", "x"),
        (7, "a^b", "x"),
        (7, "a", "y"),
        (7, "b", None),
    ]
    events = [
        make_event(offset, value=value, device=device)
        for offset, value, device in tryouts
    ]
    expected = [
        (0, 1, "A", 1, 0),
        (0, 2, "B", 1, 0),
        (7, 1, "A", 2, 1),
        (21, 1, "A", 1, 0),
    ]
    rows = report("trending_products", [*events, make_event(on=21)])
    assert_same_rows(rows, [(day(offset), *rest, 1) for offset, *rest in expected])


def test_product_reach_cube(report):
    events = [
        make_event(value="a^b", country=None),
        make_event(country="All"),
        make_event(device=None),
    ]
    rows = report(
        "product_reach_cube",
        [*events, make_event(name="save", device="e", country="All")],
    )
    by_country = [(None, "A", 0, 0), (None, "B", 0, 0), (None, "All", 1, 0)]
    by_country += [("All", "A", 0, 1), ("All", "All", 1, 1)]
    by_country += [("All", "A", 4, 1), ("All", "B", 4, 0), ("All", "All", 5, 1)]
    expected = [
        (MARCH, country, os, product, grouping_id + os_bit, 1, 0, savers)
        for country, product, grouping_id, savers in by_country
        for os, os_bit in (("ios", 0), ("All", 2))
    ]
    assert_same_rows(rows, expected)


def test_product_new_users(report):
    tryouts = [(0, "x"), (6, "x"), (14, "x"), (14, "y"), (21, "y"), (21, None)]
    events = [make_event(offset, device=device) for offset, device in tryouts] + [
        make_event(7, name="share")
    ]
    expected = [
        ("A", day(0), 1, 1, 1),
        ("A", day(14), 2, 1, 2),
        ("A", day(21), 1, 0, 2),
    ]
    assert_same_rows(report("product_new_users", events), expected)


def test_volume_anomalies(report):
    """A baseline of two events every other day has a daily mean of 1 and a sample variance of 28 / 27."""
    events = [make_event(offset) for offset in [*range(0, 28, 2)] * 2 + [28] * 5] + [
        make_event(28, country=None)
    ]
    spike = ("US", "tryout", 5, 1.0, 4 / (28 / 27) ** 0.5, True)
    first_occurrence = (None, "tryout", 1, 0.0)
    expected = [(day(28), *spike), (day(28), *first_occurrence, None, False)]
    assert_same_rows(report("volume_anomalies", events), expected)


def test_active_users_cube(report):
    events = [
        make_event(country=None),
        make_event(country="All"),
        make_event(1, country=None),
        make_event(device=None),
    ]
    all_country_groups = [(None, 0), ("All", 0), ("All", 2)]
    null_country_groups = [(None, 0), ("All", 2)]
    periods = [
        (day(0), "daily", all_country_groups, 1),
        (day(1), "daily", null_country_groups, 0),
    ]
    periods += [
        (day(0), "weekly", all_country_groups, 1),
        (MARCH, "monthly", all_country_groups, 1),
    ]
    expected = [
        (start, duration, country, os, grouping_id + os_bit, 1, new_users)
        for start, duration, country_groups, new_users in periods
        for country, grouping_id in country_groups
        for os, os_bit in (("ios", 0), ("All", 1))
    ]
    assert_same_rows(report("active_users_cube", events), expected)


def test_rolling_active_users(report):
    store = (
        make_device_store_rows("a", 0, 0, 1)
        + make_device_store_rows("", 0, 32)
        + make_device_store_rows(None, 40)
    )
    metrics_by_date = {
        row[0]: row[1:] for row in report("rolling_active_users", device_store=store)
    }
    expected_early = [
        (2, 2, 2, 1.0),
        (1, 2, 2, 0.5),
        (0, 2, 2, 0.0),
        (0, 1, 2, 0.0),
        (0, 0, 2, 0.0),
    ]
    expected_late = [(0, 0, 2, 0.0), (0, 0, 1, 0.0), (0, 0, 0, None), (1, 1, 1, 1.0)]
    assert len(metrics_by_date) == 33
    assert [
        metrics_by_date[day(offset)] for offset in (0, 1, 6, 7, 8, 29, 30, 31, 32)
    ] == expected_early + expected_late


MULTI_WEEK_DEVICE_ROWS = (
    make_device_store_rows("a", 0, 6, 21)
    + make_device_store_rows("", 6, 7)
    + make_device_store_rows("c", 7)
    + make_device_store_rows(None, 28)
)


def test_cohort_retention(report):
    first_cohort = [
        (day(0), week, 2, retained, retained / 2)
        for week, retained in enumerate([2, 1, 0, 1])
    ]
    second_cohort = [
        (day(7), week, 1, retained, retained / 1)
        for week, retained in enumerate([1, 0, 0])
    ]
    assert_same_rows(
        report("cohort_retention", device_store=MULTI_WEEK_DEVICE_ROWS),
        first_cohort + second_cohort,
    )


def test_growth_accounting(report):
    weekly_counts = [(2, 2, 0, 0, 0), (2, 1, 1, 0, 1), (0, 0, 0, 0, 2), (1, 0, 0, 1, 0)]
    expected = [(day(7 * week), *counts) for week, counts in enumerate(weekly_counts)]
    assert_same_rows(
        report("growth_accounting", device_store=MULTI_WEEK_DEVICE_ROWS), expected
    )


def test_device_country_history(report):
    observations = [
        (0, "US"),
        (0, "US"),
        (0, "DE"),
        (3, "US"),
        (5, "US"),
        (5, ""),
        (6, None),
        (9, "US"),
    ]
    rows = report(
        "device_country_history",
        [make_event(offset, country=country) for offset, country in observations],
    )
    intervals = [
        (day(0), day(4), "US", 2),
        (day(5), day(8), "", 1),
        (day(9), None, "US", 1),
    ]
    assert_same_rows(rows, [("d", *interval) for interval in intervals])


def test_feature_penetration(report):
    events = [
        make_event(e_segment_map={KEY: "a", SHADE_KEY: "b"}),
        make_event(name="save"),
        make_event(device="e"),
        make_event(device="only separators", value="^"),
        make_event(device="only captures", name="capture"),
        make_event(device=None),
        make_event(1, e_segment_map=None),
    ]
    assert report("feature_penetration", events) == [
        (day(0), "lipstick", 2, 1, 4, 0.5, 0.25)
    ]


def test_first_feature_retention(report):
    return_days = {"a": 7, "b": 13, "too soon": 6, "too late": 14, "known": 7}
    events = [
        make_event(offset, device=device)
        for device, return_day in return_days.items()
        for offset in (0, return_day)
    ]
    events += [
        make_event(name="save", device="browser"),
        make_event(1, device="browser"),
        make_event(2),
    ]
    rows = report(
        "first_feature_retention",
        events,
        device_store=make_device_store_rows("known", -1)
        + make_device_store_rows("a", 0),
    )
    assert_same_rows(rows, [("lipstick", 4, 2, 0.5), (None, 1, 0, 0.0)])


def test_late_count_nowcast(report):
    """For the date with complete data, 25% of events arrived the same day and 50% within one day."""
    complete_rows = [
        make_feature_store_row(1),
        make_feature_store_row(1, received=1),
        make_feature_store_row(2, received=30),
    ]
    recent_rows = [
        make_feature_store_row(3, on=29, received=30),
        make_feature_store_row(5, on=30),
        make_feature_store_row(7, on=30, os=None),
    ]
    expected = [
        (29, "ios", 3, 0.5, 6.0),
        (30, "ios", 5, 0.25, 20.0),
        (30, None, 7, None, None),
    ]
    rows = report("late_count_nowcast", feature_store=complete_rows + recent_rows)
    assert_same_rows(
        rows, [(day(offset), "tryout", *rest) for offset, *rest in expected]
    )


def test_period_comparison(report):
    """The current period covers days 35 to 48, and the previous period covers days 21 to 34."""
    events = [
        make_event(35),
        make_event(48, received=78, device=None),
        make_event(48, name="save"),
        make_event(49),
    ]
    events += [
        make_event(20),
        make_event(21, name="capture"),
        make_event(34, name="launch", country=None),
    ]
    expected = [
        ("US", "ios", 1, 2, 0, 1, 0.5, 1, 0, 1, 0, None),
        (None, "ios", 0, 0, 0, 0, None, 1, 0, 0, 0, None),
    ]
    assert_same_rows(report("period_comparison", events), expected)
