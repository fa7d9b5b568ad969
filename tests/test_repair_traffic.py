"""Test which data is shuffled when repairing stale days."""

from pyspark.sql.functions import spark_partition_id

from daybook.operators.funnel import count_feature_usage, funnel_counts
from daybook.operators.reconciliation import reconcile_feature_store
from daybook.plans.upkeep import run_stale_day_repair
from daybook.schemas import FEATURE_STORE
from tests.rows import (
    KEY,
    ALLOWLIST,
    assert_same_rows,
    day,
    make_event,
    frame,
    make_funnel_events,
)
from tests.test_execution import get_query_plan
from tests.writes import (
    assert_raw_events_not_shuffled,
    write_single_funnel_export,
    shuffled_columns,
    written_plans,
)


def test_stale_day_repair_does_not_shuffle_raw_events(spark, tmp_path):
    with written_plans() as plans:
        published = run_stale_day_repair(spark, write_single_funnel_export(tmp_path))
    assert_raw_events_not_shuffled(plans)
    assert_same_rows(published.select("tryout_count", "save_count"), [(1, 1)] * 16)


def test_reconciliation_distinguishes_cells_without_shuffling_label_columns(spark):
    events = [
        make_event(on=0),
        make_event(on=1, country=None),
        make_event(on=2, country="USi", f_os="os"),
    ]
    markets = [("US", "ios"), ("ios", None), ("US", "ios")]
    store_rows = [
        (day(n), day(n), "tryout", *market, KEY, "a", 1)
        for n, market in enumerate(markets)
    ]
    result = reconcile_feature_store(
        frame(spark, events), ALLOWLIST, frame(spark, store_rows, FEATURE_STORE)
    )
    shuffles = shuffled_columns([get_query_plan(result)])
    assert shuffles and not set.union(*shuffles) & {
        "e_key",
        "country",
        "os",
        "feature",
        "value",
    }
    assert_same_rows(
        result,
        [
            (day(0), 0, 0, 0, 1, False),
            (day(1), 1, 1, 0, 0, True),
            (day(2), 1, 1, 0, 0, True),
        ],
    )


def test_rollups_for_same_product_and_date_share_a_partition(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = [row for n in range(5) for row in make_funnel_events(country=f"C{n}")]
    published = funnel_counts(count_feature_usage(frame(spark, events), ALLOWLIST))
    rows_with_partition_id = published.select("value", spark_partition_id()).collect()
    assert_same_rows(
        [row[:1] for row in rows_with_partition_id], [("A",), ("All",)] * 24
    )
    assert len(set(rows_with_partition_id)) == 2
