"""Test batch job guarantees: idempotency, incremental runs and recovery from interruptions."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from daybook import schemas
from daybook.days import ALL_DAYS, DayRange
from daybook.jobs import (
    archive,
    backfill,
    changes,
    features,
    quarantine,
    registry,
)
from daybook.operators.events import filter_timely
from daybook.operators.funnel import funnel_counts
from daybook.plans.working_copy import END, START, create_working_copy
from daybook.reports.quality.audits import store_reconciliation
from daybook.sources.deliveries import DeliveryReader
from daybook.sources.tables import UnpartitionedTable
from daybook.statements import load_statement
from tests.rows import (
    ALLOWLIST,
    assert_same_rows,
    day,
    write_delivery,
    make_event,
    frame,
    query_duckdb,
    collect_tuples,
    make_funnel_events,
)


def stop(*_):
    raise InterruptedError


def snapshot_warehouse(warehouse):
    table_names = ["feature_store", "device_store", "event_count", "active_users"]
    return {
        name: sorted(collect_tuples(getattr(warehouse, name).read()))
        for name in table_names
    }


def test_save_arriving_thirty_days_late_completes_funnel(warehouse, tmp_path):
    write_delivery(
        tmp_path / "raw",
        [*make_funnel_events()[:2], make_event(name="save", received=30)],
    )
    features.update(warehouse, ALLOWLIST, day(0))
    assert warehouse.event_count.read().count() == 0
    features.update(warehouse, ALLOWLIST, day(30))
    assert warehouse.event_count.read().count() == 16


def test_publish_is_atomic_and_retry_does_not_double_count(
    warehouse, tmp_path, monkeypatch
):
    write_delivery(
        tmp_path / "raw", make_funnel_events() + make_funnel_events(received=1)
    )
    features.update(warehouse, ALLOWLIST, day(0))

    def get_save_counts():
        return {row.save_count for row in warehouse.event_count.read().collect()}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.event_count.table, "commit", stop)
        features.update(warehouse, ALLOWLIST, day(1))
    assert get_save_counts() == {1}
    features.update(warehouse, ALLOWLIST, day(1))
    assert get_save_counts() == {2}


def test_resumed_backfill_skips_completed_and_unrequested_days(
    spark, warehouse, tmp_path
):
    write_delivery(tmp_path / "raw", [make_event(on=offset) for offset in range(4)])
    requests = [
        (1, day(9), "user", "update", "0001-01-01", day(1).isoformat()),
        (2, day(9), "users", "update", day(1).isoformat(), day(2).isoformat()),
        (3, day(9), "user", "update", "soon", None),
    ]
    requests_df = frame(spark, requests, schemas.RUN_REQUESTS)
    job = backfill.RequestedBackfill(warehouse, ALLOWLIST, requests_df, "march")
    store = warehouse.device_store
    job.run(days_per_commit=1, max_commits=1)
    initial_files = store.read().inputFiles()
    assert store.days() == [day(0)]
    job.run()
    job.run()
    assert store.days() == [day(0), day(1), day(2)]
    assert store.read({day(0)}).inputFiles() == initial_files
    assert (store.version().number, warehouse.feature_store.version().number) == (2, 0)


def test_non_contiguous_days_republish_only_their_lookback_windows(warehouse, tmp_path):
    offsets = (0, 1, 31, 40, 100)
    write_delivery(
        tmp_path / "raw",
        [row for offset in offsets for row in make_funnel_events(on=offset)],
    )
    write_delivery(tmp_path / "raw", [make_event(on=31, received=61)])
    features.ingest(warehouse, ALLOWLIST, day(0), day(100))
    features.publish_days(warehouse, [day(100), day(31)])
    published_df = (
        warehouse.event_count.read().select("date", "tryout_count").distinct()
    )
    assert_same_rows(published_df, [(day(1), 1), (day(31), 2), (day(100), 1)])


def test_repair_preserves_expired_days_and_recovers_from_interrupted_publish(
    spark, warehouse, tmp_path, monkeypatch
):
    write_delivery(
        tmp_path / "raw",
        [row for offset in range(3) for row in make_funnel_events(on=offset)],
    )
    features.init(warehouse, ALLOWLIST)
    write_delivery(
        tmp_path / "again", make_funnel_events(on=1) + make_funnel_events(on=2) * 2
    )
    redelivered = replace(warehouse, raw=DeliveryReader(spark, tmp_path / "again"))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.event_count.table, "commit", stop)
        backfill.repair_stale_days(redelivered, ALLOWLIST)
    assert backfill.repair_stale_days(redelivered, ALLOWLIST) == [day(2)]
    assert backfill.repair_stale_days(redelivered, ALLOWLIST) == []
    published_df = warehouse.event_count.read().select("date", "save_count").distinct()
    assert_same_rows(published_df, [(day(0), 1), (day(1), 1), (day(2), 2)])


def test_repair_fills_gaps_only_within_ingested_range(warehouse, tmp_path):
    write_delivery(tmp_path / "raw", [make_event(on=offset) for offset in range(5)])
    for ingest_offset in (1, 3):
        features.ingest(warehouse, ALLOWLIST, day(ingest_offset))
    assert backfill.repair_stale_days(warehouse, ALLOWLIST) == [day(2)]
    assert warehouse.feature_store.days() == [day(1), day(2), day(3)]


def test_feature_and_user_repairs_leave_no_stale_days(exports):
    export = exports["sf0.01"]
    allowlist = exports["sf0.01"].allowlist()
    working_copy = create_working_copy(
        export, "app_events", "feature_store", "device_store"
    )
    undelivered_day = day(15)
    assert undelivered_day in backfill.repair_stale_days(working_copy, allowlist)
    assert undelivered_day in backfill.repair_stale_user_days(working_copy)
    store_dfs = working_copy.feature_store.read(), working_copy.device_store.read()
    reconciliation_df = store_reconciliation(export.events(), allowlist, *store_dfs)
    assert collect_tuples(reconciliation_df.select("stale").distinct()) == [(False,)]


def test_key_backfill_is_idempotent(warehouse, tmp_path):
    write_delivery(
        tmp_path / "raw",
        [make_event(), make_event(e_segment_map={"nail_sku": "n"}), make_event(on=1)],
    )
    features.ingest(warehouse, ALLOWLIST, day(0))
    for _ in range(2):
        backfill.backfill_keys(warehouse, ["nail_sku"])
        counts_df = warehouse.feature_store.read().select("value", "count")
        assert_same_rows(counts_df, [("a", 1), ("n", 1)])


def test_merge_updates_only_recomputed_window_and_is_idempotent(
    spark, exports, tmp_path
):
    export = exports["awkward"]
    window = DayRange.parse(START, END).event_dates()
    table = create_working_copy(export, "event_count").event_count.table
    change_log = UnpartitionedTable(spark, tmp_path, changes.CHANGES_SCHEMA)
    in_window = window.covers("date")
    recomputed_df = funnel_counts(export.feature_store().where(in_window))
    changes.merge(table, recomputed_df, window, change_log)
    assert_same_rows(
        table.read().where(in_window), recomputed_df.withColumn("latest", lit(1))
    )
    assert_same_rows(
        table.read().where(~in_window), export.event_count().where(~in_window)
    )
    changes.merge(table, recomputed_df, window, change_log)
    assert change_log.read().isEmpty()


def test_registry_handles_out_of_order_and_duplicate_deliveries(spark, tmp_path):
    table = UnpartitionedTable(spark, tmp_path, registry.REGISTRY_SCHEMA)
    for batch in (
        [make_event(on=5)],
        [make_event(on=1, received=9), make_event(device=None)],
        [make_event(on=5)],
    ):
        registry.merge_activity(table, filter_timely(frame(spark, batch)))
    assert collect_tuples(registry.changes_since(table, 1)) == [
        ("d", day(1), day(5), "updated")
    ]
    assert collect_tuples(registry.changes_since(table, 2)) == [
        ("d", day(1), day(5), "unchanged")
    ]


def test_archive_appends_only_newly_finalized_dates(spark, exports, tmp_path):
    export = exports["awkward"]
    table = archive.archive_table(spark, tmp_path)
    archive.archive_finalized_dates(
        export.feature_store().where(col("received_date") < day(0)), table
    )
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        archive.archive_finalized_dates(export.feature_store(), table)
    assert_same_rows(
        table.read(),
        query_duckdb(export.folder, load_statement("settled_counts_archive")),
    )
    assert initial_files and initial_files < set(table.read().inputFiles())
    assert {Path(file).parent.name[:5] for file in initial_files} == {"date="}


def test_union_of_accepted_and_quarantined_events_equals_input(
    spark, exports, tmp_path
):
    events_df = exports["awkward"].events()
    tables = quarantine.quarantine_tables(spark, tmp_path)
    quarantine.quarantine_invalid_events(events_df, ALL_DAYS, tables)
    union_df = tables.accepted.read().unionByName(
        tables.quarantine.read().select(events_df.columns)
    )
    assert sorted(map(repr, collect_tuples(union_df))) == sorted(
        map(repr, collect_tuples(events_df))
    )
    assert tables.accepted.read().count() == filter_timely(events_df).count()
