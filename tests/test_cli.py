import json
from dataclasses import asdict

import pytest

from daybook import schemas
from daybook.cli import main
from daybook.days import DayRange
from daybook.jobs.archive import archive_table
from daybook.jobs.changes import changes_table
from daybook.jobs.facts import facts_table
from daybook.jobs.quarantine import quarantine_tables
from daybook.jobs.registry import registry_table
from daybook.reports.estimates.users import open_sketch_store
from daybook.reports.quality.deliveries import run_delivery_calendar
from daybook.sources.database import Database
from daybook.sources.warehouse import Warehouse
from tests.rows import (
    KEY,
    assert_same_rows,
    day,
    write_delivery,
    make_event,
    frame,
    collect_tuples,
    make_funnel_events,
)


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def keys(tmp_path):
    (tmp_path / "listed.txt").write_text(KEY)
    return "--feature-keys", tmp_path / "listed.txt"


@pytest.fixture
def job(spark, tmp_path):
    """Return a CLI runner for a warehouse with a funnel, an invalid event and a day 31 event."""
    write_delivery(
        tmp_path / "raw",
        [*make_funnel_events(), make_event(f_timestamp_day=None), make_event(on=31)],
    )
    return lambda *args: run(*args, "--warehouse", tmp_path)


def test_feature_update_with_custom_stages_and_text_allowlist(warehouse, tmp_path):
    write_delivery(
        tmp_path / "landing",
        [make_event(name=name) for name in ("Try", "Snap", "Keep")],
    )
    (tmp_path / "keys.txt").write_text(f"{KEY}\nwig_sku_guid\n")
    input_args = [
        "--raw",
        tmp_path / "landing",
        "--feature-keys",
        tmp_path / "keys.txt",
    ]
    stage_args = ["--stages", "Try", "Snap", "Keep"]
    run("feature", "update", day(0), "--warehouse", tmp_path, *input_args, *stage_args)
    assert warehouse.event_count.read().count() == 16


def test_user_init_publishes_to_database(spark, tmp_path):
    write_delivery(tmp_path / "raw", [make_event(), make_event(received=1)])
    database = Database.embedded(spark)
    (tmp_path / "db.json").write_text(json.dumps(asdict(database)))
    run(
        "user",
        "init",
        "--corrected",
        "--warehouse",
        tmp_path,
        "--database",
        tmp_path / "db.json",
    )
    published_df = Warehouse.at(spark, tmp_path, database=database).active_users.read()
    assert_same_rows(
        published_df, [(day(0), "daily", 1, 1, 1), (day(0), "weekly", 1, 1, 1)]
    )


def test_import_accepts_extra_partition_columns(warehouse, exports, tmp_path):
    store_df = exports["sf0.001"].feature_store().where("received_date < '2024-01-04'")
    store_df.write.partitionBy("received_date", "date", "e_key").parquet(
        str(tmp_path / "old")
    )
    run("import", "feature_store", tmp_path / "old", "--warehouse", tmp_path)
    assert collect_tuples(store_df)
    assert_same_rows(warehouse.feature_store.read(), store_df)


@pytest.mark.parametrize("action", ["resume", "rollback"])
@pytest.mark.parametrize(
    ("family", "name"), [("feature", "event_count"), ("user", "active_users")]
)
def test_resume_and_rollback_leave_only_latest_rows(
    warehouse, exports, tmp_path, family, name, action
):
    run(
        "import",
        name,
        f"{exports['sf0.001'].folder}/{name}.parquet",
        "--warehouse",
        tmp_path,
    )
    run(family, action, "--warehouse", tmp_path)
    assert collect_tuples(
        getattr(warehouse, name).read().select("latest").distinct()
    ) == [(1,)]


def test_runs_report_by_name(spark, exports, tmp_path, capsys):
    run("list")
    assert "delivery_calendar" in capsys.readouterr().out
    output = str(tmp_path / "calendar")
    run(
        "run",
        "delivery_calendar",
        "--tables",
        exports["sf0.001"].folder,
        "--output",
        output,
    )
    assert spark.read.parquet(output).count() == 92


@pytest.mark.parametrize("days", [["2024-02-30"], ["2024-03-05", "2024-03-04"], []])
def test_invalid_date_range_exits_with_usage_error(tmp_path, days):
    with pytest.raises(SystemExit) as exc_info:
        run("user", "update", *days, "--warehouse", tmp_path)
    assert exc_info.value.code == 2
    assert list(tmp_path.iterdir()) == []


def test_update_steps_can_run_separately(job, keys, warehouse, capsys):
    for family, input_args in (("feature", keys), ("user", ())):
        job(family, "ingest", day(0), *input_args)
        job(family, "compact", day(0))
        job(family, "publish", day(0))
    assert (
        warehouse.event_count.read().count(),
        warehouse.active_users.read().count(),
    ) == (16, 2)
    for table in ("device_store", "event_count"):
        job("unused", table, "--keep-versions", 1)
    (unused_path,) = capsys.readouterr().out.split()
    assert unused_path.endswith(f"received_date={day(0)}")


def test_added_keys_are_backfilled_and_merged(spark, job, keys, tmp_path, capsys):
    job("feature", "init", *keys)
    write_delivery(
        tmp_path / "raw", make_funnel_events(e_segment_map={"nail_item": "n"})
    )
    job("feature", "add-keys", "nail_item")
    job("feature", "merge", day(0))
    changes_df = changes_table(spark, tmp_path / "funnel_changes").read()
    assert collect_tuples(changes_df.groupBy("change_type").count()) == [("insert", 16)]
    job("feature", "repair", *keys)
    assert capsys.readouterr().out == f"{day(0)}\n"


def test_backfill_and_upkeep_populate_auxiliary_tables(
    spark, job, keys, warehouse, tmp_path
):
    days = day(0).isoformat(), day(31).isoformat()
    requests = [
        (n, day(40), name, "update", *days)
        for n, name in enumerate(["feature", "user"])
    ]
    frame(spark, requests, schemas.RUN_REQUESTS).write.parquet(f"{tmp_path}/queue")
    job("upkeep", "backfill", tmp_path / "queue", "--name", "march", "--publish", *keys)
    assert warehouse.event_count.read().count() == 16

    for args in (["quarantine"], ["facts", *keys], ["sketches"], ["registry"]):
        job("upkeep", *args, *days)
    job("upkeep", "archive")
    tables = [
        *quarantine_tables(spark, tmp_path),
        facts_table(spark, tmp_path / "facts"),
        open_sketch_store(spark, tmp_path / "sketches"),
        registry_table(spark, tmp_path / "registry"),
        archive_table(spark, tmp_path / "archive"),
    ]
    assert [table.read().count() for table in tables] == [4, 1, 4, 2, 1, 3]


def test_streaming_and_batch_jobs_can_share_warehouse(
    spark, job, keys, warehouse, tmp_path
):
    def run_streams():
        job("stream", "feature-ingest", *keys, "--checkpoint", tmp_path / "ingest")
        job("stream", "feature-publish", "--checkpoint", tmp_path / "publish")

    job("feature", "init", *keys)
    run_streams()
    write_delivery(
        tmp_path / "raw", [make_event(), make_event(received=5), make_event(received=6)]
    )
    run_streams()
    write_delivery(tmp_path / "raw", [make_event(received=5), make_event(received=6)])
    job("feature", "ingest", day(5), *keys)
    run_streams()

    rebuilt = Warehouse.at(spark, tmp_path / "fresh")
    run(
        "feature",
        "init",
        *keys,
        "--warehouse",
        tmp_path / "fresh",
        "--raw",
        tmp_path / "raw",
    )
    assert collect_tuples(
        rebuilt.event_count.read().select("tryout_count").distinct()
    ) == [(6,)]
    assert_same_rows(warehouse.feature_store.read(), rebuilt.feature_store.read())
    assert_same_rows(warehouse.event_count.read(), rebuilt.event_count.read())


def test_views_created_on_empty_table_reflect_each_commit(
    spark, job, warehouse, tmp_path
):
    spark.sql(f"CREATE SCHEMA followed LOCATION '{tmp_path}/schema'")
    job("views", "followed")

    def get_received_dates():
        return collect_tuples(
            spark.sql("SELECT received_date FROM followed.device_store ORDER BY 1")
        )

    assert get_received_dates() == []
    for _ in range(2):
        job("user", "ingest", day(0), day(31))
    store = warehouse.device_store
    staged = store.stage_days({day(0), day(31)}, store.read({day(0)}))
    assert get_received_dates() == [(day(0),), (day(31),)]
    store.commit(staged)
    assert get_received_dates() == [(day(0),)]


def test_report_prunes_partitions_outside_date_range(spark, job, tmp_path):
    report_df = run_delivery_calendar(spark, str(tmp_path), DayRange(day(20), day(40)))
    assert [f"/{day(31)}/" in file for file in report_df.inputFiles()] == [True]
    output = str(tmp_path / "calendar")
    range_args = ("--received", day(20), day(40))
    run(
        "run",
        "delivery_calendar",
        "--tables",
        tmp_path,
        *range_args,
        "--output",
        output,
    )
    assert collect_tuples(spark.read.parquet(output).select("received_date")) == [
        (day(31),)
    ]


def test_queued_user_updates_run_once_and_repair_ingests_late_data(
    spark, job, warehouse, tmp_path, capsys
):
    requests = [
        (n, day(40), "user", "update", day(n).isoformat(), None) for n in (0, 31)
    ]
    frame(spark, requests, schemas.RUN_REQUESTS).write.parquet(f"{tmp_path}/queue")
    job("upkeep", "user-updates", tmp_path / "queue", "--name", "march")
    write_delivery(tmp_path / "raw", [make_event(device="late")])
    job("upkeep", "user-updates", tmp_path / "queue", "--name", "march")
    for _ in range(2):
        job("user", "repair")
    assert capsys.readouterr().out == f"{day(0)}\n"
    assert (day(0), "daily", 2, 2, 1) in collect_tuples(warehouse.active_users.read())


def test_reports_read_from_warehouse_or_export(spark, job, tmp_path):
    job("user", "update", day(0), day(31))
    job("export", "device_store", tmp_path / "copy" / "device_store.parquet")

    def run_report(name, tables_dir):
        run("run", name, "--tables", tables_dir, "--output", tables_dir / name)
        return collect_tuples(spark.read.parquet(str(tables_dir / name)))

    expected = [("d", day(0), day(31), 2, 2, 1, day(0), 30)]
    assert run_report("activity_streaks", tmp_path) == expected
    assert run_report("activity_streaks", tmp_path / "copy") == expected
    assert len(run_report("delivery_calendar", tmp_path)) == 32
    with pytest.raises(Exception, match="feature_store.parquet"):
        run_report("top_products", tmp_path)


def test_model_accepts_cutoff_from_command_line(spark, job, tmp_path):
    output = str(tmp_path / "churn")
    cutoff_args = "--set", "cutoff", day(3)
    run(
        "run",
        "churn_prediction",
        "--tables",
        tmp_path,
        *cutoff_args,
        "--output",
        output,
    )
    assert collect_tuples(
        spark.read.parquet(output).select("days_idle", "churned")
    ) == [(3, True)]
