"""Test that publishing behaves the same for Parquet and for a database (embedded Derby)."""

from contextlib import closing
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from daybook.days import DayRange
from daybook.jobs import features, repair
from daybook.plans.working_copy import END, START, create_working_copy
from daybook.schemas import ACTIVE_USERS, EVENT_COUNT
from daybook.sources.database import Database, DatabaseTable
from daybook.sources.published import PublishedFiles, PublishScope
from daybook.sources.tables import DayPartitionedTable
from daybook.sources.warehouse import Warehouse
from daybook.statements import load_statement
from tests.rows import (
    assert_same_rows,
    day,
    with_failing_column,
    frame,
    query_duckdb,
    collect_tuples,
)

OUT_OF_WINDOW_ROWS = [
    (day(0), "daily", 1, 1, 1),
    (day(0), "daily", 1, 1, 1),
    (day(0), "daily ", 1, 1, 1),
]
SOFT_DELETED_ROWS = [
    (day(1), "daily", 2, 2, 0),
    (day(1), "daily", 2, 2, 0),
    (day(8), "daily", 5, 5, 0),
]
IN_WINDOW_ROWS = [
    (day(7), "daily", 3, 3, 1),
    (day(7), "weekly", 4, 4, 1),
    (day(8), "daily", 6, 6, 1),
]
INITIAL_ROWS = OUT_OF_WINDOW_ROWS + SOFT_DELETED_ROWS + IN_WINDOW_ROWS
NEW_ROWS = [(day(9), "daily", 9, 9, 1)]
WINDOW = DayRange(day(7), day(9))


@pytest.fixture(params=["files", "database"])
def published(request, spark, tmp_path):
    database = Database.embedded(spark) if request.param == "database" else None
    table = Warehouse.at(spark, str(tmp_path), database=database).active_users
    table.overwrite(frame(spark, INITIAL_ROWS, ACTIVE_USERS))
    return table


@pytest.fixture
def new_rows(spark):
    return frame(spark, NEW_ROWS, ACTIVE_USERS).drop("latest")


def list_table_names(table):
    catalog_sql = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    return collect_tuples(
        table.spark.read.load(format="jdbc", url=table.database.url, query=catalog_sql)
    )


def test_publish_replaces_window_and_purges_soft_deleted_rows(published, new_rows):
    for _ in range(2):
        published.publish(new_rows, [PublishScope(WINDOW)])
        assert_same_rows(published.read(), OUT_OF_WINDOW_ROWS + NEW_ROWS)


def test_publish_scope_can_be_limited_to_one_duration(published, new_rows):
    published.publish(new_rows, [PublishScope(WINDOW, "daily")])
    assert_same_rows(
        published.read(), [*OUT_OF_WINDOW_ROWS, IN_WINDOW_ROWS[1], *NEW_ROWS]
    )


def test_spark_failure_preserves_existing_rows(published, new_rows):
    with pytest.raises(Exception, match="lost"):
        published.publish(
            with_failing_column(new_rows.repartition(2), "duration"),
            [PublishScope(WINDOW)],
        )
    assert_same_rows(published.read(), INITIAL_ROWS)


def test_rollback_restores_soft_deleted_dates_idempotently(published):
    restored = [(*row[:-1], 1) for row in SOFT_DELETED_ROWS]
    for _ in range(2):
        repair.roll_back(published)
        assert_same_rows(
            published.read(), OUT_OF_WINDOW_ROWS + restored + IN_WINDOW_ROWS[:2]
        )


def test_resume_recomputes_soft_deleted_date_range_once(published, new_rows):
    requested_windows = []

    def fake_report(window):
        requested_windows.append(window)
        return new_rows

    for _ in range(2):
        repair.resume(published, fake_report)
        assert_same_rows(published.read(), OUT_OF_WINDOW_ROWS + NEW_ROWS)
    assert requested_windows == [DayRange(day(1), day(8))]


@pytest.mark.parametrize("published", ["database"], indirect=True)
def test_failure_after_soft_delete_is_rolled_back(spark, published, new_rows):
    add_constraint_sql = 'ALTER TABLE active_users ADD CHECK ("new_users_count" < 9)'
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(published.database.url)
    ) as connection:
        connection.createStatement().execute(add_constraint_sql)
    with pytest.raises(Exception, match="check constraint"):
        published.publish(new_rows, [PublishScope(WINDOW)])
    assert_same_rows(published.read(), INITIAL_ROWS)
    assert list_table_names(published) == [("ACTIVE_USERS",)]


@pytest.mark.parametrize("published", ["database"], indirect=True)
def test_retried_load_tasks_do_not_create_duplicates(published, new_rows, monkeypatch):
    original_save = published._save
    monkeypatch.setattr(
        published, "_save", lambda df, *args: original_save(df.union(df), *args)
    )
    published.publish(new_rows, [PublishScope(WINDOW)])
    assert_same_rows(published.read(), OUT_OF_WINDOW_ROWS + NEW_ROWS)


def test_history_is_scanned_for_soft_deletes_only_after_non_publish_write(
    spark, tmp_path, new_rows
):
    table = DayPartitionedTable(spark, tmp_path, ACTIVE_USERS, "date")
    published = PublishedFiles(table)
    for _ in range(2):
        published.overwrite(frame(spark, INITIAL_ROWS, ACTIVE_USERS))
        published.publish(new_rows, [PublishScope(WINDOW)])
        assert_same_rows(published.read(), OUT_OF_WINDOW_ROWS + NEW_ROWS)

    # Deliberately corrupt an old partition so that any attempt to read it fails.
    (old_file,) = table.read({day(0)}).inputFiles()
    Path(urlparse(old_file).path).write_text("not Parquet")
    published.publish(new_rows, [PublishScope(WINDOW)])
    assert table.days() == [day(0), day(9)]
    assert_same_rows(table.read(WINDOW), NEW_ROWS)


def test_funnel_can_be_published_to_database(spark, exports):
    export = exports["awkward"]
    table = DatabaseTable(spark, Database.embedded(spark), "event_count", EVENT_COUNT)
    table.overwrite(export.event_count())
    features.publish(
        replace(create_working_copy(export, "feature_store"), event_count=table),
        START,
        END,
    )
    expected = query_duckdb(export.folder, load_statement("feature_result"))
    assert_same_rows(table.read().drop("latest"), expected)


def test_credentials_are_passed_to_database_but_hidden_from_repr(spark, new_rows):
    # These are dummy credentials. Derby stores each user's tables in a separate schema.
    database = replace(
        Database.embedded(spark), properties={"user": "ada", "password": "sesame"}
    )
    table = DatabaseTable(spark, database, "active_users", ACTIVE_USERS)
    table.publish(new_rows, [PublishScope(WINDOW)])
    assert_same_rows(
        DatabaseTable(spark, database, "ada.active_users", ACTIVE_USERS).read(),
        NEW_ROWS,
    )
    assert "sesame" not in repr(database)
