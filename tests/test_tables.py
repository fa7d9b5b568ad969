from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from daybook.days import DayRange
from daybook.schemas import DATE, TEXT, columns
from daybook.sources.tables import (
    ConcurrentWriteError,
    DayPartitionedTable,
    UnpartitionedTable,
)
from tests.rows import assert_same_rows, day, with_failing_column, frame

SCHEMA = columns(date=DATE, name=TEXT)
INITIAL_ROWS = [
    (day(0), "a"),
    (day(0), "a"),
    (day(1), "b"),
    (day(1), None),
    (day(2), "c"),
]


@pytest.fixture
def day_table(spark, tmp_path):
    table = DayPartitionedTable(spark, tmp_path / "by_day", SCHEMA, "date")
    table.overwrite(frame(spark, INITIAL_ROWS, SCHEMA))
    return table


@pytest.fixture
def whole_table(spark, tmp_path):
    table = UnpartitionedTable(spark, tmp_path / "whole", SCHEMA)
    table.overwrite(frame(spark, INITIAL_ROWS, SCHEMA))
    return table


@pytest.fixture(params=["day_table", "whole_table"])
def table(request):
    return request.getfixturevalue(request.param)


def test_replace_days_clears_target_partitions_and_preserves_other_files(
    spark, day_table
):
    original_files = day_table.read({day(0)}).inputFiles()
    day_table.replace_days(
        DayRange(day(1), day(3)), frame(spark, [(day(3), "d")], SCHEMA)
    )
    assert_same_rows(day_table.read(), [*INITIAL_ROWS[:2], (day(3), "d")])
    assert day_table.days() == [day(0), day(3)]
    assert day_table.read({day(0)}).inputFiles() == original_files


def test_rows_with_null_partition_date_are_rejected(spark, day_table):
    with pytest.raises(ValueError, match="needs a date"):
        day_table.append(frame(spark, [(None, "x")], SCHEMA))
    assert_same_rows(day_table.read(), INITIAL_ROWS)


def test_replace_where_keeps_rows_when_condition_is_null(spark, table):
    table.replace_where([col("name") >= "b"], frame(spark, [(day(0), "z")], SCHEMA))
    assert_same_rows(table.read(), [*INITIAL_ROWS[:2], (day(1), None), (day(0), "z")])


def test_replace_where_rewrites_only_matching_partitions(spark, day_table):
    original_files = day_table.read({day(0)}).inputFiles()
    conditions = [col("date") == day(2), col("name") == "b"]
    day_table.replace_where(conditions, frame(spark, [], SCHEMA))
    assert_same_rows(day_table.read(), [*INITIAL_ROWS[:2], (day(1), None)])
    assert day_table.read({day(0)}).inputFiles() == original_files


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="lost"):
        table.overwrite(with_failing_column(table.read(), "name"))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_staged_rows_are_not_visible_until_committed(spark, table):
    staged = table.stage_replace_where(
        [lit(True)], frame(spark, [(day(0), "z")], SCHEMA)
    )
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.commit(staged)
    assert_same_rows(table.read(), [(day(0), "z")])


def test_stale_commit_raises_concurrent_write_error(spark, table):
    staged = table.stage_replace_where(
        [lit(True)], frame(spark, [(day(0), "slow")], SCHEMA)
    )
    table.overwrite(frame(spark, [(day(0), "fast")], SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        table.commit(staged)
    assert_same_rows(table.read(), [(day(0), "fast")])


def test_overwriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot = table.read()
    table.overwrite(table.read().where("name = 'c'"))
    assert_same_rows(table.read(), INITIAL_ROWS[-1:])
    assert_same_rows(snapshot, INITIAL_ROWS)
    assert_same_rows(table.read(version=1), INITIAL_ROWS)


def test_progress_persists_across_commits(spark, day_table):
    day_table.replace_days((), frame(spark, [], SCHEMA), {"job": 3})
    day_table.append(frame(spark, INITIAL_ROWS, SCHEMA))
    assert day_table.version().progress == {"job": 3}


def test_unused_folders_are_listed_but_not_deleted(spark, day_table):
    day_table.replace_days({day(1)}, frame(spark, [], SCHEMA))
    (unused_folder,) = map(Path, day_table.unused_folders())
    assert unused_folder.name == f"date={day(1)}" and unused_folder.is_dir()
    assert day_table.unused_folders(keep_versions=2) == []


def test_version_returns_latest_after_many_commits(spark, tmp_path):
    table = UnpartitionedTable(spark, tmp_path / "notes [old]", SCHEMA)
    for version_number in range(1, 31):
        table.note({"job": version_number})
    assert (table.version().number, table.version().progress) == (30, {"job": 30})
