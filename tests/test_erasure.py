"""Test that device erasure deletes all matching rows and is restartable and idempotent."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from daybook.jobs.erasure import DeviceErasure
from daybook.plans.erasure import ErasableCopy, run_device_erasure
from daybook.sources.exports import Export
from daybook.sources.tables import day_of
from tests.rows import (
    KEY,
    assert_same_rows,
    day,
    make_event,
    collect_tuples,
    write_export,
)

EVENTS = [
    *(make_event(on=0, device=device) for device in ("bot", "Bot", "Bot", None)),
    make_event(on=1, device="bot", f_timestamp_day="never"),
    make_event(on=3, device="d"),
    *(make_event(on=4, device=device) for device in ("bot", "d")),
]


@pytest.fixture
def export(spark, tmp_path):
    feature_rows = [
        (day(offset), day(offset), "tryout", "US", "ios", KEY, "a", 9)
        for offset in (0, 0, 1, 2, 3)
    ]
    activity = [(0, "bot"), (0, None), (0, None), (2, "bot"), (3, "d")]
    device_rows = [(day(offset), day(offset), device) for offset, device in activity]
    stores = {"feature_store": feature_rows, "device_store": device_rows}
    write_export(tmp_path, app_events=EVENTS, feature_keys=[(KEY,)], **stores)
    return Export(spark, str(tmp_path))


def get_erasable_tables(working_copy):
    return working_copy.events, working_copy.feature_store, working_copy.device_store


def erase(working_copy, stop_after=None):
    for step in working_copy.steps(DeviceErasure(["bot"]))[:stop_after]:
        step()


def test_erasure_report_covers_every_original_partition(spark, export):
    expected = [
        ("app_events", day(0), 4, 3, None, None),
        ("app_events", day(1), 1, 0, None, None),
        ("app_events", day(3), 1, 1, None, None),
        ("app_events", day(4), 2, 1, None, None),
        ("device_store", day(0), 3, 2, None, None),
        ("device_store", day(2), 1, 0, None, None),
        ("device_store", day(3), 1, 1, None, None),
        ("feature_store", day(0), 2, 1, 18, 3),
        ("feature_store", day(1), 1, 0, 9, 0),
        ("feature_store", day(2), 1, 1, 9, 9),
        ("feature_store", day(3), 1, 1, 9, 9),
    ]
    assert_same_rows(run_device_erasure(spark, export.folder, ["bot"]), expected)


@pytest.mark.parametrize("stop_after", [1, 3, 5])
def test_restart_leaves_no_erased_rows_on_disk(export, stop_after):
    working_copy = ErasableCopy(export)
    erase(working_copy, stop_after)
    erase(working_copy)

    def read_column_from_disk(table, column):
        files = Path(table.path).rglob("*.parquet")
        return [
            row
            for file in files
            for row in collect_tuples(pq.ParquetFile(file).read([column]))
        ]

    expected_remaining = [
        (working_copy.events, "f_device_id", ["Bot", "Bot", None, "d", "d"]),
        (working_copy.device_store, "f_device_id", [None, None, "d"]),
        (working_copy.feature_store, "count", [3, 9, 9]),
    ]
    for table, column, values in expected_remaining:
        assert_same_rows(table.read().select(column), zip(values))
        assert_same_rows(read_column_from_disk(table, column), zip(values))


def test_erasure_skips_unaffected_partitions_and_rerun_is_noop(export):
    working_copy = ErasableCopy(export)
    erase(working_copy)
    versions = [table.version() for table in get_erasable_tables(working_copy)]
    unchanged = [
        set(t.version(1).folders) & set(t.version().folders)
        for t in get_erasable_tables(working_copy)
    ]
    assert [set(map(day_of, folders)) for folders in unchanged] == [
        {day(3)},
        {day(2), day(3)},
        {day(3)},
    ]
    erase(working_copy)
    assert [table.version() for table in get_erasable_tables(working_copy)] == versions


def test_empty_id_list_erases_nothing_and_bare_string_is_rejected(spark, export):
    assert (
        run_device_erasure(spark, export.folder, [])
        .where("rows_before <> rows_after")
        .isEmpty()
    )
    with pytest.raises(TypeError):
        DeviceErasure("bot")
