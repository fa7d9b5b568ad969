"""Test that erasure copies and rewrites raw events without shuffling them."""

from pyspark.sql.functions import col, date_add, lit

from daybook.jobs.erasure import DeviceErasure
from daybook.plans.erasure import ErasableCopy
from daybook.sources.exports import Export
from daybook.sources.layout import CONCURRENT_WRITER_SETTINGS, write_by_day
from tests.rows import assert_same_rows, day, make_event, write_export
from tests.writes import assert_raw_events_not_shuffled, written_plans


def test_raw_events_are_copied_and_erased_without_shuffle(spark, tmp_path):
    write_export(
        tmp_path, app_events=[make_event(device="bot"), make_event(device="d")]
    )
    with written_plans() as plans:
        working_copy = ErasableCopy(Export(spark, str(tmp_path)))
        DeviceErasure(["bot"]).remove_from(working_copy.events)
    assert_raw_events_not_shuffled(plans)
    assert_same_rows(working_copy.events.read().select("f_device_id"), [("d",)])


def test_writes_one_file_per_day_for_small_input_spread_across_tasks(spark, tmp_path):
    original_settings = list(map(spark.conf.get, CONCURRENT_WRITER_SETTINGS))
    date_col = date_add(lit(day(0)), (col("id") % 4).cast("int"))
    write_by_day(
        spark.range(0, 32, 1, 4).withColumn("day", date_col), "day", f"{tmp_path}/days"
    )
    assert len(list(tmp_path.glob("days/*/*.parquet"))) == 4
    assert spark.read.parquet(f"{tmp_path}/days").count() == 32
    assert list(map(spark.conf.get, CONCURRENT_WRITER_SETTINGS)) == original_settings
