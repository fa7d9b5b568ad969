import pytest

from daybook.days import DayRange
from daybook.sources.deliveries import DeliveryReader
from tests.rows import assert_same_rows, day, write_delivery, make_event, collect_tuples


@pytest.mark.parametrize(
    "spelling", ["{}", "{}/", "file:{}", "file://{}", "{}/../2020-01-01"]
)
def test_parses_received_date_and_delivery_from_path(spark, tmp_path, spelling):
    raw_dir = tmp_path / "100% éxport of #1" / "2020-01-01"
    write_delivery(raw_dir, [make_event(), make_event(received=2)])
    write_delivery(raw_dir, [make_event(received=2)], delivery="evening")
    df = (
        DeliveryReader(spark, spelling.format(raw_dir))
        .read()
        .select("received_date", "a_complex_time")
    )
    assert_same_rows(
        df, [(day(0), "morning"), (day(2), "morning"), (day(2), "evening")]
    )


def test_reads_only_partitions_in_date_range(spark, tmp_path):
    write_delivery(tmp_path, [make_event(on=1), make_event(on=3)])
    for name in (day(9).isoformat(), "2024-02-30", "notes"):
        (tmp_path / name).mkdir()
        # Deliberately corrupt, so the test fails if this file is read.
        (tmp_path / name / "broken.parquet").write_text("not Parquet")
    reader = DeliveryReader(spark, tmp_path)
    assert reader.days() == [day(1), day(3), day(9)]
    assert reader.read(DayRange(day(0), day(5))).count() == 2


def test_stream_reads_only_plain_and_hive_style_date_directories(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    write_delivery(raw_dir, [make_event(on=offset) for offset in range(3)])
    (raw_dir / f"{day(1)}").rename(raw_dir / f"received_date={day(1)}")
    (raw_dir / f"{day(2)}").rename(raw_dir / f"{day(2)} copy")
    writer = DeliveryReader(spark, raw_dir).stream().select("received_date").writeStream
    options = {
        "path": f"{tmp_path}/days",
        "checkpointLocation": f"{tmp_path}/checkpoint",
    }
    writer.options(**options).trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(spark.read.parquet(options["path"]), [(day(0),), (day(1),)])


def test_missing_partitions_return_no_rows(spark, tmp_path):
    write_delivery(tmp_path, [make_event()])
    assert DeliveryReader(spark, tmp_path).read({day(5)}).collect() == []


def test_events_round_trip_through_delivery_layout(spark, exports, tmp_path):
    events_df = exports["awkward"].events()
    reader = DeliveryReader(spark, tmp_path / "raw")
    reader.lay_out(events_df)
    assert sorted(map(repr, collect_tuples(reader.read()))) == sorted(
        map(repr, collect_tuples(events_df))
    )
