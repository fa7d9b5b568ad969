from datetime import date

import pytest
from pyspark.sql import functions as F
from daybook.functions.dates import (
    date_to_utc_timestamp,
    utc_timestamp_to_date,
    valid_day,
)
from daybook.functions.labels import distinct_pieces, product_ids, product_labels
from tests.awkward import MALFORMED_DATES
from tests.rows import collect_tuples


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(collect_tuples(df.select("text", column_fn(F.col("text")))))


def test_valid_day_accepts_only_strict_iso_dates(spark):
    expected = dict.fromkeys(
        [*MALFORMED_DATES[:-2], "2023-02-29", "+024-03-09", "0000-01-01"]
    )
    expected |= {"2024-02-29": date(2024, 2, 29), "9999-12-31": date.max}
    assert evaluate(spark, valid_day, expected) == expected


def test_split_deduplicates_and_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a^b^a": ["a", "b"],
        "a^A^ a": ["a", "A", " a"],
        "a^^": ["a"],
        "^a": ["", "a"],
        "a^^b": ["a", "", "b"],
        "a^\n": ["a", "\n"],
        "": [""],
        "^": None,
        "^^": None,
        None: None,
    }
    assert evaluate(spark, distinct_pieces, expected) == expected


def test_product_ids_use_unicode_uppercase_and_are_not_truncated(spark):
    many_ids = [f"P{i}" for i in range(20_000)]
    expected = {
        "^a^A^^ a": ["A", " A"],
        "straße^é": ["STRASSE", "É"],
        "^": [],
        "^".join(many_ids): many_ids,
    }
    assert evaluate(spark, product_ids, expected) == expected


def test_derives_feature_and_product_type_from_key(spark):
    expected = [
        ("lipstick_sku_guid", "lipstick", "sku"),
        ("eyewear_pattern_guid", "eyewear", "item"),
        ("face_contour_sku_guid", "face", "item"),
        ("hairDye_sku_guid_list", "hairdye", "sku"),
        ("wig_SKU_guid", "wig", "item"),
        ("wig_skus", "wig", "item"),
        ("sku", "sku", "item"),
    ]
    rows = [(key, key, "a") for key, *_ in expected]
    usage_df = spark.createDataFrame(rows, ["key", "feature", "value"])
    labelled_df = usage_df.withColumns(product_labels())
    assert (
        collect_tuples(labelled_df.select("key", "feature", "sku_or_item")) == expected
    )


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Pacific/Auckland"])
def test_utc_timestamp_round_trip_ignores_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    expected = {text: date.fromisoformat(text) for text in ("1969-12-31", "2024-03-10")}
    assert (
        evaluate(
            spark,
            lambda col: utc_timestamp_to_date(date_to_utc_timestamp(valid_day(col))),
            expected,
        )
        == expected
    )
