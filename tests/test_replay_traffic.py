"""Test how data is shuffled when replaying raw events as a stream."""

from pyspark.sql.functions import spark_partition_id

from daybook.operators.funnel import count_feature_usage
from tests.rows import ALLOWLIST, assert_same_rows, make_event, frame


def test_counts_for_same_product_and_date_share_a_partition(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = [
        make_event(value=value, country=f"C{n}") for n in range(20) for value in "abab"
    ]
    counts = count_feature_usage(frame(spark, events), ALLOWLIST)
    rows_with_partition_id = counts.select(
        "value", "count", spark_partition_id()
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows_with_partition_id], [("a", 2), ("b", 2)] * 20
    )
    assert len(set(rows_with_partition_id)) == 2
