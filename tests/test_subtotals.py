"""Test grouped sums that colocate related partial aggregates in the shuffle."""

from pyspark.sql import functions as F

from daybook.functions.totals import sum_columns
from daybook.operators import subtotals
from tests.rows import assert_same_rows


def test_sum_by_keys_matches_group_by_regardless_of_batch_boundaries(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(subtotals, "SUBTOTAL_BYTES", 4_000)
    monkeypatch.setattr(subtotals, "ROWS_PER_BATCH", 7)
    df = spark.range(0, 2_000, 1, 3).selectExpr(
        "array('a', 'A', '', 'é', null)[id % 5] AS product",
        "array('a', '', null)[id % 3] AS country",
        "id AS tried",
        "if(id % 5 = 0, null, -id) AS saved",
    )
    keys = ["country", "product"]
    value_columns = ["tried", "saved"]
    for input_df in (df, df.where("tried % 2 = 2")):
        actual = subtotals.sum_by_keys(
            input_df, keys, value_columns, together=["product"]
        )
        assert_same_rows(
            actual, input_df.groupBy(*keys).agg(*sum_columns(*value_columns))
        )
