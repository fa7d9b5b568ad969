"""Test physical execution: column pruning, predicate pushdown, shuffles and data skew."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from daybook.catalog import catalog
from daybook.days import DayRange
from daybook.jobs import features
from daybook.operators.activity import device_days
from daybook.operators.funnel import count_feature_usage
from daybook.operators.skew import (
    EVENTS_PER_TASK,
    skew_safe_join,
    repartition_with_salt,
    top_n_per_group,
)
from daybook.reports.users.active import active_users_cube
from tests.rows import (
    ALLOWLIST,
    day,
    write_delivery,
    make_event,
    frame,
    make_funnel_events,
)

REPORTS = {
    name: query for name, query in catalog().items() if ".reports." in query.__module__
}

# These reports are iterative, so their query plans show only the final step.
ITERATIVE_REPORTS = {"product_groups", "product_rank"}


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - ITERATIVE_REPORTS))
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, exports, name):
    operators = steps(get_query_plan(REPORTS[name](spark, exports["sf0.001"].folder)))
    assert "Scan" in operators
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]


def test_ingest_prunes_columns_and_uses_one_scan_and_one_shuffle(warehouse, tmp_path):
    write_delivery(tmp_path / "raw", [make_event(on=offset) for offset in range(5)])
    events_df = warehouse.raw.read(DayRange(day(1), day(3)))
    usage_plan = get_query_plan(count_feature_usage(events_df, ALLOWLIST))
    device_plan = get_query_plan(device_days(events_df))
    assert (
        "ReadSchema: struct<f_timestamp_day:string,f_device_id:string>" in device_plan
    )
    assert "f_device_id" not in usage_plan
    for plan in (usage_plan, device_plan):
        assert [steps(plan).count(op) for op in ("Scan", "Exchange")] == [1, 1]


def test_funnel_scans_date_range_once_without_joins(warehouse, tmp_path):
    write_delivery(
        tmp_path / "raw",
        [row for offset in (0, 5, 36, 37) for row in make_funnel_events(on=offset)],
    )
    features.ingest(warehouse, ALLOWLIST, day(0), day(37))
    report_df = features.report(warehouse, DayRange(day(1), day(6)))
    scanned_partitions = {
        re.search("received_date=([^/]+)", file)[1] for file in report_df.inputFiles()
    }
    assert scanned_partitions == {f"{day(5)}", f"{day(36)}"}

    plan = get_query_plan(report_df)
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert all(
        fragment in pushed_filters
        for fragment in (f"(date,{day(1)})", f"(date,{day(6)})", "In(e_key")
    )
    assert [steps(plan).count(op) for op in ("Scan", "Exchange")] == [1, 2]
    assert "Join" not in plan


def test_user_cube_does_not_shuffle_exploded_device_rows(exports):
    operators = steps(get_query_plan(active_users_cube(exports["sf0.001"].events())))
    assert operators.count("Scan") == 1
    post_window_ops = [
        op
        for op in operators[operators.index("Window") :]
        if op in ("Generate", "Exchange")
    ]
    assert post_window_ops == ["Generate", "Generate", "Exchange"]


def test_user_cube_does_not_group_exploded_rows_by_device(spark):
    plan = get_query_plan(
        active_users_cube(frame(spark, [make_event(), make_event(on=1)]))
    )
    period_group_keys = [
        keys for keys in re.findall(r"Keys \[\d+\]: (.*)", plan) if "duration" in keys
    ]
    assert period_group_keys and not [
        keys for keys in period_group_keys if "f_device_id" in keys
    ]


def test_skew_safe_join_splits_hot_key_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 150_000, numPartitions=8).withColumn("key", key)
    joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    hot_key_count = count_if(col("id") % 3 == 0)
    counts_per_task = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id()).agg(hot_key_count).collect()
    ]
    assert sum(counts_per_task) == 50_000
    assert max(counts_per_task) <= 25_000


@pytest.mark.parametrize("values", [1, 1000])
def test_salted_repartition_splits_only_hot_keys(spark, values):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(0, 30 * EVENTS_PER_TASK, numPartitions=20)
    df = df.select(key.alias("key"), (col("id") % values).alias("value"))
    salted_df, _ = repartition_with_salt(df, "key", df, spread_by="value")
    partition_counts = salted_df.groupBy("key", spark_partition_id()).count().collect()
    assert len({partition_id for _, partition_id, _ in partition_counts}) == 30
    assert sorted(key for key, _, _ in partition_counts if key >= 0) == list(
        range(5000)
    )
    hot_key_counts = [count for key, _, count in partition_counts if key < 0]
    assert sum(hot_key_counts) == 10 * EVENTS_PER_TASK
    assert max(hot_key_counts) <= sum(hot_key_counts) / 4


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    operators = steps(get_query_plan(top_n_per_group(df, ["group"], ["id"], places=3)))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
