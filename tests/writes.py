"""Helpers for capturing and inspecting the query plans of a job's writes."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from tests.rows import KEY, day, make_funnel_events, write_export
from tests.test_execution import get_query_plan, steps


@contextmanager
def written_plans():
    """Yield a list that collects the query plan of every Parquet write in the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def shuffled_columns(plans) -> list[set[str]]:
    """Return the input column names of each shuffle in the given plans."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\s+Input.*", "\n".join(plans), re.MULTILINE
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input)) for exchange_input in exchange_inputs
    ]


def assert_raw_events_not_shuffled(plans) -> None:
    raw_copy_plans = [
        plan
        for plan in plans
        if "e_segment_map" in plan and "Generate" not in steps(plan)
    ]
    assert raw_copy_plans
    assert not [
        columns for columns in shuffled_columns(plans) if "e_segment_map" in columns
    ]


def write_single_funnel_export(export_dir) -> str:
    """Write an export with one device's tryout, capture and save, and an incorrect feature store count."""
    store = [(day(0), day(0), "tryout", "US", "ios", KEY, "a", 9)]
    tables = {
        "app_events": make_funnel_events(),
        "feature_keys": [(KEY,)],
        "feature_store": store,
    }
    return str(write_export(export_dir, **tables))
