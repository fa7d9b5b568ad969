"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error
from pyspark.sql.pandas.types import to_arrow_schema

from daybook import schemas
from daybook.operators.allowlist import Allowlist

TABLE_SCHEMAS = {
    "app_events": schemas.RAW_EVENTS,
    "feature_keys": schemas.FEATURE_KEYS,
    "feature_store": schemas.FEATURE_STORE,
    "device_store": schemas.DEVICE_STORE,
    "event_count": schemas.EVENT_COUNT,
    "active_users": schemas.ACTIVE_USERS,
    "run_requests": schemas.RUN_REQUESTS,
}

KEY = "lipstick_sku_guid"
ALLOWLIST = Allowlist.of([KEY, "blush_item_guid"])


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 4 March 2024."""
    return date(2024, 3, 4) + timedelta(days=offset)


def make_event(
    on=0, received=None, name="tryout", value="a", device="d", country="US", **overrides
):
    """Build a raw event for day ``on``, received the same day unless ``received`` is given."""
    return {
        "e_key": name,
        "f_timestamp_day": day(on).isoformat(),
        "e_segment_map": {KEY: value},
        "f_country": country,
        "f_os": "ios",
        "f_device_id": device,
        "received_date": day(on if received is None else received),
        **overrides,
    }


def make_funnel_events(**kwargs):
    """Build try-out, capture and save events with otherwise identical fields."""
    return [make_event(name=name, **kwargs) for name in ("tryout", "capture", "save")]


def to_arrow_table(rows, schema) -> pa.Table:
    """Build an Arrow table from dictionaries or from tuples in schema order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, rows, schema=schemas.RAW_EVENTS) -> DataFrame:
    tuples = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return spark.createDataFrame(
        to_arrow_table(tuples, schema) if tuples else [], schema
    )


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with an expression that fails the task when evaluated."""
    return df.withColumn(column, raise_error("lost").cast(df.schema[column].dataType))


def write_export(export_dir: Path, **tables) -> Path:
    """Write an export as Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), export_dir / f"{name}.parquet"
        )
    return export_dir


def write_delivery(
    raw_dir: Path, rows, schema=schemas.RAW_EVENTS, delivery="morning"
) -> None:
    """Append files in the source layout, with date and delivery only in the partition path."""
    rows_by_date = defaultdict(list)
    for row in to_arrow_table(rows, schema).to_pylist():
        rows_by_date[row["received_date"]].append(row)
    data_columns = [
        name for name in schema.names if name not in ("received_date", "a_complex_time")
    ]
    for received, partition_rows in rows_by_date.items():
        partition_dir = raw_dir / received.isoformat() / f"a_complex_time={delivery}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        table = to_arrow_table(partition_rows, schema).select(data_columns)
        pq.write_table(table, partition_dir / f"{uuid.uuid4().hex}.parquet")


def query_duckdb(export_dir, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables of an export."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance=1e-9) -> None:
    """Assert that rows match in any order, counting duplicates, with a relative float tolerance."""
    actual = Counter(collect_tuples(actual))
    expected = Counter(collect_tuples(expected))
    extra = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        for x, y in zip(actual_row, expected_row, strict=True):
            are_floats = isinstance(x, float) and isinstance(y, float)
            is_close = are_floats and math.isclose(
                x, y, rel_tol=tolerance, abs_tol=1e-9
            )
            assert x == y or is_close, f"got {actual_row}, wanted {expected_row}"


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
