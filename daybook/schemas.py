"""Explicit schemas for the tables shared between jobs. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def columns(base: StructType | None = None, /, **column_types: DataType) -> StructType:
    """Build a schema from the given columns, appended to the fields of ``base`` if provided."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


RAW_EVENTS = columns(
    e_key=TEXT,
    f_timestamp_day=TEXT,
    e_segment_map=MapType(TEXT, TEXT),
    f_country=TEXT,
    f_os=TEXT,
    f_device_id=TEXT,
    received_date=DATE,
    a_complex_time=TEXT,
)

FEATURE_KEYS = columns(feature_key=TEXT)

FEATURE_STORE = columns(
    received_date=DATE,
    date=DATE,
    e_key=TEXT,
    country=TEXT,
    os=TEXT,
    feature=TEXT,
    value=TEXT,
    count=LONG,
)

DEVICE_STORE = columns(received_date=DATE, date=DATE, f_device_id=TEXT)

EVENT_COUNT = columns(
    date=DATE,
    country=TEXT,
    os=TEXT,
    feature=TEXT,
    value=TEXT,
    sku_or_item=TEXT,
    tryout_count=LONG,
    capture_count=LONG,
    save_count=LONG,
    latest=INT,
)

ACTIVE_USERS = columns(
    date=DATE, duration=TEXT, active_users_count=LONG, new_users_count=LONG, latest=INT
)

RUN_REQUESTS = columns(
    request_id=LONG,
    requested_on=DATE,
    family=TEXT,
    job_mode=TEXT,
    start_date=TEXT,
    end_date=TEXT,
)
