"""Validate queued requests for the init and update jobs, which operators enter manually."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, when

from daybook.days import HISTORY_START
from daybook.functions.dates import valid_day

FEATURE, USER = "feature", "user"
INIT, UPDATE = "init", "update"
STATUS_OK = "ok"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if valid, its family, mode and received date range.

    Family and mode are matched by prefix, so ``users`` and ``initial`` are accepted. An init covers
    all history up to the request date, and an update without an end date covers one day.
    """
    is_init = col("job_mode") == INIT
    raw_end_date = coalesce(nullif("end_date", lit("")), "start_date")
    job_fields = {
        "family": _match_prefix("family", FEATURE, USER),
        "job_mode": _match_prefix("job_mode", INIT, UPDATE),
    }
    bounds = {
        "range_start": when(is_init, HISTORY_START).otherwise(
            valid_day(col("start_date"))
        ),
        "range_end": when(is_init, col("requested_on")).otherwise(
            valid_day(raw_end_date)
        ),
    }
    status = (
        when(isnull("job_mode"), "bad_mode")
        .when(isnull("range_start") | isnull("range_end"), "bad_date")
        .when(col("range_start") > col("range_end"), "bad_range")
        .when(isnull("family"), "bad_family")
        .otherwise(STATUS_OK)
    )
    validated = (
        requests.withColumns(job_fields)
        .withColumns(bounds)
        .withColumn("status", status)
    )
    detail_cols = [
        when(col("status") == STATUS_OK, col(name)).alias(name)
        for name in job_fields | bounds
    ]
    return validated.select("request_id", "status", *detail_cols)


def _match_prefix(column: str, *prefixes: str) -> Column:
    return coalesce(
        *[when(col(column).startswith(prefix), prefix) for prefix in prefixes]
    )
