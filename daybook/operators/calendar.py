"""Calendars and date bounds. Their size depends on the date range, not the input row count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    lead,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from daybook.days import DayRange
from daybook.functions.dates import explode_date_range


def distinct_days(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct values of a date column."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def day_span(df: DataFrame, date_col: str) -> DayRange | None:
    """Return the range from a column's earliest to its latest date, or None if it has no dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return None if min_date is None else DayRange(min_date, max_date)


def day_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return a column's earliest and latest dates as literals, both null for empty input."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return lit(min_date).cast("date"), lit(max_date).cast("date")


def last_day(df: DataFrame, date_col: str) -> Column:
    """Return a column's latest date as a scalar subquery for use in another DataFrame."""
    return df.agg(F.max(date_col)).scalar()


def calendar(df: DataFrame, date_col: str, step: int = 1) -> DataFrame:
    """Generate every ``step``-th day in a column's date range, under the same column name."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(
        explode_date_range(col("first"), col("last"), step).alias(date_col)
    )


def with_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Fill gaps in a table with one row per day, adding a row of nulls for each missing date."""
    day = col(date_col)
    fill_until = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    exploded = daily.withColumn("_until", fill_until).withColumn(
        "_day", explode_date_range(day, col("_until"))
    )
    value_cols = [
        when(col("_day") == day, col(c)).alias(c)
        for c in daily.columns
        if c != date_col
    ]
    return exploded.select(col("_day").alias(date_col), *value_cols)


def fill_series(
    counts: DataFrame, keys: Sequence[str], date_col: str, count_col: str, dates: Column
) -> DataFrame:
    """Return one row per series and date generated by ``dates``, filling missing counts with 0.

    ``counts`` must have at most one row per ``keys`` and ``date_col``. Unlike a join with the
    distinct keys, this computes ``counts`` only once.
    """
    counts_by_date = map_from_entries(collect_list(struct(date_col, count_col)))
    series = (
        counts.groupBy(*keys)
        .agg(counts_by_date.alias("by_day"))
        .withColumn(date_col, dates)
    )
    daily_count = try_element_at("by_day", date_col)
    return series.select(
        *keys, date_col, coalesce(daily_count, lit(0)).alias(count_col)
    )
