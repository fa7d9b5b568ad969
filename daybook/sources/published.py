"""Published tables that serve metrics to dashboards and are overwritten by date range.

Each row has a ``latest`` flag: 1 for current rows and 0 for rows soft-deleted by a publish. This
library publishes atomically and never leaves soft-deleted rows behind, but a table migrated from
another system may contain some. Every successful publish purges them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daybook.days import ALL_DAYS, DayRange
from daybook.sources.tables import ParquetTable, TableVersion

# Progress key for the last version created by a publish, which therefore has no soft-deleted rows.
LAST_PUBLISH_KEY = "last publish"


def is_soft_deleted() -> Column:
    """Return a predicate matching rows that a publish has marked for deletion."""
    return col("latest") == 0


def mark_current(df: DataFrame) -> DataFrame:
    """Mark all rows as current by setting ``latest`` to 1."""
    return df.withColumn("latest", lit(1))


@dataclass(frozen=True)
class PublishScope:
    """The published rows to replace, selected by date range and optionally by ``duration``."""

    dates: DayRange
    duration: str | None = None

    def matches(self) -> Column:
        """Return a predicate matching the published rows in this scope."""
        in_range = self.dates.covers("date")
        return (
            in_range
            if self.duration is None
            else in_range & (col("duration") == self.duration)
        )


class PublishedTable(Protocol):
    """A sink for the publish jobs, backed by Parquet files or a relational database."""

    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows, including the ``latest`` flag."""

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, preserving its ``latest`` flags."""

    def publish(self, df: DataFrame, scopes: Sequence[PublishScope]) -> None:
        """Atomically replace the rows in ``scopes`` with ``df`` and purge soft-deleted rows."""


class PublishedFiles:
    """A published table stored as Parquet."""

    def __init__(self, table: ParquetTable):
        self.table = table
        self.schema = table.schema

    def read(self) -> DataFrame:
        """Read all rows, including the ``latest`` flag."""
        return self.table.read()

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, preserving its ``latest`` flags."""
        self.table.overwrite(df)

    def publish(self, df: DataFrame, scopes: Sequence[PublishScope]) -> None:
        """Atomically replace the rows in ``scopes`` with ``df`` and purge soft-deleted rows."""
        self.table.commit(self.stage(df, scopes))

    def stage(self, df: DataFrame, scopes: Sequence[PublishScope]) -> TableVersion:
        """Write the files for :meth:`publish` and return the uncommitted version.

        The full history is scanned for soft-deleted rows only if the last commit was not a
        publish, so the cost of a nightly run does not grow with the table's history.
        """
        in_scope = reduce(or_, [scope.matches() for scope in scopes], lit(False))
        current = self.table.version()
        scan_days = ALL_DAYS
        if scopes and current.progress.get(LAST_PUBLISH_KEY) == current.number:
            scan_days = DayRange.spanning(
                day for s in scopes for day in (s.dates.start, s.dates.end)
            )
        staged = self.table.stage_replace_where(
            [in_scope, is_soft_deleted()], mark_current(df), scan_days
        )
        return staged.noting({LAST_PUBLISH_KEY: staged.number})
