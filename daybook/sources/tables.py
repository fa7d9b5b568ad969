"""Versioned Parquet tables with atomic commits.

An in-place partition overwrite can fail partway and cannot clear a partition. Instead, each change
is written to a new directory, and a numbered manifest then lists the current directories::

    <table>/data/write=w3f9c.../received_date=2024-03-08/part-....parquet
    <table>/versions/0000000007.json

Readers see the previous version until the manifest exists. Data is never deleted, so a job can read
the table it is rewriting. Tables support a single writer; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from daybook.days import ALL_DAYS
from daybook.functions.dates import is_in_days
from daybook.functions.evaluation import evaluate_once
from daybook.operators.calendar import distinct_days
from daybook.sources.deliveries import UNLIMITED_FILE_AGE
from daybook.sources.folders import Folder

Progress = Mapping[str, Any]

# An empty write, not referenced by any version, that lets external readers infer the schema.
SCHEMA_WRITE = "write=schema"

# Streaming jobs compact a partition once its number of appends exceeds this threshold.
MAX_WRITES_PER_DAY = 64


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The table retains that writer's version."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories and the progress metadata of resumable jobs."""

    number: int = 0
    folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)

    def noting(self, progress: Progress) -> TableVersion:
        """Return a copy with ``progress`` merged in, overwriting existing keys."""
        return replace(self, progress={**self.progress, **progress})


class ParquetTable(ABC):
    """Base class for versioned Parquet tables, independent of partition layout."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._data = f"{self.path}/data"
        self._versions = Folder(spark, f"{self.path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, defaulting to the latest. Version 0 is the empty table."""
        if number is None:
            latest_manifest = self._versions.last_name("[0-9]*.json")
            number = (
                int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
            )
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._versions.read_text(_version_filename(number)))
        )

    def read(self, *, version: int | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the result."""
        return self._scan(self.version(version).folders)

    def commits(self) -> DataFrame:
        """Return a streaming DataFrame with the ``number`` of each committed version."""
        reader = self.spark.readStream.schema("number long").option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.json(f"{self._versions.path}/[0-9]*.json")

    def describe_on_disk(self) -> None:
        """Ensure a schema file and manifest exist so external readers can query an empty table."""
        if not Folder(self.spark, f"{self._data}/{SCHEMA_WRITE}").exists():
            self._save_columns(f"{self._data}/{SCHEMA_WRITE}")
        if self.version().number == 0:
            self.note({})

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(self._stage(self.version(), [], df))

    def replace_where(self, conditions: Sequence[Column], df: DataFrame) -> None:
        """Atomically delete the rows matching any of ``conditions`` and insert ``df``.

        Passing conditions separately enables partition pruning on the date and predicate pushdown
        to Parquet statistics on other columns. Combining them with ``or`` would prevent both.
        """
        self.commit(self.stage_replace_where(conditions, df))

    @abstractmethod
    def stage_replace_where(
        self,
        conditions: Sequence[Column],
        df: DataFrame,
        scan_days: Container[date] = ALL_DAYS,
    ) -> TableVersion:
        """Stage the files for :meth:`replace_where`. They become visible on :meth:`commit`.

        If the conditions can only match on certain days, pass those as ``scan_days`` so other
        partitions can be skipped.
        """

    def commit(self, staged: TableVersion, progress: Progress | None = None) -> None:
        """Commit a staged version, along with optional job ``progress`` metadata."""
        version = staged.noting(progress or {})
        try:
            self._versions.create_text(
                _version_filename(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this run wrote"
            ) from error

    def note(self, progress: Progress) -> None:
        """Record a job's ``progress`` in a metadata-only commit."""
        current = self.version()
        self.commit(replace(current, number=current.number + 1), progress)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return paths not referenced by the last ``keep_versions`` versions, for retention cleanup.

        In-progress writes also appear unreferenced, so call this only when no job is writing to
        the table.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        latest_version = self.version().number
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        referenced = {
            folder
            for number in retained_versions
            for folder in self.version(number).folders
        }
        write_dirs = [
            name
            for name in Folder(self.spark, self._data).names()
            if name != SCHEMA_WRITE
        ]
        existing = [
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        ]
        return [
            f"{self._data}/{folder}" for folder in existing if folder not in referenced
        ]

    @abstractmethod
    def _save(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to ``path``, which must not exist yet."""

    @abstractmethod
    def _folders_of(self, write_dir: str) -> list[str]:
        """Return the independently replaceable directories produced by one write."""

    def _save_columns(self, path: str) -> None:
        self._scan([]).write.parquet(path)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", self._data)
        paths = [f"{self._data}/{folder}" for folder in folders]
        return reader.parquet(*paths).select(*self.schema.names)

    def _stage(
        self, base: TableVersion, retained_folders: Sequence[str], df: DataFrame
    ) -> TableVersion:
        write_dir = f"write=w{uuid.uuid4().hex}"
        self._save(
            df.select(*self.schema.names).to(self.schema), f"{self._data}/{write_dir}"
        )
        return TableVersion(
            base.number + 1,
            [*retained_folders, *self._folders_of(write_dir)],
            base.progress,
        )


class UnpartitionedTable(ParquetTable):
    """A table rewritten in full on every change, for small datasets or widely scattered updates."""

    def stage_replace_where(
        self,
        conditions: Sequence[Column],
        df: DataFrame,
        scan_days: Container[date] = ALL_DAYS,
    ) -> TableVersion:
        base = self.version()
        retained_df = _exclude_matching_rows(self._scan(base.folders), conditions)
        return self._stage(base, [], retained_df.unionByName(df))

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _folders_of(self, write_dir: str) -> list[str]:
        return [write_dir]


class DayPartitionedTable(ParquetTable):
    """A table partitioned by a date column. Changes rewrite only the affected partitions.

    Rows are rebalanced by day before writing, which splits a large partition across many tasks and
    writes a small one as a single file. Pass ``rebalance=False`` to skip the shuffle for input read
    directly from daily partitions. ``sort_by`` sorts each file so readers can skip row groups.
    ``alike`` lists columns to cluster rows by before the shuffle, which improves the compression
    of long strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_column: str,
        *,
        sort_by: Sequence[str] = (),
        alike: Sequence[str] = (),
        rebalance: bool = True,
    ):
        super().__init__(spark, path, schema)
        self.day_column = day_column
        self._sort_by = sort_by
        self._alike = alike
        self._rebalance = rebalance

    def days(self) -> list[date]:
        """Return the sorted dates of all non-empty partitions."""
        return sorted({day_of(folder) for folder in self.version().folders})

    def read(
        self, days: Container[date] = ALL_DAYS, *, version: int | None = None
    ) -> DataFrame:
        """Read the partitions for ``days``, pruning the others before file listing."""
        return self._scan(
            [f for f in self.version(version).folders if day_of(f) in days]
        )

    def replace_days(
        self, days: Container[date], df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Atomically clear ``days`` and insert ``df``. Cleared days with no new rows stay empty."""
        self.commit(self.stage_days(days, df), progress)

    def stage_days(self, days: Container[date], df: DataFrame) -> TableVersion:
        """Stage the files for :meth:`replace_days`. They become visible on :meth:`commit`."""
        base = self.version()
        retained_folders = [
            folder for folder in base.folders if day_of(folder) not in days
        ]
        return self._stage(base, retained_folders, df)

    def difference(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame, set[date]]:
        """Return the rows of the directories removed and of those added between two versions.

        The third element holds the dates of changed directories already deleted by a retention
        policy.
        """
        old, new = (
            set(self.version(number).folders) for number in (from_version, to_version)
        )
        expired = {
            f for f in old ^ new if not Folder(self.spark, f"{self._data}/{f}").exists()
        }
        removed_df, added_df = (
            self._scan(sorted(folders - expired)) for folders in (old - new, new - old)
        )
        return removed_df, added_df, set(map(day_of, expired))

    def append(self, df: DataFrame) -> None:
        """Atomically append ``df`` to the table."""
        self.replace_days((), df)

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite partitions with more than ``MAX_WRITES_PER_DAY`` writes using ``merge_fn``."""
        writes_per_day = Counter(map(day_of, self.version().folders))
        if days := {
            day for day, count in writes_per_day.items() if count > MAX_WRITES_PER_DAY
        }:
            self.replace_days(days, merge_fn(self.read(days)))

    def stage_replace_where(
        self,
        conditions: Sequence[Column],
        df: DataFrame,
        scan_days: Container[date] = ALL_DAYS,
    ) -> TableVersion:
        base = self.version()
        candidate_folders = [
            folder for folder in base.folders if day_of(folder) in scan_days
        ]
        if not candidate_folders:
            return self._stage(base, base.folders, df)
        current_df = self._scan(candidate_folders)
        matched_df = reduce(DataFrame.union, map(current_df.where, conditions))
        affected_days = distinct_days(matched_df, self.day_column)
        retained_df = _exclude_matching_rows(
            current_df.where(is_in_days(self.day_column, affected_days)), conditions
        )
        retained_folders = [
            folder for folder in base.folders if day_of(folder) not in affected_days
        ]
        return self._stage(base, retained_folders, retained_df.unionByName(df))

    def _save(self, df: DataFrame, path: str) -> None:
        if self._rebalance:
            df = self._side_by_side(df).hint("rebalance", self.day_column)
        sorted_df = df.sortWithinPartitions(self.day_column, *self._sort_by)
        sorted_df.write.partitionBy(self.day_column).parquet(path, compression="zstd")

    def _side_by_side(self, df: DataFrame) -> DataFrame:
        if not self._alike:
            return df
        # The optimizer eliminates a sort followed by another unless a generator separates them.
        clustered_df = df.sortWithinPartitions(F.hash(*self._alike))
        return clustered_df.withColumn(
            self.day_column, evaluate_once(col(self.day_column))
        )

    def _save_columns(self, path: str) -> None:
        self._scan([]).drop(self.day_column).write.parquet(
            f"{path}/{self.day_column}=1970-01-01"
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self._data}/{write_dir}").names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.day_column}=")
        ]

    def _stage(
        self, base: TableVersion, retained_folders: Sequence[str], df: DataFrame
    ) -> TableVersion:
        staged = super()._stage(base, retained_folders, df)
        if any(
            folder.endswith("__HIVE_DEFAULT_PARTITION__") for folder in staged.folders
        ):
            raise ValueError(f"every row of {self.path} needs a {self.day_column}")
        return staged


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def day_of(folder: str) -> date:
    """Parse the date from a :class:`DayPartitionedTable` partition path."""
    return date.fromisoformat(folder.rpartition("=")[2])


def _exclude_matching_rows(df: DataFrame, conditions: Sequence[Column]) -> DataFrame:
    for condition in conditions:
        df = df.where(~condition | isnull(condition))
    return df
