"""Read incoming Parquet files partitioned by received date.

Partition directories are named ``2024-03-08`` or ``received_date=2024-03-08``. Files may be nested
in subdirectories such as ``a_complex_time=...``, one per delivery on that day.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    substring,
)
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.days import ALL_DAYS, DAY_PATTERN, parse_day
from daybook.functions.evaluation import evaluate_once
from daybook.sources.folders import Folder
from daybook.sources.layout import write_by_day

DAY_PREFIX = "received_date="
DAY_LENGTH = len("yyyy-MM-dd")
DAY_FOLDER = f"(?:{DAY_PREFIX})?({DAY_PATTERN})"
ANY_DAY_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
DELIVERY_COLUMN = "a_complex_time"

# By default, a file stream silently skips files modified more than a week before the newest one,
# which would drop late-arriving deliveries that are moved into the source directory.
UNLIMITED_FILE_AGE = "365000d"


class DeliveryReader:
    """Batch and streaming reader for deliveries that derives ``received_date`` from file paths."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.RAW_EVENTS
    ):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._file_schema = StructType([f for f in schema if f.name != "received_date"])

    def days(self) -> list[date]:
        """Return the sorted dates that have a partition directory."""
        return sorted(set(self._day_folders().values()))

    def folders(self, days: Container[date] = ALL_DAYS) -> list[str]:
        """Return the partition paths for ``days``."""
        dir_names = [name for name, day in self._day_folders().items() if day in days]
        return [f"{self._folder.path}/{name}" for name in dir_names]

    def read(self, days: Container[date] = ALL_DAYS) -> DataFrame:
        """Read the rows received on ``days`` in a single scan, skipping missing partitions.

        Only the selected partitions are listed, so nightly runs avoid listing historical files.
        """
        reader = self.spark.read.schema(self._file_schema).option(
            "recursiveFileLookup", True
        )
        return self._date_rows(reader.parquet(*self.folders(days)))

    def stream(
        self, max_bytes_per_batch: int | None = None, days: Iterable[date] | None = None
    ) -> DataFrame:
        """Stream rows from all partitions, or only those for ``days``, oldest file first."""
        options = {"recursiveFileLookup": True, "maxFileAge": UNLIMITED_FILE_AGE}
        if max_bytes_per_batch is not None:
            options["maxBytesPerTrigger"] = max_bytes_per_batch
        day_glob = (
            ANY_DAY_GLOB
            if days is None
            else f"{{{','.join(map(date.isoformat, days))}}}"
        )
        reader = self.spark.readStream.schema(self._file_schema).options(**options)
        return self._date_rows(
            reader.parquet(f"{self._folder.path}/{{{DAY_PREFIX},}}{day_glob}")
        )

    def lay_out(self, df: DataFrame) -> None:
        """Write ``df`` unchanged, partitioned by ``received_date``. The path must not exist yet."""
        write_by_day(df, "received_date", self._folder.path)

    def _day_folders(self) -> dict[str, date]:
        if not self._folder.exists():
            # Treating a mistyped path as missing partitions would clear those days in the stores.
            raise FileNotFoundError(
                f"there is no folder of deliveries at {self._folder.path}"
            )
        day_by_dir = {}
        for name in self._folder.names():
            if match := re.fullmatch(DAY_FOLDER, name):
                with suppress(ValueError):
                    day_by_dir[name] = parse_day(match[1])
        return day_by_dir

    def _date_rows(self, df: DataFrame) -> DataFrame:
        path = col("_metadata.file_path")
        derived_cols = {"received_date": evaluate_once(self._day_in(path))}
        if DELIVERY_COLUMN in self.schema.names:
            path_value = regexp_extract(path, f"/{DELIVERY_COLUMN}=([^/]+)/", 1)
            derived_cols[DELIVERY_COLUMN] = coalesce(
                DELIVERY_COLUMN, nullif(path_value, lit(""))
            )
        return df.withColumns(derived_cols).select(*self.schema.names)

    def _day_in(self, path: Column) -> Column:
        """Extract the partition date from a file path.

        This runs for every raw row, so it slices the path by byte offset. A regex search, or even
        indexing by character, costs as much as the rest of the scan.
        """
        offset = len(f"{self._folder.uri().rstrip('/')}/".encode()) + 1
        dir_name = substring(
            path.cast("binary"), offset, len(DAY_PREFIX) + DAY_LENGTH
        ).cast("string")
        date_str = substring(replace(dir_name, lit(DAY_PREFIX)), 1, DAY_LENGTH)
        parse_error = raise_error(
            concat(path, lit(" lies in no calendar day's folder"))
        )
        return coalesce(date_str.try_cast("date"), parse_error)
