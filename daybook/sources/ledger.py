"""A merge-on-read table that supports row-level updates without rewriting unchanged rows."""

from collections.abc import Container
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from daybook.days import ALL_DAYS
from daybook.schemas import INT, columns
from daybook.sources.tables import DayPartitionedTable, Progress


class Ledger:
    """Distinct rows stored as changelog ``entries``: inserts (``sign`` 1) and retractions (-1)."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day_column: str
    ):
        self.schema = schema
        self.entries = DayPartitionedTable(
            spark, path, columns(schema, sign=INT), day_column
        )

    def read(
        self, days: Container[date] = ALL_DAYS, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows for ``days``, optionally filtered by a semi join with ``keys``."""
        entries_df = self.entries.read(days)
        if keys is not None:
            entries_df = entries_df.join(keys, keys.columns, "left_semi")
        return self._net(entries_df).drop("sign")

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Atomically retract the rows in ``old_df`` and insert those in ``new_df``."""
        self.entries.replace_days(
            (), self._signed(old_df, -1).union(self._signed(new_df, 1)), progress
        )

    def compact(self) -> None:
        """Compact partitions with too many writes, dropping entries that cancel out."""
        self.entries.compact(self._net)

    def _net(self, entries_df: DataFrame) -> DataFrame:
        net_df = entries_df.groupBy(*self.schema.names).agg(F.sum("sign").alias("sign"))
        return net_df.where(col("sign") > 0)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        return df.select(*self.schema.names, lit(sign).alias("sign"))
