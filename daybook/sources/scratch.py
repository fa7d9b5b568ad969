"""Temporary tables scoped to one run, the only tables whose old files the library deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.schemas import RAW_EVENTS
from daybook.session import new_workspace_path
from daybook.sources.layout import write_by_day
from daybook.sources.tables import DayPartitionedTable


class ScratchTable(DayPartitionedTable):
    """A day-partitioned table that generates a unique path, so it owns every file under it."""

    def __init__(self, spark: SparkSession, schema: StructType, day_column: str):
        super().__init__(spark, new_workspace_path(spark), schema, day_column)

    def purge(self) -> None:
        """Delete data not referenced by the current version, making older versions unreadable."""
        for folder in self.unused_folders():
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
                path, True
            ):
                raise OSError(f"could not remove {folder}")


class ScratchEvents(ScratchTable):
    """A scratch table of raw events. They are only copied and filtered, so writes avoid shuffles."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, RAW_EVENTS, "received_date")

    def _save(self, df: DataFrame, path: str) -> None:
        write_by_day(df, self.day_column, path)
