"""Copy stored rows into daily partitions, shuffling only when needed to avoid small files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_set, count, size, spark_partition_id

from daybook.session import changed_settings

# Below this average row count per file, merging small files justifies a shuffle.
MIN_ROWS_PER_FILE = 5_000

# Each task writes to this many partitions concurrently. Only the rows remaining once that limit is
# reached are sorted, which may spill.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
ROW_GROUP_BYTES = 16 << 20


def write_by_day(df: DataFrame, day_column: str, path: str) -> None:
    """Write ``df`` unchanged, partitioned by ``day_column``. The path must not exist yet.

    Raw events are several times larger in a shuffle or sort than in Parquet, so each task writes
    the rows it read, unless that would produce many small files. Checking for this takes an extra
    scan of the partition column, so ``df`` should be read directly from files.
    """
    if _is_fragmented(df, day_column):
        df = df.hint("rebalance", day_column)
    writer = df.write.partitionBy(day_column).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with changed_settings(df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        writer.parquet(path, compression="zstd")


def _is_fragmented(df: DataFrame, day_column: str) -> bool:
    """Return whether output files would be small and more numerous than with date-sorted input."""
    rows_per_file_df = df.groupBy(
        spark_partition_id().alias("task"), day_column
    ).count()
    has_excess_files = count("*") > F.max("task") + 1 + size(collect_set(day_column))
    return bool(
        rows_per_file_df.agg(
            has_excess_files & (avg("count") < MIN_ROWS_PER_FILE)
        ).first()[0]
    )
