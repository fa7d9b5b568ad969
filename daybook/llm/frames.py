"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from daybook.llm.arrays import slice_bounds
from daybook.session import new_workspace_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def content(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, for use as a join or grouping key."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``.

    Duplicate texts with different ids get different keys, so they do not create a hot key.
    """
    return struct(col("doc_id").alias("doc_id"), digest(content()).alias("digest"))


def nest_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with added ``columns``."""
    added_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(struct("*").alias("row"), *added_cols)


def unnest_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_cols``, replacing columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in input_cols], *output_cols
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a text column."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[bounds]) for bounds in slice_bounds(texts)])

    # Mark as nondeterministic, or Spark would push down filters on the result and run the UDF twice.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back, so the data survives executor loss.

    Upstream shuffle files are never read again, so Spark can clean them up immediately.
    """
    spark = df.sparkSession
    path = new_workspace_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", 32 << 20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def with_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``, ordered by ``order_cols``, which must have no ties.

    Rows are summed within range partitions, so only the per-partition totals go to a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("_range")) - col("total")
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_cols)
    ) - col(value_col)
    with_offsets = partitioned.join(
        totals.select("_range", partition_offset.alias("_base")), "_range"
    )
    return with_offsets.select(
        *df.columns, (col("_base") + local_sum).alias(output_col)
    )
