"""Common aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def distinct_sketch(column: str, precision: int) -> Column:
    """Build a mergeable HyperLogLog sketch of a column, with ``2 ** precision`` registers.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return hll_sketch_agg(xxhash64(column), precision)
