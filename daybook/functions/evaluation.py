"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so it is evaluated once per row, however often it is used.

    Predicate pushdown inlines a regular column's expression into each pushed filter, and Spark
    evaluates it again for the rows that pass. A single-row generator is never inlined.
    """
    return explode(array(expr))
