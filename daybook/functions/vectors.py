"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, avg, col, lit, sqrt, zip_with


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product, which equals cosine similarity for unit vectors."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def length(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance."""
    return length(zip_with(left, right, lambda x, y: x - y))


def mean_vector(column: str, dimensions: int) -> Column:
    """Aggregate vectors into their element-wise mean."""
    return array(*[avg(col(column)[i]) for i in range(dimensions)])
