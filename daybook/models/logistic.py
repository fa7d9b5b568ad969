"""Logistic regression with scoring implemented as a native column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from daybook.session import materialize


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[Column]
) -> Column:
    """Fit a model for boolean ``label_col`` and return a probability expression over ``feature_cols``.

    Rows with the same features and label are aggregated into one weighted example. If either class
    is missing, no classifier can be fitted and the smoothed positive rate is returned instead.
    """
    label = col(label_col).cast("double").alias("label")
    input_cols = {
        f"x{i}": feature.cast("double") for i, feature in enumerate(feature_cols)
    }
    examples = materialize(
        train_df.withColumns(input_cols).groupBy(label, *input_cols).count()
    )
    class_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    estimator = LogisticRegression(regParam=0.001, tol=1e-4, weightCol="count")
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(array(*input_cols)))
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, feature_cols)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
