"""Shared classifier utilities: bounded sampling of labelled documents and logistic regression."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, first, xxhash64

from daybook.llm.frames import content, digest, materialize

NEWTON_STEPS = 50


def sample_labelled_docs(
    docs: DataFrame, labels_df: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts with a 0/1 ``label`` and a unique ``example`` id.

    Selects the labelled ids with the lowest hashes, so the sample is deterministic. Null ids and
    null labels are dropped, and conflicting labels resolve to 1.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    resolved_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sampled_labels_df = resolved_labels_df.orderBy(xxhash64("doc_id")).limit(
        sample_size
    )
    texts_df = docs.select("doc_id", content().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    example_id = xxhash64(digest(col("text"))).alias("example")
    examples_df = materialize(
        texts_df.groupBy(example_id).agg(
            first("text").alias("text"), F.max("label").alias("label")
        )
    )
    # One doc_id can map to many texts, so apply the limit to the texts as well.
    (max_example_id,) = (
        examples_df.orderBy("example").limit(sample_size).agg(F.max("example")).first()
    )
    return examples_df.where(col("example") <= max_example_id)


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a 2D NumPy array."""
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model and the positive label rate of its training data."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, prior: float) -> "Logistic":
        """Fit using Newton's method, with a unit ridge penalty on the standardised features.

        Adds a pseudo-observation at the feature mean with label ``prior``. This keeps the fit
        finite when all labels are the same, and makes the model predict ``prior`` for an empty
        training set.
        """
        n_samples = max(len(labels), 1)
        mean = features.sum(axis=0) / n_samples
        scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_samples)
        scale[scale < 1e-9] = np.inf
        design_matrix = np.c_[
            (np.vstack([features, mean]) - mean) / scale, np.ones(len(labels) + 1)
        ]
        targets = np.append(labels, prior)
        ridge = np.append(np.ones(len(scale)), 1e-9)

        def loss(weights: np.ndarray) -> float:
            return _log_loss(design_matrix @ weights, targets) + ridge @ weights**2 / 2

        weights = np.zeros(len(ridge))
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(design_matrix @ weights)
            hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.diag(
                ridge
            )
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets) + ridge * weights
            )
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-7:
                break
        coefficients = weights[:-1] / scale
        return cls(
            coefficients,
            float(weights[-1] - coefficients @ mean),
            float(targets.mean()),
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of ``features``."""
        return (features * self.weights).sum(axis=1) + self.intercept

    def loss(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the negative log-likelihood of ``labels``."""
        return _log_loss(self.log_odds(features), labels)


def _log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float((np.logaddexp(0, log_odds) - labels * log_odds).sum())
