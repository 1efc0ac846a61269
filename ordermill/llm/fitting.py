"""Size-bounded sampling of training data, and logistic regression fitting."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, xxhash64

_MAX_NEWTON_ITERATIONS = 50
_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 1024


def sample_by_hash(df: DataFrame, most: int, seed: int = 0) -> DataFrame:
    """Sample up to ``most`` rows by a hash of ``doc_id``, so the result is independent of partitioning and retries.

    Rows are prefiltered by a hash threshold, so the final sort and limit see about twice ``most`` at any input size.
    """
    id_hash = xxhash64("doc_id", lit(seed))
    fraction = (2 * most + 100) / max(df.count(), 1)
    return df.where(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(most)


def resolve_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``. Nulls are dropped, and conflicting labels resolve to 1."""
    valid_labels = labels.select(
        "doc_id", (col(column).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def linear_score(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute log-odds, summing per row so that identical rows get identical scores at any position in a batch."""
    return weights[0] + np.einsum("ij,j->i", features, weights[1:])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def log_odds_to_probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit the intercept and weights with L2 regularization towards ``prior``. Empty input returns the prior."""

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(labels), _ROW_BATCH_SIZE):
            batch_labels = labels[start : start + _ROW_BATCH_SIZE]
            yield np.column_stack(
                [np.ones(len(batch_labels)), features[start : start + _ROW_BATCH_SIZE]]
            ), batch_labels

    def compute_loss(weights: np.ndarray) -> float:
        margins = linear_score(features, weights)
        return np.sum(np.logaddexp(0, margins) - labels * margins) + ridge / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior.astype(np.float64)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        gradient = ridge * (weights - prior)
        hessian = ridge * np.eye(len(weights))
        for design_matrix, batch_labels in iter_batches():
            probabilities = sigmoid(design_matrix @ weights)
            gradient += design_matrix.T @ (probabilities - batch_labels)
            hessian += (
                design_matrix.T * (probabilities * (1 - probabilities))
            ) @ design_matrix
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        while (
            np.abs(step).max() > _TOLERANCE
            and compute_loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return weights
