"""Shared classifier utilities: holdout splits, bounded label sampling and probability calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import sigmoid
from tallywave.sources.workspace import materialize


def held_out(folds: int, fold: int) -> Column:
    """Return a boolean column marking the rows in ``fold``, assigned by the CRC-32 of ``doc_id`` as a string."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def sample_labels(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return up to ``max_examples`` (``doc_id``, ``label``) rows that match a document, with a broadcast hint.

    Rows are sampled by a hash of ``doc_id``, so the result is deterministic. Labels other than 0 and 1 are skipped,
    and conflicting labels for a document resolve to 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    return F.broadcast(
        materialize(valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    )


def platt_scaling(
    raw_scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the slopes and intercept of a sigmoid that maps columns of raw scores to probabilities (Platt, 1999).

    Targets are smoothed, so small or perfectly separable samples give finite coefficients, and an empty sample gives
    a probability of 0.5. A higher score must never lower the probability, so columns with a negative slope are zeroed
    and the sigmoid is refitted.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.column_stack([raw_scores, np.ones(len(labels))])
    weights = np.zeros(features.shape[1])
    # Use a fixed bound on the Hessian to avoid the overshoot that Newton steps can cause on separable data.
    step_matrix = (
        np.linalg.inv(features.T @ features / 4 + 1e-6 * np.eye(len(weights)))
        @ features.T
    )
    for _ in range(2000):
        weights += step_matrix @ (targets - sigmoid(features @ weights))
    slopes = weights[:-1]
    return (
        platt_scaling(raw_scores * (slopes >= 0), labels)
        if (slopes < 0).any()
        else (slopes, float(weights[-1]))
    )
