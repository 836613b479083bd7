"""NumPy operations on batches of sparse vectors, stored as a Series of feature ids and a Series of weights."""

import numpy as np
import pandas as pd

_FEATURE_BATCH_SIZE = 4096


def _to_coo(
    features: pd.Series, weights: pd.Series
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(features)), [len(ids) for ids in features])
    return rows, np.concatenate(features.tolist()), np.concatenate(weights.tolist())


def to_hashed_dense(
    features: pd.Series, weights: pd.Series, num_buckets: int
) -> np.ndarray:
    """Feature-hash each vector into a dense matrix row, adding each weight to column ``id mod num_buckets``."""
    rows, ids, values = _to_coo(features, weights)
    matrix = np.zeros((len(features), num_buckets), np.float32)
    np.add.at(matrix, (rows, ids % num_buckets), values)
    return matrix


def dot_products(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Compute exact pairwise dot products between the vectors in ``left`` and ``right``."""
    coo_batches = [
        (len(batch), *_to_coo(batch["features"], batch["weights"]))
        for batch in (left, right)
    ]
    common_ids = np.intersect1d(*[ids for _, _, ids, _ in coo_batches])
    products = np.zeros((len(left), len(right)))
    for start in range(0, len(common_ids), _FEATURE_BATCH_SIZE):
        columns = common_ids[start : start + _FEATURE_BATCH_SIZE]
        matrices = []
        for num_rows, rows, ids, values in coo_batches:
            mask = np.isin(ids, columns)
            matrices.append(np.zeros((num_rows, len(columns))))
            matrices[-1][rows[mask], np.searchsorted(columns, ids[mask])] = values[mask]
        products += matrices[0] @ matrices[1].T
    return products
