"""Shingle sets and their circulant MinHash signatures.

The method is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).
"""

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallywave.llm.arrays import distinct, mix64
from tallywave.llm.words import NOT_SPACE, Words

UNIVERSE_SIZE = 2**20
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` space-separated words, as sorted 64-bit hashes."""
    hashes, offsets = Words(texts, NOT_SPACE).shingles(width)
    return [distinct(hashes[start:end]) for start, end in pairwise(offsets)]


@cache
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation of set elements and the permutation that is shifted for each signature value."""
    keys = mix64(np.arange(2 * UNIVERSE_SIZE, dtype=np.uint64)).reshape(
        2, UNIVERSE_SIZE
    )
    initial_permutation, ranks = np.argsort(keys).astype(np.int32)
    return initial_permutation, ranks


@cache
def _shifted_ranks(length: int) -> np.ndarray:
    """Return a zero-copy view in which row i holds the rank of element i under each circular shift."""
    return sliding_window_view(
        np.resize(permutations()[1], UNIVERSE_SIZE + length), length
    )


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Return each set's minimum rank under each of ``length`` shifts. Empty sets get ``UNIVERSE_SIZE`` throughout."""
    initial_permutation = permutations()[0]
    shifted = _shifted_ranks(length)
    result = np.full((len(sets), length), UNIVERSE_SIZE, np.int32)
    for signature, shingles in zip(result, sets):
        elements = initial_permutation[shingles % UNIVERSE_SIZE]
        for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifted[elements[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
    return result


def band_keys(sets: list[np.ndarray], num_bands: int, band_size: int) -> np.ndarray:
    """Return one signed 64-bit LSH key per set and band, hashed from the band index and its signature values."""
    bands = (
        signatures(sets, num_bands * band_size)
        .astype(np.uint64)
        .reshape(len(sets), num_bands, band_size)
    )
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for i in range(band_size):
        keys = mix64(keys + bands[:, :, i])
    return keys.view(np.int64)
