"""Exact top-k search by inner product over sparse, non-negative vectors.

Every posting list is split at the same block boundaries, and each segment stores its maximum weight (Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These maxima give an upper bound on a block's scores.
A search scans blocks in descending order of that bound and stops when no remaining block can reach the k-th best score.
"""

import numpy as np

from tallywave.llm.arrays import (
    SparseRows,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

# Scores are rounded to this many digits, so that ties do not depend on summation order.
_DIGITS = 12


class BlockMaxIndex:
    """An inverted index over the rows of ``vectors``, whose column indices must be less than ``terms``."""

    def __init__(self, vectors: SparseRows, terms: int, block_size: int = 32):
        # Cluster rows by their highest-weighted term to keep the upper bounds of the other blocks low.
        top_terms = np.full(vectors.height, terms)
        non_empty = np.diff(vectors.bounds) > 0
        by_weight = np.lexsort(
            (-vectors.values, offsets_to_row_indices(vectors.bounds))
        )
        top_terms[non_empty] = vectors.columns[
            by_weight[vectors.bounds[:-1][non_empty]]
        ]
        self._rows = np.argsort(top_terms, kind="stable")
        self._block_size = block_size

        reordered = vectors.take(self._rows)
        by_term = np.argsort(reordered.columns, kind="stable")
        posting_terms = reordered.columns[by_term].astype(np.int64)
        self._weights = reordered.values[by_term]
        blocks, self._slots = np.divmod(
            offsets_to_row_indices(reordered.bounds)[by_term], block_size
        )

        segment_offsets = run_offsets(posting_terms << 32 | blocks)
        self._piece_starts = segment_offsets[:-1]
        self._piece_sizes = np.diff(segment_offsets)
        self._piece_blocks = blocks[self._piece_starts]
        self._piece_maxima = np.maximum.reduceat(self._weights, self._piece_starts)
        self._term_pieces = np.searchsorted(
            posting_terms[self._piece_starts], np.arange(terms + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows with positive scores, their scores, and the number of postings read.

        Ties are broken by the lower row index.
        """
        counts = self._term_pieces[terms + 1] - self._term_pieces[terms]
        segments = concat_ranges(self._term_pieces[terms], counts)
        query_weights = weights.repeat(counts)
        blocks = self._piece_blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._piece_maxima[segments])
        block_order = (-upper_bounds).argsort()
        block_ranks = block_order.argsort()[blocks]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        start = 0
        n_read = 0
        while start < len(block_order) and upper_bounds[block_order[start]] > threshold:
            end = 4 * start + 4
            in_batch = (block_ranks >= start) & (block_ranks < end)
            sizes = self._piece_sizes[segments[in_batch]]
            postings = concat_ranges(self._piece_starts[segments[in_batch]], sizes)
            bins = (block_ranks[in_batch] * self._block_size).repeat(
                sizes
            ) + self._slots[postings]
            batch_scores = np.bincount(
                bins, query_weights[in_batch].repeat(sizes) * self._weights[postings]
            )

            (hits,) = (batch_scores > threshold).nonzero()
            hit_ranks, hit_slots = np.divmod(hits, self._block_size)
            rows = np.concatenate(
                [
                    rows,
                    self._rows[block_order[hit_ranks] * self._block_size + hit_slots],
                ]
            )
            scores = np.concatenate([scores, batch_scores[hits].round(_DIGITS)])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            start = end
            n_read = n_read + len(postings)
            if len(top_k) == k:
                threshold = max(scores[-1] - 10**-_DIGITS, 0.0)
        return rows, scores, n_read
