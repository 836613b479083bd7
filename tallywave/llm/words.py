"""Vectorized word tokenization and hashing, operating directly on Arrow's UTF-8 buffer."""

import copy
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallywave.llm.arrays import counts_to_offsets, mix64, concat_ranges

_WORD_BATCH_SIZE = 2**15


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~byte_mask(string.whitespace.encode())
# Letters and digits. All non-ASCII characters are treated as letters.
ALPHANUMERIC = byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words:
    """Tokenized texts, where a word is a maximal run of ``word_bytes`` with ASCII letters lowercased.

    The words of text i have indices from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        content, text_offsets = utf8_buffer(texts)
        in_word = word_bytes.take(content)
        continues_word = np.zeros(len(content) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        # Sliding-window view of the eight bytes at each offset as a little-endian uint64.
        self._octets = np.ndarray(
            len(content) + 1, "<u8", content.tobytes().lower() + bytes(8), strides=(1,)
        )

    def runs(self) -> Iterator["Words"]:
        """Yield bounded batches of words over the same texts, to limit memory use in per-word operations."""
        for offset in range(0, len(self.starts) + 1, _WORD_BATCH_SIZE):
            batch = copy.copy(self)
            word_slice = slice(offset, offset + _WORD_BATCH_SIZE)
            batch.starts, batch.lengths = (
                self.starts[word_slice],
                self.lengths[word_slice],
            )
            batch.bounds = (self.bounds - offset).clip(0, len(batch.starts))
            yield batch

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        return np.concatenate(
            [batch._hash_spans(batch.starts, batch.lengths) for batch in self.runs()]
        )

    def stems(self, min_bytes: int, max_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each proper prefix in the length range, hashed as a standalone word."""
        counts = (np.minimum(self.lengths - 1, max_bytes) - min_bytes + 1).clip(0)
        word_idx = np.arange(len(counts)).repeat(counts)
        return word_idx, self._hash_spans(
            self.starts[word_idx],
            concat_ranges(np.full_like(counts, min_bytes), counts),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        word_hashes = self.hashes()
        word_counts = np.diff(self.bounds)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        text_lengths = word_counts.repeat(shingle_counts)
        hashes = word_hashes[starts]
        for step in range(1, width):
            hashes = np.where(
                step < text_lengths,
                mix64(hashes) + word_hashes.take(starts + step, mode="clip"),
                hashes,
            )
        return hashes, counts_to_offsets(shingle_counts)

    def _hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span by summing the hashes of its 8-byte blocks, each mixed with the remaining byte count."""
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
        remaining = (lengths.repeat(block_counts) - block_offsets).astype(np.uint64)
        blocks = self._octets[starts.repeat(block_counts) + block_offsets] << 8 * (
            8 - np.minimum(remaining, 8)
        )
        return np.diff(
            np.append(np.uint64(0), mix64(blocks ^ mix64(remaining)).cumsum())[
                counts_to_offsets(block_counts)
            ]
        )
