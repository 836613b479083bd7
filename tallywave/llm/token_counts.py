"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

A delta is a row of signed counts: positive for an insert, negative for a delete, and one of each for an update. The
totals are plain sums, so each batch reads only its own deltas and the current totals, and never rescans the corpus.
"""

import hashlib
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.arrays import concat_ranges, row_sums
from tallywave.llm.batches import BATCH_BYTES, map_texts, matrix_to_list_array
from tallywave.llm.columns import column
from tallywave.llm.tokenizer import Tokenizer
from tallywave.llm.words import NOT_SPACE, byte_mask, utf8_buffer
from tallywave.sources.files import Files

KEYS = ["source", "lang", "tokenizer"]
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
# BPE merging takes quadratic time, so longer runs without whitespace are split into chunks of this many bytes.
MAX_CHUNK_SIZE = 2**15

_WHITESPACE_LAST_BYTES = byte_mask(
    bytes(
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    )
)
# Repeated words are tokenized once per slice, so larger slices save work.
_SLICE_BYTES = BATCH_BYTES


def count_tokens(
    docs: DataFrame,
    tokenizers: Sequence[Tokenizer],
    keep: tuple[str, ...] = ("doc_id", "source", "lang"),
) -> DataFrame:
    """Return the ``keep`` columns, ``tokenizer`` version and ``tokens`` count for each input row and tokenizer.

    Texts are never truncated. Null and empty texts have 0 tokens, and special tokens are encoded as ordinary text.
    Counts are exact, except that a run without whitespace can gain a few tokens per ``MAX_CHUNK_SIZE`` bytes.
    Duplicate rows are each counted, columns outside ``keep`` are dropped, and empty input returns no rows.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(list(tokenizers))

    def count_batch(texts: pa.Array) -> tuple:
        chunks, offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_pylist()
        totals = []
        for tokenizer in broadcast_tokenizers.value:
            token_counts = np.fromiter(
                map(len, map(tokenizer.encoding.encode_ordinary, unique_chunks)),
                np.int32,
                len(unique_chunks),
            )
            totals.append(
                row_sums(
                    token_counts[np.asarray(dict_encoded.indices)], offsets, np.int64
                )
            )
        return (matrix_to_list_array(np.column_stack(totals)),)

    keep = [name for name in keep if name.lower() not in ("tokenizer", "tokens")]
    counts_df = map_texts(
        docs, count_batch, "tokens array<long>", keep, slice_bytes=_SLICE_BYTES
    )
    counts_by_version = F.map_from_arrays(
        F.lit([tokenizer.version for tokenizer in tokenizers]), "tokens"
    )
    return counts_df.select(
        *map(column, keep), F.explode(counts_by_version).alias("tokenizer", "tokens")
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return the chunks with each text's offsets into them.

    Texts are split where whitespace follows non-whitespace, since no token spans that boundary. Chunks longer than
    ``MAX_CHUNK_SIZE`` are split further at UTF-8 character boundaries.
    """
    text_bytes, text_offsets = utf8_buffer(texts)
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = ~(
        NOT_SPACE[text_bytes[1:]] | _WHITESPACE_LAST_BYTES[text_bytes[:-1]]
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)

    oversized = np.flatnonzero(np.diff(chunk_offsets) > MAX_CHUNK_SIZE)
    num_splits = (
        chunk_offsets[oversized + 1] - chunk_offsets[oversized] - 1
    ) // MAX_CHUNK_SIZE
    split_offsets = chunk_offsets[oversized].repeat(
        num_splits
    ) + MAX_CHUNK_SIZE * concat_ranges(np.ones_like(num_splits), num_splits)
    while (is_continuation_byte := text_bytes[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation_byte
    chunk_offsets = np.insert(
        chunk_offsets, np.searchsorted(chunk_offsets, split_offsets), split_offsets
    )

    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(text_bytes)
    )
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


def insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas that add the given :func:`count_tokens` rows to the totals."""
    return counts_df.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas that subtract the given :func:`count_tokens` rows from the totals."""
    return counts_df.select(
        *KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens")
    )


def update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones, which may have a different source or language."""
    return delete_deltas(before_df).union(insert_deltas(after_df))


class TokenRollup:
    """Versioned token totals stored in a directory. Supports only one writer at a time.

    A commit writes the new totals to a new subdirectory, then creates an empty marker file whose name identifies the
    version, batch and subdirectory. Commits are atomic: a run that fails before writing the marker has no visible
    effect, and readers never see a partial batch.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._files = Files(spark)
        self._folder = base_dir

    def totals(self) -> DataFrame:
        """Return ``documents`` and ``tokens`` per source, language and tokenizer version. Null is a valid key."""
        markers = self._files.matches(
            f"{self._folder}/commits/{self._versions():012d}-*"
        )
        latest_paths = [
            f"{self._folder}/totals/{marker.rpartition('/')[2]}" for marker in markers
        ]
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(*latest_paths)

    def commit(self, deltas_df: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of deltas unless ``batch_id`` is already committed, and return whether it was applied.

        Can be passed to ``foreachBatch``. Duplicate rows are each counted, null counts are treated as 0, and empty
        batches are still committed. Keys whose totals are both 0 are removed. Sums are independent of batch order,
        so a delete that arrives before its insert leaves a negative total until the insert arrives.
        """
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        if self._files.count_matches(f"{self._folder}/commits/*-{batch_hash}-*"):
            return False
        commit_name = f"{self._versions() + 1:012d}-{batch_hash}-{uuid.uuid4().hex}"
        previous_df = self.totals()
        sum_exprs = [
            F.coalesce(F.sum(measure), F.lit(0)).alias(measure)
            for measure in ("documents", "tokens")
        ]
        updated_df = (
            previous_df.union(deltas_df.select(previous_df.columns))
            .groupBy(KEYS)
            .agg(*sum_exprs)
        )
        updated_df.where("documents <> 0 OR tokens <> 0").write.parquet(
            f"{self._folder}/totals/{commit_name}"
        )
        self._files.write_marker(f"{self._folder}/commits/{commit_name}")
        return True

    def _versions(self) -> int:
        return self._files.count_matches(f"{self._folder}/commits/*")
