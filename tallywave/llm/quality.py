"""Document quality classifier using a factorisation machine over hashed words, text statistics and metadata."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallywave.llm.arrays import SparseRows, offsets_to_row_indices, row_sums, sigmoid
from tallywave.llm.batches import (
    ID_ONLY,
    filter_documents,
    flatten_list_array,
    to_list_array,
    map_texts,
    matrix_to_list_array,
)
from tallywave.llm.factorisation import FactorisationMachine
from tallywave.llm.supervision import held_out, sample_labels
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.words import ALPHANUMERIC, Words, byte_mask, utf8_buffer
from tallywave.sources.workspace import materialize

MIN_SCORE = 0.3

# The fraction of a text's bytes in each of these classes is used as a text statistic.
_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    _PROSE_PUNCTUATION,
    "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION))),
)
_BYTE_CLASS_TABLE = sum(
    class_id * byte_mask(chars.encode())
    for class_id, chars in enumerate(_BYTE_CLASSES, 1)
)
_NOT_NEWLINE = ~byte_mask(b"\n")
# One ratio per byte class, plus word count, mean word length, and the distinct word, shingle and line ratios.
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
# Clip standardised statistics so that a single outlier cannot dominate a document's score.
_MAX_Z_SCORE = 4
# Statistics generalise to unseen texts better than individual words, so they are regularised less.
_STATISTIC_PENALTY, _WORD_PENALTY = 1e-4, 1e-3


@dataclass(frozen=True)
class QualitySettings:
    """Feature and training settings for the quality classifier.

    Words and the values of the ``metadata`` expressions are hashed into ``buckets`` features, each with ``rank``
    latent factors. Training runs in a single process for ``steps`` mini-batches, on at most ``max_examples`` labelled
    documents with at most ``max_entries`` non-zero features in total.
    """

    metadata: tuple[str, ...] = ()
    buckets: int = 2**14
    rank: int = 4
    steps: int = 300
    max_examples: int = 10_000
    max_entries: int = 5_000_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, with the mean (``centre``) and scale (``spread``) of its text statistics."""

    settings: QualitySettings
    centre: np.ndarray
    spread: np.ndarray
    machine: FactorisationMachine


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train on a sample of the documents that ``labels`` (``doc_id``, ``label``) marks as high (1) or low (0) quality.

    Null labels and labels with no matching document are skipped, and documents are deduplicated by ``doc_id``. With
    no training examples, the model predicts 0.5 for every text that contains words.
    """

    def featurise_batch(texts: pa.Array, metadata: pa.Array) -> tuple:
        statistics, hashed = _extract_features(texts, metadata, settings.buckets)
        buckets, weights = (
            to_list_array(values, hashed.bounds)
            for values in (hashed.columns, hashed.values)
        )
        return matrix_to_list_array(statistics), buckets, weights

    input_df = docs.select(
        "doc_id", "text", _metadata_hashes(docs, settings).alias("metadata")
    )
    sample_df = input_df.join(
        sample_labels(docs, labels, settings.max_examples), "doc_id"
    )
    schema = "statistics array<double>, buckets array<int>, weights array<double>"
    features_df = map_texts(
        sample_df, featurise_batch, schema, ["doc_id", "label"], [F.col("metadata")]
    )
    model = _fit_examples(
        _collect_bounded_sample(
            features_df.dropDuplicates(["doc_id"]), settings.max_entries
        ),
        settings,
    )
    # Release the training data's memory, which Arrow would otherwise retain for the rest of the job.
    pa.default_memory_pool().release_unused()
    return model


def _fit_examples(examples: pa.Table, settings: QualitySettings) -> QualityModel:
    statistics = flatten_list_array(examples["statistics"])[0].reshape(
        -1, _NUM_STATISTICS
    )
    mean, scale = (
        (statistics.mean(axis=0), statistics.std(axis=0) + 0.01)
        if len(examples)
        else (0.0, 1.0)
    )
    buckets, offsets = flatten_list_array(examples["buckets"])
    features = _assemble_features(
        (statistics - mean) / scale,
        SparseRows(offsets, buckets, flatten_list_array(examples["weights"])[0]),
    )
    penalties = np.repeat(
        [0, _STATISTIC_PENALTY, _WORD_PENALTY], [1, _NUM_STATISTICS, settings.buckets]
    )
    machine = FactorisationMachine.fit(
        features,
        np.asarray(examples["label"]),
        penalties,
        settings.rank,
        settings.steps,
    )
    return QualityModel(settings, mean, scale, machine)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ID_ONLY
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the probability that its text is high quality.

    Texts are never truncated. Null texts and texts with no words score 0. Null metadata is treated as its own value.
    Identical rows get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> tuple:
        local_model = broadcast_model.value
        statistics, hashed = _extract_features(
            texts, metadata, local_model.settings.buckets
        )
        margins = local_model.machine.margins(
            _assemble_features(
                (statistics - local_model.centre) / local_model.spread, hashed
            )
        )
        return (sigmoid(margins) * (statistics[:, 0] > 0),)

    return map_texts(
        docs,
        score_batch,
        "score double",
        keep,
        [_metadata_hashes(docs, model.settings)],
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return filter_documents(
        docs, partial(score_quality, model=model), F.col("score") >= min_score
    )


def _metadata_hashes(docs: DataFrame, settings: QualitySettings) -> Column:
    """Return an array column of hashed metadata values. Numeric values are first binned by order of magnitude."""

    def to_feature_column(expression: str) -> Column:
        is_numeric = isinstance(
            docs.selectExpr(expression).schema[0].dataType, NumericType
        )
        return F.rint(F.asinh(F.expr(expression))) if is_numeric else F.expr(expression)

    return F.array(
        *(
            F.xxhash64(F.lit(expr), to_feature_column(expr))
            for expr in settings.metadata
        )
    ).cast("array<long>")


def _extract_features(
    texts: pa.Array, metadata: pa.Array, num_buckets: int
) -> tuple[np.ndarray, SparseRows]:
    """Return the text statistics and hashed features. The first statistic is 0 only for texts with no words.

    Each word is weighted by the square root of its relative frequency, so the margin does not scale with text length.
    """
    words = Words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    counts = SparseRows.counting(
        offsets_to_row_indices(words.bounds),
        (hashes % num_buckets).view(np.int64),
        len(texts),
    )
    word_features = counts._replace(
        values=np.sqrt(
            counts.values / word_counts[offsets_to_row_indices(counts.bounds)]
        )
    )
    metadata_buckets = (flatten_list_array(metadata)[0] % num_buckets).reshape(
        len(texts), -1
    )

    lines = Words(texts, _NOT_NEWLINE)
    statistics = [
        np.log1p(word_counts),
        np.log1p(row_sums(words.lengths, words.bounds) / np.maximum(word_counts, 1)),
        _distinct_ratio(hashes, words.bounds),
        _distinct_ratio(*words.shingles(3)),
        _distinct_ratio(lines.hashes(), lines.bounds),
        *_byte_class_ratios(texts),
    ]
    return np.column_stack(statistics), _prepend_entries(
        metadata_buckets, np.ones(metadata_buckets.shape), word_features
    )


def _distinct_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the ratio of distinct values to total values in each row."""
    counts = SparseRows.counting(
        offsets_to_row_indices(offsets), (hashes >> 32).view(np.int64), len(offsets) - 1
    )
    return np.diff(counts.bounds) / np.maximum(np.diff(offsets), 1)


def _byte_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    text_bytes, offsets = utf8_buffer(texts)
    class_ids = _BYTE_CLASS_TABLE.astype(np.uint8).take(text_bytes)
    lengths = np.maximum(np.diff(offsets), 1)
    return [
        row_sums(class_ids == class_id, offsets, np.int32) / lengths
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]


def _prepend_entries(
    columns: np.ndarray, values: np.ndarray, rows: SparseRows
) -> SparseRows:
    """Prepend a fixed number of entries to each sparse row, given as matrices of column indices and values."""
    insert_positions = rows.bounds[:-1].repeat(columns.shape[1])
    return SparseRows(
        rows.bounds + columns.shape[1] * np.arange(len(rows.bounds)),
        np.insert(rows.columns, insert_positions, columns.ravel()),
        np.insert(rows.values, insert_positions, values.ravel()),
    )


def _assemble_features(z_scores: np.ndarray, hashed: SparseRows) -> SparseRows:
    """Build the model input from a bias term, the clipped standardised statistics and the hashed features."""
    dense = np.insert(z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE), 0, 1, axis=1)
    columns = np.broadcast_to(np.arange(dense.shape[1]), dense.shape)
    return _prepend_entries(
        columns, dense, hashed._replace(columns=hashed.columns + dense.shape[1])
    )


def _collect_bounded_sample(features_df: DataFrame, max_entries: int) -> pa.Table:
    """Collect examples in deterministic pseudo-random order, up to ``max_entries`` hashed features in total."""
    materialized_df = materialize(features_df.withColumn("draw", F.xxhash64("doc_id")))
    entry_counts = (
        materialized_df.select("draw", F.size("buckets").alias("entries"))
        .toArrow()
        .sort_by("draw")
    )
    excluded_hashes = np.asarray(entry_counts["draw"])[
        np.cumsum(entry_counts["entries"]) > max_entries
    ]
    sample_df = (
        materialized_df.where(F.col("draw") < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else materialized_df
    )
    return sample_df.toArrow().sort_by("draw")


def fit_on_labelled_documents(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on four of the five folds of quality labels in ``data_dir``, using document length as metadata."""
    labels = load_corpus_table(spark, data_dir, "labels").where(
        ~held_out(folds=5, fold=0)
    )
    docs = load_corpus_table(spark, data_dir, "documents")
    settings = QualitySettings(metadata=("coalesce(n_chars, length(text))",))
    return fit_quality(docs, labels.selectExpr("doc_id", "quality AS label"), settings)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, training on four of five folds and predicting 1 when the score is >= 0.3."""
    scored_df = score_quality(
        load_corpus_table(spark, data_dir, "documents"),
        fit_on_labelled_documents(spark, data_dir),
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out(folds=5, fold=0), "score", predicted)
