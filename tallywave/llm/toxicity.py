"""Toxicity classifier using k-nearest neighbours (k-NN) with exact TF-IDF cosine similarity.

Terms are words and word prefixes, which act as language-independent stems. Without feature selection, the nearest
example is the one on the same topic, regardless of tone. So, as is usual for k-NN text classifiers (Yang and Pedersen,
1997), the vocabulary is limited to terms associated with the toxic label, using a cross-validated threshold.
Document frequencies come from the whole corpus. Neighbour votes are distance-weighted, and the score is calibrated on
out-of-fold votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.arrays import (
    SparseRows,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    sigmoid,
)
from tallywave.llm.batches import (
    ID_ONLY,
    flatten_list_array,
    to_list_array,
    map_texts,
    matrix_to_list_array,
)
from tallywave.llm.block_max import BlockMaxIndex
from tallywave.llm.minhash import shingle_sets, signatures
from tallywave.llm.supervision import held_out, platt_scaling, sample_labels
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.words import ALPHANUMERIC, Words
from tallywave.sources.workspace import materialize

_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# Candidate log-likelihood ratio (G statistic) thresholds for term selection. Cross-validation picks one.
_ASSOCIATION_THRESHOLDS = (8.0, 12.0, 18.0, 27.0, 40.0)
# The odds of toxicity among examples containing a term must exceed the overall odds by this factor.
_MIN_ODDS_RATIO = 4
_FOLDS = 5
_TRIALS_PER_FOLD = 1000
_SIGNATURE_LENGTH = 16
_EVIDENCE_TYPE = "array<struct<doc_id: long, label: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """``neighbours`` is the k in k-NN. The other settings cap model size, as it is fit on the driver and broadcast."""

    neighbours: int = 10
    max_examples: int = 20_000
    max_terms: int = 50_000
    max_postings: int = 2_000_000


class KnnIndex:
    """A block-max index of labelled examples as L2-normalised TF-IDF vectors. Terms whose ``idf`` is 0 are excluded."""

    def __init__(
        self, counts: SparseRows, labels: np.ndarray, idf: np.ndarray, neighbours: int
    ):
        self.labels = labels
        self.idf = idf
        self.neighbours = neighbours
        self._index = BlockMaxIndex(self.vectors(counts), len(idf))

    def vectors(self, counts: SparseRows) -> SparseRows:
        counts = counts.where(self.idf[counts.columns] > 0)
        weights = (1 + np.log(counts.values)) * self.idf[counts.columns]
        return counts._replace(
            values=weights
            / np.sqrt(row_sums(weights**2, counts.bounds))[
                offsets_to_row_indices(counts.bounds)
            ]
        )

    def nearest(self, counts: SparseRows) -> SparseRows:
        """Return the nearest examples and their cosine similarities for each row of term counts, nearest first."""
        queries = self.vectors(counts)
        neighbour_counts = np.zeros(queries.height, np.int64)
        neighbour_indices = [np.empty(0, np.int64)]
        similarities = [np.empty(0)]
        for row, (start, end) in enumerate(pairwise(queries.bounds)):
            if start < end:
                term_ids = queries.columns[start:end]
                weights = queries.values[start:end]
                indices, scores, _ = self._index.search(
                    term_ids, weights, self.neighbours
                )
                neighbour_counts[row] = len(indices)
                neighbour_indices.append(indices)
                similarities.append(scores)
        return SparseRows(
            counts_to_offsets(neighbour_counts),
            np.concatenate(neighbour_indices),
            np.concatenate(similarities),
        )

    def vote(
        self, counts: SparseRows, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, SparseRows]:
        """Return two raw scores and the nearest neighbours for each text, given its term counts and length in terms.

        The first score is the weighted fraction of toxic votes. Weights fall from 1 for identical vectors to 0 for
        orthogonal ones, and 0.25 is added to the denominator so that a few distant neighbours cannot decide the
        result. Cosine similarity cannot distinguish one ambiguous word from sustained abuse, so the second score
        scales the first by the square root of the text's vocabulary term density.
        """
        nearest = self.nearest(counts)
        weights = 1 - np.sqrt(np.maximum(1 - nearest.values, 0))
        toxic_weight = row_sums(weights * self.labels[nearest.columns], nearest.bounds)
        toxic_fraction = toxic_weight / (row_sums(weights, nearest.bounds) + 0.25)
        density = row_sums(
            counts.values * (self.idf[counts.columns] > 0), counts.bounds
        ) / np.maximum(doc_lengths, 1)
        return (
            np.column_stack([toxic_fraction, toxic_fraction * np.sqrt(density)]),
            nearest,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The hashed ``vocabulary``, training example ids, k-NN index (``electorate``) and Platt scaling coefficients."""

    vocabulary: np.ndarray
    example_ids: np.ndarray
    electorate: KnnIndex
    slopes: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on a sample of the documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    Null labels and labels with no matching document are skipped. Near-duplicates with the same label count once;
    otherwise a heavily duplicated text would make all its words look toxic. With no training examples, the model
    predicts 0.5 for every text.
    """
    sampled_labels = sample_labels(docs, labels, settings.max_examples)
    sample_df = _deduplicate_examples(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    vocabulary = _select_candidate_terms(sample_df, settings)
    examples = (
        _term_counts(sample_df, vocabulary, ["doc_id", "label"])
        .toArrow()
        .sort_by("doc_id")
    )
    term_ids, offsets = flatten_list_array(examples["terms"])
    counts = SparseRows(offsets, term_ids, flatten_list_array(examples["counts"])[0])
    example_labels = np.asarray(examples["label"])
    doc_lengths = np.asarray(examples["total"])
    idf = _inverse_document_frequencies(docs, vocabulary)

    def build_index(rows: np.ndarray, min_association: float) -> KnnIndex:
        term_mask = (
            _association_scores(counts.take(rows), example_labels[rows], len(idf))
            >= min_association
        )
        return KnnIndex(
            counts.take(rows),
            example_labels[rows],
            idf * term_mask,
            settings.neighbours,
        )

    def cross_validate(
        min_association: float,
    ) -> tuple[float, tuple[np.ndarray, float]]:
        """Return the total squared error of the calibrated out-of-fold scores, and the calibration coefficients."""
        val_scores, val_labels = [], []
        for fold in np.array_split(
            np.random.default_rng(0).permutation(len(example_labels)), _FOLDS
        ):
            train_rows = np.setdiff1d(np.arange(len(example_labels)), fold)
            val_rows = fold[:_TRIALS_PER_FOLD]
            val_scores.append(
                build_index(train_rows, min_association).vote(
                    counts.take(val_rows), doc_lengths[val_rows]
                )[0]
            )
            val_labels.append(example_labels[val_rows])
        val_scores = np.concatenate(val_scores)
        val_labels = np.concatenate(val_labels)
        slopes, intercept = platt_scaling(val_scores, val_labels)
        return ((sigmoid(val_scores @ slopes + intercept) - val_labels) ** 2).sum(), (
            slopes,
            intercept,
        )

    errors, calibrations = zip(*map(cross_validate, _ASSOCIATION_THRESHOLDS))
    # Pick the strictest threshold within one misclassification of the best error, as it has the fewest spurious terms.
    threshold_idx = np.flatnonzero(np.array(errors) <= min(errors) + 1)[-1]
    knn_index = build_index(
        np.arange(len(example_labels)), _ASSOCIATION_THRESHOLDS[threshold_idx]
    )
    return ToxicityModel(
        vocabulary,
        np.asarray(examples["doc_id"], np.int64),
        knn_index,
        *calibrations[threshold_idx],
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ID_ONLY
) -> DataFrame:
    """Return each row's ``keep`` columns, ``score`` (the probability that its full text is toxic) and ``evidence``.

    ``evidence`` lists the neighbouring examples, nearest first, with ties broken by the smaller id. Texts that are
    null, empty or contain no vocabulary terms get empty evidence and the baseline score learned in calibration.
    Identical rows get identical scores, columns outside ``keep`` are dropped, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple:
        local_model = broadcast_model.value
        raw_scores, nearest = local_model.electorate.vote(
            *count_terms(texts, local_model.vocabulary)
        )
        evidence = pa.StructArray.from_arrays(
            [
                local_model.example_ids[nearest.columns],
                local_model.electorate.labels[nearest.columns],
                nearest.values,
            ],
            ["doc_id", "label", "similarity"],
        )
        return sigmoid(
            raw_scores @ local_model.slopes + local_model.intercept
        ), to_list_array(evidence, nearest.bounds)

    return map_texts(
        docs, score_batch, f"score double, evidence {_EVIDENCE_TYPE}", keep
    )


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, hashes) for all words and stems. Stems hash differently from identical words."""
    for words in Words(texts, ALPHANUMERIC).runs():
        row_indices = offsets_to_row_indices(words.bounds)
        word_indices, stem_hashes = words.stems(_SHORTEST_STEM, _LONGEST_STEM)
        yield np.append(row_indices, row_indices[word_indices]), np.append(
            words.hashes(), ~stem_hashes
        ).view(np.int64)


def count_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's vocabulary term counts and its total term count, including out-of-vocabulary terms."""
    vocabulary_index = pd.Index(vocabulary)
    matched_rows = []
    matched_terms = []
    doc_lengths = 0
    for row_indices, hashes in _iter_term_hashes(texts):
        term_ids = vocabulary_index.get_indexer(hashes)
        matched_rows.append(row_indices[term_ids >= 0])
        matched_terms.append(term_ids[term_ids >= 0])
        doc_lengths += np.bincount(row_indices, minlength=len(texts))
    return (
        SparseRows.counting(
            np.concatenate(matched_rows), np.concatenate(matched_terms), len(texts)
        ),
        doc_lengths,
    )


def _term_counts(docs: DataFrame, vocabulary: np.ndarray, keep: list[str]) -> DataFrame:
    def count_batch(texts: pa.Array) -> tuple:
        counts, doc_lengths = count_terms(texts, vocabulary)
        return (
            to_list_array(counts.columns, counts.bounds),
            to_list_array(counts.values, counts.bounds),
            doc_lengths,
        )

    return map_texts(
        docs, count_batch, "terms array<long>, counts array<long>, total long", keep
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Drop examples that share at least half of their MinHash bands with earlier examples of the same label."""

    def compute_signatures(texts: pa.Array) -> tuple:
        return (
            matrix_to_list_array(signatures(shingle_sets(texts, 5), _SIGNATURE_LENGTH)),
        )

    sample_df = materialize(sample_df.dropDuplicates(["doc_id"]))
    signature_table = (
        map_texts(
            sample_df, compute_signatures, "signature array<int>", ["doc_id", "label"]
        )
        .toArrow()
        .sort_by("doc_id")
    )
    minhashes = (
        flatten_list_array(signature_table["signature"])[0]
        .reshape(-1, _SIGNATURE_LENGTH // 2, 2)
        .astype(np.int64)
    )
    bands = (minhashes[:, :, 0] << 32 | minhashes[:, :, 1]) * 2 + np.asarray(
        signature_table["label"]
    )[:, None]
    first_seen_counts = np.zeros(len(signature_table), np.int64)
    for band in bands.T:
        first_seen_counts[np.unique(band, return_index=True)[1]] += 1
    deduplicated_ids = signature_table.select(["doc_id"]).filter(
        2 * first_seen_counts > bands.shape[1]
    )
    return sample_df.join(
        F.broadcast(sample_df.sparkSession.createDataFrame(deduplicated_ids)),
        "doc_id",
        "left_semi",
    )


def _select_candidate_terms(
    sample_df: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Select the terms most associated with toxicity by Pearson's statistic, within the model's size limits."""

    def extract_distinct_terms(texts: pa.Array) -> tuple:
        row_indices, hashes = map(np.concatenate, zip(*_iter_term_hashes(texts)))
        dict_encoded = pc.dictionary_encode(hashes)
        counts = SparseRows.counting(
            row_indices, np.asarray(dict_encoded.indices), len(texts)
        )
        return (
            to_list_array(
                np.asarray(dict_encoded.dictionary)[counts.columns], counts.bounds
            ),
        )

    (base_rate,) = sample_df.selectExpr(
        "(coalesce(sum(label), 0) + 1) / (count(*) + 2)"
    ).first()
    doc_terms_df = map_texts(
        sample_df, extract_distinct_terms, "terms array<long>", ["label"]
    )
    postings_df = doc_terms_df.selectExpr("label", "explode(terms) AS term")
    term_stats_df = postings_df.groupBy("term").agg(
        F.count("*").alias("holders"), F.sum("label").alias("toxic")
    )
    toxic_freq = F.col("toxic")
    doc_freq = F.col("holders")
    candidates_df = term_stats_df.where(
        (toxic_freq > 1)
        & (
            toxic_freq * (1 - base_rate)
            > _MIN_ODDS_RATIO * base_rate * (doc_freq - toxic_freq)
        )
    )
    association = (toxic_freq - base_rate * doc_freq) / F.sqrt(doc_freq)
    top_terms = (
        candidates_df.orderBy(association.desc(), "term")
        .limit(settings.max_terms)
        .toArrow()
    )
    return np.asarray(top_terms["term"])[
        np.cumsum(top_terms["holders"]) <= settings.max_postings
    ]


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    # Append a sentinel term to every document to get the total document count in the same pass.
    postings_df = _term_counts(docs, vocabulary, []).selectExpr(
        f"explode(array_append(terms, {len(vocabulary)}L)) term"
    )
    freq_table = postings_df.groupBy("term").count().toArrow()
    doc_freq = np.bincount(
        np.asarray(freq_table["term"]),
        np.asarray(freq_table["count"]),
        len(vocabulary) + 1,
    )
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _association_scores(
    counts: SparseRows, labels: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return each term's G statistic against the toxic base rate, or 0 if its odds ratio is too low."""
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    doc_freq = np.bincount(counts.columns, minlength=num_terms)
    toxic_freq = np.bincount(
        counts.columns, labels[offsets_to_row_indices(counts.bounds)], num_terms
    )
    observed = np.stack([toxic_freq, doc_freq - toxic_freq])
    expected = np.outer([base_rate, 1 - base_rate], np.maximum(doc_freq, 1))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return g_statistic * (
        observed[0] * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * observed[1]
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, training on two of three folds and predicting 1 when the score is >= 0.7."""
    docs = load_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=3, fold=1)
    labels = (
        load_corpus_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored_df.select(
        "doc_id",
        is_held_out,
        "score",
        F.expr("int(score >= 0.7) AS predicted"),
        "evidence",
    )
