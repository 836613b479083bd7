"""Test the factorisation machine against its mathematical definition, and quality scoring on held-out texts."""

from itertools import combinations

import numpy as np
import pytest

from tallywave.llm.arrays import SparseRows, counts_to_offsets
from tallywave.llm.factorisation import FactorisationMachine
from tallywave.llm.quality import (
    QualitySettings,
    document_quality,
    drop_low_quality_documents,
    fit_quality,
    score_quality,
)
from tallywave.llm.tables import load_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_pandas, assert_rows

DENSE_MATRIX = np.array(
    [[1.0, 0, 2, -1, 0], [0, 0, 0, 0, 0], [0, 3, 0, 0, 0], [0.5, 1, 1, 0, 2]]
)
SPARSE_ROWS = SparseRows(
    counts_to_offsets((DENSE_MATRIX != 0).sum(axis=1)),
    np.nonzero(DENSE_MATRIX)[1],
    DENSE_MATRIX[DENSE_MATRIX != 0],
)
PARAMETERS = np.random.default_rng(0).normal(scale=0.4, size=(4, 5))


def test_margins_match_explicit_pairwise_sum():
    weights, factors = PARAMETERS[0], PARAMETERS[1:].T
    pairs = list(combinations(range(5), 2))
    expected = [
        weights @ x + sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs)
        for x in DENSE_MATRIX
    ]
    assert FactorisationMachine(PARAMETERS).margins(SPARSE_ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0, 1])

    def log_loss(parameters: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * FactorisationMachine(parameters).margins(SPARSE_ROWS)
        ).mean()

    perturbations = 1e-6 * np.eye(20).reshape(20, 4, 5)
    expected = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS - delta)) / 2e-6
        for delta in perturbations
    ]
    assert FactorisationMachine(PARAMETERS).gradient(
        SPARSE_ROWS, labels
    ).ravel() == pytest.approx(expected, abs=1e-7)


def test_learns_interaction_between_words_and_metadata(spark):
    # The label depends on an XOR of text and section, which a linear model cannot represent.
    docs = spark.range(200).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'rise fall', 'goal kick') AS text",
        "if(id % 4 < 2, 'markets', NULL) AS section",
    )
    labels_df = spark.range(100).selectExpr(
        "id AS doc_id", "int(id % 4 IN (0, 3)) AS label"
    )
    scored_rows = collect_by_id(
        score_quality(
            docs, fit_quality(docs, labels_df, QualitySettings(metadata=("section",)))
        )
    )
    assert all(
        abs(row["score"] - (doc_id % 4 in (0, 3))) < 0.1
        for doc_id, row in scored_rows.items()
    )


def test_handles_edge_cases_and_long_text_with_low_quality_suffix(spark, rng):
    def generate_noisy_text(num_words: int) -> str:
        return generate_text(rng, num_words).upper().replace(" ", "!!! ")

    texts = [
        (
            generate_noisy_text(rng.randint(20, 900))
            if n % 3 == 0
            else generate_text(rng, rng.randint(20, 900))
        )
        for n in range(150)
    ]
    labels_df = spark.range(160).selectExpr(
        "id AS doc_id", "nullif(int(id % 3 > 0), id) AS label"
    )
    train_df = with_conflicting_columns(documents(spark, texts), "metadata", "draw")
    model = fit_quality(
        train_df.union(train_df), labels_df, QualitySettings(max_entries=30_000)
    )

    test_texts = [
        generate_text(rng, 40_000),
        f"{generate_text(rng, 3000)} {generate_noisy_text(40_000)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, test_texts), "score")
    scores = [
        row["score"]
        for _, row in sorted(collect_by_id(score_quality(docs, model)).items())
    ]
    assert (
        scores[0] > 0.7
        and scores[1] < 0.3
        and scores[2:5] == [0, 0, 0]
        and all(0 <= score <= 1 for score in scores)
    )
    filtered_df = drop_low_quality_documents(
        docs.union(docs).where("doc_id < 5"), model
    )
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "score", "text"), [(0, "extra", test_texts[0])] * 2
    )


def test_empty_training_set_rejects_only_texts_without_words(spark):
    docs = documents(spark, ["some words", None])
    model = fit_quality(docs, spark.sql("SELECT 0L AS doc_id, NULL AS label"))
    assert_rows(score_quality(docs, model), [(0, 0.5), (1, 0.0)])


def test_classifies_held_out_documents(spark, large_sample_dir):
    labels_df = load_corpus_table(spark, large_sample_dir, "labels")
    results = as_pandas(
        document_quality(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        results.predicted[results.quality == 1].mean() >= 0.99
        and results.predicted[results.quality == 0].mean() <= 0.03
    )
