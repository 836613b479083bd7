"""Test block-max search against brute force, and toxicity scoring on held-out texts. The toxic words are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallywave.llm.arrays import SparseRows, counts_to_offsets
from tallywave.llm.block_max import BlockMaxIndex
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.toxicity import (
    ToxicitySettings,
    document_toxicity,
    fit_toxicity,
    score_toxicity,
)
from tallywave.llm.words import ALPHANUMERIC, Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_pandas, assert_rows

TOXIC_WORDS = ["zorf", "grax", "vunk", "plix", "wug"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        counts_to_offsets((matrix > 0).sum(axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    )


def generate_toxicity_texts(rng, count: int) -> list[str]:
    """Generate random texts, appending toxic words to every fourth one."""
    return [
        " ".join(
            [generate_text(rng, 60), *rng.choices(TOXIC_WORDS, k=3 * (n % 4 == 0))]
        )
        for n in range(count)
    ]


def create_labels_df(spark, count: int):
    return spark.range(count).selectExpr("id AS doc_id", "int(id % 4 = 0) AS label")


@pytest.mark.parametrize("k", [1, 7, 5000])
def test_search_matches_brute_force_including_ties(k):
    np_rng = np.random.default_rng(1)
    matrix = np_rng.integers(1, 4, (900, 50)) * (np_rng.random((900, 50)) < 0.06) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix), terms=50, block_size=8)
    for query in np_rng.integers(1, 4, (60, 50)) * (np_rng.random((60, 50)) < 0.08) / 4:
        row_ids, scores, _ = index.search(np.flatnonzero(query), query[query > 0], k)
        expected_ids = [
            row_id
            for row_id in np.argsort(-matrix @ query, kind="stable")[:k]
            if matrix[row_id] @ query > 0
        ]
        assert list(row_ids) == expected_ids and np.allclose(
            scores, matrix[expected_ids] @ query
        )


def test_search_prunes_blocks_that_cannot_reach_top_k():
    matrix = np.column_stack(
        [0.9 * np.eye(100)[np.arange(6400) % 100], np.full(6400, 0.1)]
    )
    index = BlockMaxIndex(to_sparse_rows(matrix), terms=101)
    row_ids, _, postings_read = index.search(
        np.array([3, 100]), np.array([0.9, 0.1]), 5
    )
    assert list(row_ids) == [3, 103, 203, 303, 403] and postings_read < 6464 / 20


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine_similarity(spark, rng):
    texts = generate_toxicity_texts(rng, 240)
    model = fit_toxicity(
        documents(spark, texts),
        create_labels_df(spark, 160),
        ToxicitySettings(neighbours=5),
    )
    scored_rows = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert all(
        (row["score"] >= 0.7) == (doc_id % 4 == 0)
        for doc_id, row in scored_rows.items()
    )

    term_counts = [Counter(text.split()) for text in texts]
    terms = sorted(set().union(*term_counts))
    hashes = Words(pa.array(terms), ALPHANUMERIC).hashes().view(np.int64)
    vocabulary = np.array(terms)[
        np.isin(hashes, model.vocabulary[model.electorate.idf > 0])
    ]
    assert set(TOXIC_WORDS) <= set(vocabulary) and len(vocabulary) == np.count_nonzero(
        model.electorate.idf
    )
    idf = [
        1 + math.log(241 / (1 + sum(term in counts for counts in term_counts)))
        for term in vocabulary
    ]
    vectors = (
        np.array(
            [
                [counts[term] and 1 + math.log(counts[term]) for term in vocabulary]
                for counts in term_counts
            ]
        )
        * idf
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for doc_id in range(160, 240):
        similarities = (vectors[:160] @ vectors[doc_id]).round(12)
        neighbour_ids = [
            train_id
            for train_id in np.argsort(-similarities, kind="stable")[:5]
            if similarities[train_id] > 0
        ]
        expected = [
            {
                "doc_id": n,
                "label": int(n % 4 == 0),
                "similarity": pytest.approx(similarities[n]),
            }
            for n in neighbour_ids
        ]
        assert scored_rows[doc_id]["evidence"] == expected


def test_handles_edge_cases_duplicates_and_long_text_with_toxic_suffix(spark, rng):
    texts = generate_toxicity_texts(rng, 120)
    near_duplicates_df = documents(
        spark, [f"{texts[0]} {n}" for n in range(60)], first_id=1000
    )
    edge_case_labels_df = spark.sql(
        "VALUES (0, NULL), (NULL, 1), (0, 1), (4, 0), (5, 7), (99999, 1)"
    )
    labels_df = (
        create_labels_df(spark, 120)
        .union(edge_case_labels_df)
        .union(near_duplicates_df.selectExpr("doc_id", "1"))
    )
    train_df = (
        documents(spark, texts).union(documents(spark, texts)).union(near_duplicates_df)
    )
    model = fit_toxicity(with_conflicting_columns(train_df), labels_df)

    test_texts = [
        *EDGE_CASE_TEXTS,
        texts[0].rsplit(" ", 3)[0],
        f"{generate_text(rng, 50_000)} ZORF, Grax!",
    ]
    docs = with_conflicting_columns(documents(spark, test_texts), "score", "evidence")
    results = as_pandas(
        score_toxicity(docs.union(docs), model, keep=docs.columns)
    ).sort_values("doc_id")
    assert (
        list(results.score >= 0.7) == [False] * (2 * len(test_texts) - 2) + [True] * 2
    )
    assert results.score.between(0, 1).all() and len(results.evidence.iloc[0]) == 0


def test_empty_training_set_gives_neutral_scores(spark):
    docs = documents(spark, ["zorf", None])
    assert_rows(
        score_toxicity(docs, fit_toxicity(docs, create_labels_df(spark, 0))).drop(
            "evidence"
        ),
        [(0, 0.5), (1, 0.5)],
    )


def test_classifies_held_out_documents_with_calibrated_scores(spark, large_sample_dir):
    labels_df = load_corpus_table(spark, large_sample_dir, "labels")
    scored_df = document_toxicity(spark, large_sample_dir).join(labels_df, "doc_id")
    results = as_pandas(scored_df.where("held_out").drop("evidence"))
    assert (
        results.predicted[results.toxic == 1].mean() >= 0.85
        and results.predicted[results.toxic == 0].mean() <= 0.01
    )
    assert results.score.mean() == pytest.approx(results.toxic.mean(), abs=0.015)
    neighbours_df = scored_df.selectExpr("explode(evidence.doc_id) AS voter")
    assert neighbours_df.where("crc32(string(voter)) % 3 = 1").isEmpty()
