"""Test circulant MinHash, and check near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywave.llm import near_duplicates
from tallywave.llm.minhash import UNIVERSE_SIZE, permutations, shingle_sets, signatures
from tallywave.llm.near_duplicates import (
    DOCUMENT_NEAR_DUPLICATES_SQL,
    SimilaritySettings,
    document_near_duplicates,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_rows, configured


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_groups(texts: list, threshold_percent: int) -> list[tuple]:
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    component_ids = find_connected_components(range(len(sets)), edges)
    return [
        (doc_id, len(sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in component_ids.items()
    ]


def apply_random_edits(rng, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé \n\x0b\xa0\0", max_size=40), min_size=1, max_size=5
    )
)
def test_hashing_preserves_shingle_counts_and_overlaps(texts):
    hashed = shingle_sets(pa.array(["skipped", *texts]).slice(1), 5)
    for i, j in zip(range(len(texts)), range(-1, len(texts))):
        assert len(hashed[i]) == len(shingles(texts[i]))
        assert len(np.intersect1d(hashed[i], hashed[j])) == len(
            shingles(texts[i]) & shingles(texts[j])
        )


def test_signature_values_use_circular_shifts_of_one_permutation():
    initial_permutation, ranks = permutations()
    assert np.array_equal(
        np.sort(initial_permutation), np.arange(UNIVERSE_SIZE)
    ) and np.array_equal(np.sort(ranks), np.arange(UNIVERSE_SIZE))
    for elements in (
        np.arange(3000, dtype=np.uint64),
        np.array([initial_permutation.argmax()], np.uint64),
    ):
        expected = [
            np.roll(ranks, -shift)[initial_permutation[elements]].min()
            for shift in range(9)
        ]
        assert list(signatures([elements], 9)[0]) == expected


def test_signature_agreement_estimates_jaccard_similarity():
    left, right = signatures(
        [np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)],
        4000,
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.025)


def test_overlaps_are_exact_for_rare_and_common_shingles(rng):
    sets = [
        set(rng.sample(range(30), 24)) | set(rng.sample(range(100, 200), 6))
        for _ in range(80)
    ]
    similar_pairs = set(
        zip(
            *find_similar_pairs(
                [np.array(sorted(shingle_set), np.uint64) for shingle_set in sets], 55
            )
        )
    )
    pairs = combinations(range(80), 2)
    assert similar_pairs and similar_pairs == {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 55 * len(sets[a] | sets[b])
    }


def test_transitive_matches_threshold_boundaries_and_edge_case_texts(spark, rng):
    words = [f"w{n}" for n in range(400)]
    chain = [
        " ".join(words[5 * step : 5 * step + 100]) for step in rng.sample(range(40), 40)
    ]
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4))
        for prefix, size in zip("aabb", (20, 17, 100, 84))
    ]
    long_text = generate_text(rng, 60_000)
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary_texts,
        *short_texts,
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_shingles", "component_id", "kept", "pivot", "digest"
    )
    assert_rows(
        near_duplicate_groups(docs, SimilaritySettings(85)), expected_groups(texts, 85)
    )


def test_finds_matches_across_blocks_of_large_bucket(spark, rng):
    original = generate_text(rng, 200)
    # Variants are too dissimilar to match each other, but each has a near duplicate that may be in any other block.
    variants = [apply_random_edits(rng, original, 3) for _ in range(50)]
    texts = [
        *variants,
        *(f"{variant} appendix" for variant in variants),
        *[variants[0]] * 40,
    ]
    expected = expected_groups(texts, 85)
    assert 40 <= sum(is_kept for *_, is_kept in expected) <= 50
    with configured(spark, LARGE_DATA_CONF):
        assert_rows(
            near_duplicate_groups(
                documents(spark, texts), SimilaritySettings(85), block_weight=24_000
            ),
            expected,
        )


@pytest.mark.parametrize(
    "own_words, groups", [(1, 1), (25, 300)], ids=["close copies", "shared boilerplate"]
)
def test_large_group_uses_small_tiles_and_avoids_all_pairs_comparison(
    spark, rng, monkeypatch, own_words, groups
):
    common_prefix = generate_text(rng, 100)
    tile_sizes = []
    original_compare = near_duplicates._CandidateVerifier._compare

    def compare_spy(verifier, tiled_df):
        tile_sizes.extend(
            row["count"] for row in tiled_df.groupBy("pivot", "tile").count().collect()
        )
        return original_compare(verifier, tiled_df)

    monkeypatch.setattr(near_duplicates._CandidateVerifier, "_compare", compare_spy)
    docs = documents(
        spark,
        [f"{common_prefix} {n} {generate_text(rng, own_words)}" for n in range(300)],
    )
    assert (
        near_duplicate_groups(docs, block_weight=82_000).where("kept").count() == groups
    )
    assert max(tile_sizes) <= 25 and sum(tile_sizes) <= 12 * 300


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        ("a b c", 3),
        ("A b c", 1),
        ("A b c", 1),
        ("d", 2),
        (None, 4),
        (None, 5),
        ("d", None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, doc_id long"), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (1, 2, 4, 5, None)],
    )


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        document_near_duplicates(spark, sample_dir),
        sample_dir,
        DOCUMENT_NEAR_DUPLICATES_SQL,
    )
