"""Test Kneser-Ney probabilities against a reference, and identification of held-out texts in synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallywave.llm.kneser_ney import collect_models, estimate_kneser_ney, surprisals
from tallywave.llm.language import (
    LanguageSettings,
    document_languages,
    fit_languages,
    identify_languages,
)
from tallywave.llm.tables import load_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, as_pandas, assert_rows, configured

LANGUAGES = {
    "soft": SYLLABLES,
    "hard": "sk tr ng ek rut ast ol ib kr".split(),
    "greek": "λα μι το ρε σου να".split(),
}


def extract_four_grams(text: str) -> list[str]:
    padded = "^^^" + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]


def ngram_probability(ngram: str, counts: Counter) -> float:
    """Compute the interpolated Kneser-Ney probability from its standard recursive definition."""
    if not ngram:
        return 2.0**-16
    lower_order_prob = ngram_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def create_labelled_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.mark.parametrize("entries", [2_000_000, 40])
def test_cross_entropy_matches_reference_implementation(spark, rng, entries):
    train_texts = [generate_text(rng, 30) for _ in range(30)]
    texts = ["Bada, KELO-7 mu!", "  ξ unseen", "a", generate_text(rng, 10)]
    counts = Counter(
        ngram for text in train_texts for ngram in extract_four_grams(text)
    )
    settings = LanguageSettings(broadcast_entries=entries)
    model = fit_languages(
        create_labelled_df(spark, [(text, "soft") for text in train_texts]), settings
    )
    expected = [
        np.mean(
            [
                -math.log2(ngram_probability(ngram, counts))
                for ngram in extract_four_grams(text)
            ]
        )
        for text in texts
    ]
    predictions = as_pandas(
        identify_languages(documents(spark, texts), model)
    ).sort_values("doc_id")
    assert list(predictions.cross_entropy) == pytest.approx(expected, rel=1e-5)


def test_models_too_large_to_broadcast_give_same_results(spark, rng):
    train_df = create_labelled_df(
        spark,
        [
            (generate_text(rng, 30, LANGUAGES[lang]), lang)
            for lang in LANGUAGES
            for _ in range(100)
        ],
    )
    multi_slice_text = f"{generate_text(rng, 1000)} " * 1000
    texts = [
        *EDGE_CASE_TEXTS,
        multi_slice_text,
        *(generate_text(rng, 20, syllables) for syllables in LANGUAGES.values()),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "row", "bits", "rare", "length", "lowest"
    )

    def fit_predict(settings: LanguageSettings) -> pd.DataFrame:
        predictions = identify_languages(
            docs.union(docs),
            fit_languages(train_df, settings),
            docs.drop("text").columns,
        )
        return as_pandas(predictions).sort_values("doc_id", ignore_index=True)

    broadcast_result = fit_predict(LanguageSettings())
    with configured(spark, LARGE_DATA_CONF):
        pd.testing.assert_frame_equal(
            fit_predict(LanguageSettings(broadcast_entries=300)),
            broadcast_result,
            rtol=1e-5,
        )


def test_conditional_probabilities_sum_to_one(spark):
    symbols = np.random.default_rng(2).integers(1, 6, (400, 4)).astype(np.uint16)
    ngrams, counts = np.unique(symbols.view(np.uint64), return_counts=True)
    ngram_counts = pd.DataFrame(
        {"lang": "random", "gram": ngrams.view(np.int64), "seen": counts}
    )
    models = collect_models(
        estimate_kneser_ney(spark.createDataFrame(ngram_counts)), ["random"]
    )
    for context in (ngrams[0] >> 16, np.uint64(9 << 32 | 1 << 16 | 2), np.uint64(77)):
        bits = surprisals(models, context << 16 | np.arange(2**16, dtype=np.uint64))
        assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("entries", [2_000_000, 1500])
def test_identifies_known_languages_and_rejects_unknown(spark, rng, entries):
    rows = [
        (generate_text(rng, rng.randint(5, 80), LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(500)
    ]
    rows += [(None, "soft"), ("12", "none"), ("zzz", None)]
    train_df = with_conflicting_columns(create_labelled_df(spark, rows), "reserved")
    model = fit_languages(train_df, LanguageSettings(broadcast_entries=entries))
    assert model.languages == sorted(LANGUAGES)

    known_language_texts = [
        generate_text(rng, 40, syllables)
        for syllables in LANGUAGES.values()
        for _ in range(40)
    ]
    mixed_language_text = (
        f"{generate_text(rng, 2000)} {generate_text(rng, 30_000, LANGUAGES['hard'])}"
    )
    texts = [
        *known_language_texts,
        mixed_language_text,
        "Wholly foreign phrases which nobody taught it",
    ]
    predictions = as_pandas(
        identify_languages(documents(spark, texts), model)
    ).sort_values("doc_id")
    assert list(predictions.lang_pred[:121]) == [
        lang for lang in LANGUAGES for _ in range(40)
    ] + ["hard"]
    assert (
        predictions.score[:120].min() > 0.9
        and predictions.rejected[:120].mean() <= 0.05
        and predictions.rejected.iloc[-1]
    )


def test_calibration_uses_every_distinct_text(spark, rng):
    texts = {
        (generate_text(rng, 8, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(13)
    }
    texts |= {(generate_text(rng, 2, LANGUAGES["hard"]), "soft")}
    train_df = create_labelled_df(spark, [*texts, *texts])
    rows = train_df.selectExpr(
        "text", "lang", "xxhash64(text, lang) % 2 = 0 AS half"
    ).collect()
    samples = sorted(set(rows))
    languages = sorted(LANGUAGES)

    def out_of_fold_entropy(sample, lang: str) -> float:
        train_texts = [
            row.text for row in rows if row.lang == lang and row.half != sample.half
        ]
        counts = Counter(
            ngram for text in train_texts for ngram in extract_four_grams(text)
        )
        return np.mean(
            [
                -math.log2(ngram_probability(ngram, counts))
                for ngram in extract_four_grams(sample.text)
            ]
        )

    entropies = np.array(
        [
            [out_of_fold_entropy(sample, lang) for lang in languages]
            for sample in samples
        ]
    )
    is_true_label = np.array(
        [[sample.lang == lang for lang in languages] for sample in samples]
    )
    lengths = np.array([len(extract_four_grams(sample.text)) for sample in samples])
    median_entropy = np.nanmedian(np.where(is_true_label, entropies, np.nan), axis=0)
    excess = (entropies - median_entropy)[is_true_label] / np.sqrt(
        1 / lengths + 1 / 500
    )

    def squared_error(sharpness: float) -> float:
        odds = 2 ** (
            -sharpness * np.sqrt(lengths) * (entropies.T - entropies.min(axis=1))
        )
        return (
            (
                odds / odds.sum(axis=0)
                - (is_true_label.T * len(samples) + 1) / (len(samples) + 3)
            )
            ** 2
        ).sum()

    calibration = fit_languages(
        train_df, LanguageSettings(false_rejections=0.2)
    ).calibration
    assert calibration.typical == pytest.approx(median_entropy, rel=1e-5)
    assert calibration.max_excess == pytest.approx(
        np.quantile(excess, 0.8, method="higher"), rel=1e-4
    )
    assert calibration.sharpness == pytest.approx(
        min(np.geomspace(0.05, 20, 40), key=squared_error)
    )


def test_edge_case_texts_and_ties(spark):
    model = fit_languages(
        create_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    )
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    predictions = collect_by_id(
        identify_languages(docs.union(docs), model, keep=docs.columns)
    )
    assert [row["lang_pred"] for _, row in sorted(predictions.items())] == [
        "und"
    ] * 4 + ["a"] * 4
    assert [row["score"] for _, row in sorted(predictions.items())] == [0] * 4 + [
        0.5
    ] * 4
    untrained_predictions = identify_languages(
        documents(spark, ["text"]), fit_languages(create_labelled_df(spark, []))
    )
    assert_rows(untrained_predictions, [(0, "und", 0.0, None, True)])


def test_held_out_documents_are_identified(spark, sample_dir):
    labels = load_corpus_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions = as_pandas(
        document_languages(spark, sample_dir).where("held_out").join(labels, "doc_id")
    )
    assert (
        predictions.lang_pred == predictions.lang
    ).mean() >= 0.99 and predictions.score.between(0, 1).all()
