"""Test the automaton against a brute-force n-gram search, and check its match offsets in the original text."""

from tallywave.llm.decontamination import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def test_match_offsets_handle_case_punctuation_and_multibyte_characters(spark):
    items = [
        (2, "What is the café's name?"),
        (10, "the café s"),
        (10, "Blue"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    text = "😀 é… so WHAT--is\nthe café's NAME, then? bluebird BLUE; no, id"
    result = collect_by_id(
        find_contamination(
            documents(spark, [text]),
            spark.createDataFrame(items, ITEM_SCHEMA),
            window=4,
        )
    )[0]
    matched_texts = [text[span["start"] : span["end"]] for span in result["spans"]]
    assert matched_texts == ["WHAT--is\nthe café's NAME", "BLUE; no, id"]
    assert (result["n_words"], result["n_hit"], result["item_ids"]) == (
        14,
        9,
        ["10", "2"],
    )


def test_overlapping_windows_and_edge_cases_match_sql(spark, rng, tmp_path):
    def generate_repetitive_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [
        (n, generate_repetitive_text(rng.choice([7, 10, 14]))) for n in range(5, 17)
    ] + [(20, None), (21, ""), (22, "x")]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_repetitive_text(rng.randrange(60)) for _ in range(80)),
        f"{generate_text(rng, 5000)} {items[0][1]}",
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=items + items[:2]
    )
    result = benchmark_contamination(spark, data_dir)
    assert 10 < result.where("contaminated").count() < 80
    assert_matches_corpus_sql(result, data_dir, BENCHMARK_CONTAMINATION_SQL)


def test_sharding_benchmark_across_automata_gives_same_result(spark, rng):
    words = generate_text(rng, 200).split()
    items = spark.createDataFrame(
        [(n, " ".join(words[8 * n : 8 * n + 12])) for n in range(20)], ITEM_SCHEMA
    )
    texts = [" ".join(words[start : start + 40]) for start in range(0, 200, 15)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *texts[:3], *EDGE_CASE_TEXTS]), "spans", "n_hit"
    )
    expected = collect_by_id(find_contamination(docs, items, keep=docs.columns))
    assert expected[0]["n_hit"] == 36
    assert (
        collect_by_id(
            find_contamination(docs, items, keep=docs.columns, automaton_bytes=500)
        )
        == expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = with_conflicting_columns(
        documents(spark, ["the answer", "an answer", None]), "n_hit"
    )
    items = spark.createDataFrame([(1, "The answer.")], ITEM_SCHEMA)
    assert_rows(
        drop_contaminated(docs.union(docs), items).select("doc_id", "n_hit"),
        [(1, "extra"), (2, "extra")] * 2,
    )
    assert drop_contaminated(docs, items.limit(0)).count() == 3


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        benchmark_contamination(spark, sample_dir),
        sample_dir,
        BENCHMARK_CONTAMINATION_SQL,
    )
