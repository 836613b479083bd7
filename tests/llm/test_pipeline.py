"""Each pipeline stage handles its target records and leaves other rows unchanged. The texts and password are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from tallywave.llm.decontamination import benchmark_contamination
from tallywave.llm.embedding_duplicates import embedding_near_duplicates
from tallywave.llm.language import document_languages
from tallywave.llm.mixing import mixed_documents
from tallywave.llm.near_duplicates import document_near_duplicates
from tallywave.llm.quality import document_quality
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.toxicity import document_toxicity
from tallywave.llm.warc import page_archive_round_trip
from tallywave.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, to_sorted_rows

QUERIES = [
    benchmark_contamination,
    corpus_pipeline.run,
    document_languages,
    document_near_duplicates,
    document_quality,
    document_toxicity,
    embedding_near_duplicates,
    mixed_documents,
    page_archive_round_trip,
]
RESULT_COLUMNS = ["score", "kept", "component_id", "n_hit", "spans", "redacted", "rate"]


def test_each_stage_affects_only_target_documents(spark, rng, tmp_path):
    question = generate_text(rng, 15)
    texts = [
        (
            generate_text(rng, 120).upper().replace(" ", "!! ")
            if n < 30
            else generate_text(rng, 120)
        )
        for n in range(120)
    ]
    texts += [
        f"{texts[50]} one more line",
        f"{generate_text(rng, 100)} {question}",
        f"{generate_text(rng, 120)} password=opensesame",
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, "xx", "small" if n % 10 == 0 else "large", len(text))
            for n, text in enumerate(texts)
        ],
        labels=[(n, int(n >= 30), 0) for n in range(100)],
        benchmark=[(1, question)],
    )
    docs = with_conflicting_columns(
        load_corpus_table(spark, data_dir, "documents"), *RESULT_COLUMNS
    )
    removed_ids, changed_rows = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = collect_by_id(docs), materialize(
            stage(spark, docs, data_dir)
        )
        removed_ids[name] = input_rows.keys() - collect_by_id(docs).keys()
        changed_rows |= {
            doc_id: row
            for doc_id, row in collect_by_id(docs).items()
            if row != input_rows[doc_id]
        }
    assert removed_ids == {
        "quality": set(range(30)),
        "near_duplicates": {120},
        "decontamination": {121},
        "secrets": set(),
    }
    assert list(changed_rows) == [122] and changed_rows[122]["text"].endswith(
        " password=[REDACTED]"
    )
    assert changed_rows[122]["n_chars"] == len(changed_rows[122]["text"])

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert_rows(
        corpus_pipeline.mix(spark, docs, data_dir).select(mixed_df.columns),
        to_sorted_rows(mixed_df),
    )
    assert (
        mixed_df.where("source = 'small'").count()
        > docs.where("source = 'small'").count()
    )


def test_each_stage_handles_edge_cases_and_duplicate_rows(spark, tmp_path):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", None, None, None)
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=rows * 2, labels=[(None, 1, 0), (1, None, None)]
    )
    docs = with_conflicting_columns(
        load_corpus_table(spark, data_dir, "documents"), *RESULT_COLUMNS
    )
    counts = {
        name: stage(spark, docs, data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts.pop("mixing") % 2 == 0
    assert counts == {
        "quality": 12,
        "near_duplicates": 10,
        "decontamination": 18,
        "secrets": 18,
    }


def test_all_queries_handle_empty_tables(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    with ThreadPoolExecutor(max_workers=5) as pool:
        assert not any(
            pool.map(lambda query: len(query(spark, data_dir).collect()), QUERIES)
        )
