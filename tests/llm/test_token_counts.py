"""Test token counts against direct tokenization, and incremental rollups against a full recount."""

import pytest

from tallywave.llm.token_counts import (
    MAX_CHUNK_SIZE,
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from tallywave.llm.tokenizer import Tokenizer
from tallywave.sources.files import Files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Interrupted, assert_rows

COUNT_SCHEMA = "source string, lang string, tokenizer string, tokens long"


@pytest.fixture(scope="module")
def tokenizers() -> list[Tokenizer]:
    return [Tokenizer.load("byte_bpe_50k"), Tokenizer.load("byte_bpe_multi_50k")]


def test_counts_match_unchunked_tokenization(spark, rng, tokenizers):
    fragments = [
        "it",
        "'s",
        "'",
        "é",
        "à",
        "動",
        "7",
        "!",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        " ",
        "　",
        "\x1c",
        "\x85",
    ]
    texts = [*EDGE_CASE_TEXTS[:-1], "<|endoftext|>", generate_text(rng, 50_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    docs = with_conflicting_columns(documents(spark, texts), "tokens", "tokenizer")
    expected = [
        (doc_id, tokenizer.version, len(tokenizer.encoding.encode_ordinary(text or "")))
        for doc_id, text in enumerate(texts)
        for tokenizer in tokenizers
    ]
    assert_rows(
        count_tokens(docs, tokenizers, keep=("doc_id", "tokens", "tokenizer")), expected
    )


def test_overcount_per_chunk_is_bounded_for_text_without_whitespace(spark, tokenizers):
    text = "動画7é" * 20_000
    (row,) = count_tokens(documents(spark, [text]), tokenizers[:1], keep=()).collect()
    assert (
        0
        <= row.tokens - len(tokenizers[0].encoding.encode_ordinary(text))
        <= 3 * len(text.encode()) / MAX_CHUNK_SIZE
    )


def test_tokenizer_version_changes_with_vocabulary(tokenizers):
    assert (
        Tokenizer(tokenizers[0].name, tokenizers[1].rank_file).version
        != tokenizers[0].version
    )


def test_inserts_updates_and_deletes_are_applied_exactly_once(spark, tmp_path):
    def create_counts_df(*rows: tuple):
        return with_conflicting_columns(
            spark.createDataFrame(list(rows), COUNT_SCHEMA), "documents"
        )

    en_row = ("web", "en", "v1", 10)
    de_row = ("web", "de", "v1", 5)
    null_row = (None, None, "v1", None)
    batches = {
        7: insert_deltas(
            create_counts_df(en_row, en_row, de_row, null_row, ("web", "en", "v2", 9))
        ),
        "revision/1": update_deltas(
            create_counts_df(en_row, de_row),
            create_counts_df(("web", "en", "v1", 14), ("books", "de", "v1", 5)),
        ),
        "empty": insert_deltas(create_counts_df()),
        3: delete_deltas(create_counts_df(en_row)),
    }
    assert TokenRollup(spark, str(tmp_path)).totals().count() == 0
    for should_apply in (True, False):
        for batch_id, deltas_df in batches.items():
            assert (
                TokenRollup(spark, str(tmp_path)).commit(deltas_df, batch_id)
                == should_apply
            )
    assert_rows(
        TokenRollup(spark, str(tmp_path)).totals(),
        [
            ("web", "en", "v1", 1, 14),
            ("books", "de", "v1", 1, 5),
            (None, None, "v1", 1, 0),
            ("web", "en", "v2", 1, 9),
        ],
    )


def test_failure_before_commit_marker_leaves_totals_unchanged(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_args):
        raise Interrupted

    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = spark.createDataFrame([("web", "en", "v1", 10)], COUNT_SCHEMA)
    rollup.commit(delete_deltas(counts_df), "early delete")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(Files, "write_marker", raise_interrupted)
        rollup.commit(insert_deltas(counts_df), "insert")
    assert_rows(rollup.totals(), [("web", "en", "v1", -1, -10)])
    assert (
        rollup.commit(insert_deltas(counts_df), "insert")
        and rollup.totals().count() == 0
    )
