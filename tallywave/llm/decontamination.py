"""Find benchmark passages in a corpus with an Aho-Corasick automaton.

Texts are normalised to lower-case words delimited by single spaces. The automaton contains every normalised window of
every benchmark item, so one scan of a document finds all of them, regardless of case, punctuation and line breaks.
Matches are then mapped back to offsets in the original text. The corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.batches import ID_ONLY, filter_documents, map_texts
from tallywave.llm.columns import column, sanitize_utf8
from tallywave.llm.spans import merged
from tallywave.llm.tables import load_corpus_table
from tallywave.llm.words import ALPHANUMERIC
from tallywave.plans.joins import lookup_join
from tallywave.sources.workspace import materialize

# Lower-cases A-Z and maps every non-alphanumeric ASCII byte to a space.
_NORMALIZATION_TABLE = (
    np.where(ALPHANUMERIC, np.arange(256), ord(" ")).astype(np.uint8).tobytes().lower()
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}, word_spans {_SPANS_TYPE}"


def _tokenize(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    """Join words into a space-delimited, space-padded string with one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class WindowMatcher:
    """An automaton over every sequence of ``window`` words in the items. A shorter item forms a single window."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        ids_by_pattern = defaultdict(set)
        for item_id, text in items:
            words = _tokenize(text)
            for start in range(max(len(words) - window + 1, bool(words))):
                ids_by_pattern[_join_words(words[start : start + window])].add(item_id)
        self._windows = [
            (pattern.count(" ") - 1, tuple(ids - {None}))
            for pattern, ids in ids_by_pattern.items()
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Return the word span of every window match, and the ids of the items containing those windows."""
        text = _join_words(words)
        matches = []
        pattern_ids = set()
        word_offset = 0
        char_offset = 0
        for end_index, pattern_id in (
            self._automaton.iter(text) if self._windows else ()
        ):
            word_offset = word_offset + text.count(" ", char_offset, end_index)
            char_offset = end_index
            matches.append((word_offset - self._windows[pattern_id][0], word_offset))
            pattern_ids.add(pattern_id)
        return matches, {
            item_id
            for pattern_id in pattern_ids
            for item_id in self._windows[pattern_id][1]
        }


def _to_character_spans(
    text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Convert word spans to code point offsets in the original text."""
    content = np.frombuffer(text, np.uint8)
    lead_bytes = content[content & 0xC0 != 0x80]
    boundaries = np.flatnonzero(
        np.diff(ALPHANUMERIC[lead_bytes], prepend=False, append=False)
    )
    return [
        (boundaries[2 * start], boundaries[2 * end - 1]) for start, end in word_spans
    ]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    keep: tuple[str, ...] = ID_ONLY,
    automaton_bytes: int = 2**19,
) -> DataFrame:
    """Return each input row's ``keep`` columns, ``n_words``, and overlap with ``items`` (``item_id``, ``text``).

    Questions and answers may be separate rows with the same id. ``n_hit`` counts the words covered by any matched
    window, ``item_ids`` lists the matched items as sorted strings, and ``spans`` and ``word_spans`` give the matched
    half-open ranges, in code points of the original text and in words. Null and empty texts have no words. An item
    with a null id can match but is not listed. Duplicate items have no effect, duplicate documents get identical
    results, and columns outside ``keep`` are ignored. Empty ``items`` gives no matches; empty ``docs`` gives no rows.

    The automaton needs about 500 bytes per byte of item text, so the total item size is computed first. Above
    ``automaton_bytes``, the items are hash-partitioned across several automata. Each costs one corpus scan, and the
    result is the same.
    """
    items = materialize(
        items.select(F.col("item_id").cast("string"), sanitize_utf8()).distinct()
    )
    (total_bytes,) = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()
    n_buckets = math.ceil((total_bytes or 1) / automaton_bytes)
    final_bucket, *other_buckets = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), n_buckets) == i)
        for i in range(n_buckets)
    )
    if not other_buckets:
        return _scan_contamination(docs, final_bucket, window, keep)

    keyed_texts = docs.select("text", F.sha2(sanitize_utf8(), 256).alias("_text_key"))
    matches = (
        materialize(
            _scan_contamination(keyed_texts, bucket, window, ["_text_key"])
            .where("n_hit > 0")
            .distinct()
        )
        for bucket in other_buckets
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("word_spans", "item_ids")
    ]
    prior_matches = (
        reduce(DataFrame.union, matches)
        .groupBy("_text_key")
        .agg(F.struct(*agg_exprs).alias("_earlier"))
    )
    projected = docs.select(
        F.struct(*map(column, dict.fromkeys(["text", *keep]))).alias("row"), "text"
    )
    projected = projected.select("row", F.sha2(sanitize_utf8(), 256).alias("_text_key"))
    enriched = lookup_join(projected, prior_matches, ["_text_key"], "left").select(
        "row.*", "_earlier"
    )
    return _scan_contamination(enriched, final_bucket, window, keep, earlier="_earlier")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop rows that contain any window of a benchmark item, leaving the other rows unchanged."""
    return filter_documents(
        docs,
        partial(find_contamination, items=items, window=window),
        F.col("n_hit") == 0,
    )


def _scan_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int,
    keep: Iterable[str],
    earlier: str | None = None,
) -> DataFrame:
    """Scan for ``items``, merging in any matches from prior scans stored in the column named by ``earlier``."""
    item_data = (
        items.select("item_id", F.col("text").cast("binary")).toArrow().to_pydict()
    )
    matcher_bc = docs.sparkSession.sparkContext.broadcast(
        WindowMatcher(zip(item_data["item_id"], item_data["text"]), window)
    )

    def scan_text(text: bytes | None, prior_matches: dict | None = None) -> tuple:
        words = _tokenize(text)
        matches, item_ids = matcher_bc.value.find(words)
        if prior_matches:
            matches += [
                (span["start"], span["end"]) for span in prior_matches["word_spans"]
            ]
            item_ids.update(prior_matches["item_ids"])
        word_spans = merged(matches)
        char_spans = _to_character_spans(text, word_spans) if word_spans else []
        return (
            len(words),
            sum(end - start for start, end in word_spans),
            sorted(item_ids),
            char_spans,
            word_spans,
        )

    def scan_batch(texts: pa.Array, *prior_matches: pa.Array) -> Iterable:
        return zip(
            *map(
                scan_text,
                texts.cast(pa.binary()).to_pylist(),
                *(arr.to_pylist() for arr in prior_matches),
            )
        )

    return map_texts(
        docs,
        scan_batch,
        _MATCHES_SCHEMA,
        list(keep),
        [F.col(earlier)] if earlier else [],
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and matching benchmark items, using ten-word windows."""
    docs, items = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 10) AS width, unnest(
        list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id, unnest(range(1, len(words) - width + 2)) AS first, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
          FROM phrases JOIN windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item
"""
