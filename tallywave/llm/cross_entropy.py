"""Character 4-gram extraction and cross-entropy scoring under Kneser-Ney models of any size.

Texts are normalised to lower-case letters and marks, with each run of other characters collapsed to one space. Small
models are broadcast in full. For larger ones, only the costs of the most frequent 4-grams are broadcast, and the
remaining 4-grams are joined with the model table. Both strategies give the same result, and neither prunes any counts.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.llm.arrays import SparseRows, counts_to_offsets, mix64, row_sums
from tallywave.llm.batches import (
    flatten_list_array,
    to_list_array,
    map_texts,
    prepare_workers,
    matrix_to_list_array,
    slice_text_batches,
)
from tallywave.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    HashArray,
    collect_models,
    compute_surprisals_by_join,
    surprisals,
)
from tallywave.plans.joins import lookup_join
from tallywave.sources.workspace import materialize

LETTER = r"\p{L}"

_SPACE = ord(" ")
_SLICE_BYTES = 2**22
_MEASURES_SCHEMA = "has_letter boolean, length long, bits array<double>, rare array<struct<gram: long, seen: long>>"


@dataclass(frozen=True)
class CharacterModels:
    """Character 4-gram models, one per language.

    ``costs`` returns the surprisal in bits of each 4-gram (columns) in each of the ``languages`` (rows), or NaN if the
    4-gram must be looked up in ``table``.
    """

    languages: list[str]
    costs: Callable[[np.ndarray], np.ndarray]
    table: DataFrame | None = None

    @classmethod
    def load(
        cls, table: DataFrame, languages: list[str], broadcast_entries: int
    ) -> "CharacterModels":
        """Load a fitted model table, collecting at most ``broadcast_entries`` entries to the driver."""
        if table.count() <= broadcast_entries:
            return cls(languages, partial(surprisals, collect_models(table, languages)))
        totals = (
            table.where(F.col("level") == ORDER)
            .groupBy("gram")
            .agg(F.sum("seen").alias("seen"))
        )
        frequent = totals.orderBy(F.desc("seen"), "gram").limit(
            max(broadcast_entries // len(languages), 1)
        )
        scored = compute_surprisals_by_join(
            table, languages, materialize(frequent)
        ).toArrow()
        bits = flatten_list_array(scored["bits"])[0].reshape(len(scored), -1)
        return cls(
            languages,
            partial(
                _lookup_costs,
                HashArray.of(np.asarray(scored["gram"]).view(np.uint64), bits),
            ),
            table,
        )

    def measure(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return each text's ``keep`` columns, ``has_letter``, ``length`` in symbols, and ``entropies`` by language."""
        costs_bc = docs.sparkSession.sparkContext.broadcast(self.costs)
        df = map_texts(
            docs,
            lambda texts: _measure_texts(texts, costs_bc.value),
            _MEASURES_SCHEMA,
            keep,
            slice_bytes=_SLICE_BYTES,
        )
        if self.table is not None:
            df = self._with_rare_grams(df)
        return df.select(
            *keep,
            "has_letter",
            "length",
            F.expr("transform(bits, b -> b / length) AS entropies"),
        )

    def _with_rare_grams(self, df: DataFrame) -> DataFrame:
        """Add to ``bits`` the costs of the 4-grams that were missing from the broadcast lookup."""
        df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
        rare_grams = df.select("row", F.inline("rare"))
        costs = compute_surprisals_by_join(
            self.table,
            self.languages,
            materialize(rare_grams.select("gram").distinct()),
        )
        sums = F.array(
            *(
                F.sum(F.col("seen") * F.col("bits")[i])
                for i in range(len(self.languages))
            )
        )
        rare_bits = (
            lookup_join(rare_grams, costs, ["gram"])
            .groupBy("row")
            .agg(sums.alias("more"))
        )
        total_bits = F.expr("coalesce(zip_with(bits, more, (a, b) -> a + b), bits)")
        return df.join(rare_bits, "row", "left").withColumn("bits", total_bits)


def _lookup_costs(costs: HashArray, grams: np.ndarray) -> np.ndarray:
    return costs.get(mix64(grams), np.nan)


def _measure_texts(texts: pa.Array, costs: Callable[[np.ndarray], np.ndarray]) -> tuple:
    """Compute the ``_MEASURES_SCHEMA`` columns: ``bits`` sums the known costs and ``rare`` counts the other 4-grams."""
    texts = texts.fill_null("")
    grams, offsets = _extract_ngrams(texts)
    bits, rare_grams, rare_offsets = 0, [], 0
    for start in range(0, len(grams), _SLICE_BYTES):
        encoded = pc.dictionary_encode(
            np.ascontiguousarray(grams[start : start + _SLICE_BYTES])
        )
        slice_offsets, indices = np.clip(offsets - start, 0, len(encoded)), np.asarray(
            encoded.indices, np.intp
        )
        distinct = np.asarray(encoded.dictionary).byteswap()
        gram_costs = np.where(_is_predicted(distinct), costs(distinct), 0)
        bits += np.reshape(
            [
                row_sums(row.take(indices), slice_offsets)
                for row in np.nan_to_num(gram_costs)
            ],
            (-1, len(texts)),
        )

        missing = np.flatnonzero(np.isnan(gram_costs).any(axis=0).take(indices))
        counts = SparseRows.counting(
            np.searchsorted(slice_offsets, missing, "right") - 1,
            indices[missing],
            len(texts),
        )
        entries = [
            distinct[counts.columns].view(np.int64),
            counts.values.astype(np.int64),
        ]
        rare_grams.append(pa.StructArray.from_arrays(entries, ["gram", "seen"]))
        rare_offsets += counts.bounds
    has_letter = pc.match_substring_regex(texts, LETTER)
    lengths = np.maximum(np.diff(offsets) - (ORDER - 1), 1)
    return (
        has_letter,
        lengths,
        matrix_to_list_array(bits.T),
        to_list_array(pa.concat_arrays(rare_grams), rare_offsets),
    )


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SPACE
    code_point = ord(character.lower()[0])
    # Hash letters beyond 16 bits into the surrogate and private-use ranges, which contain no letters.
    return code_point if code_point < 2**SYMBOL_BITS else 0xD800 + code_point % 0x2000


@cache
def _build_symbol_table(code_point_bits: int) -> np.ndarray:
    """Build a symbol lookup table for all code points that fit in ``code_point_bits`` bits."""
    return np.fromiter(
        map(
            _encode_symbol, map(chr, range(min(2**code_point_bits, sys.maxunicode + 1)))
        ),
        np.uint16,
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-swapped view of the 4-gram ending at each symbol, and the offsets of each text.

    Each text is left-padded with zero symbols and ends with a space.
    """
    padded = [f"{'a' * (ORDER - 1)}{text} " for text in texts.to_pylist()]
    offsets = counts_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    symbols = _build_symbol_table(int(code_points.max()).bit_length())[code_points]
    symbols[offsets[:-1, None] + np.arange(ORDER - 1)] = 0
    extra_spaces = (
        np.flatnonzero((symbols[1:] == _SPACE) & (symbols[:-1] <= _SPACE)) + 1
    )
    stream = np.concatenate(
        [np.zeros(ORDER - 1, np.uint16), np.delete(symbols, extra_spaces)]
    ).astype(">u2")
    grams = np.ndarray(len(stream) - (ORDER - 1), "<u8", stream, strides=(2,))
    return grams, offsets - np.searchsorted(extra_spaces, offsets)


def _is_predicted(grams: np.ndarray) -> np.ndarray:
    """Return a mask of the 4-grams that do not end in padding, which is only used as context."""
    return grams % 2**SYMBOL_BITS != 0


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count each ``gram`` per ``lang``, both in total (``seen``) and in held-out texts (``reserved``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {
                    "lang": batch["lang"],
                    "reserved": batch["reserved"],
                    "row": np.arange(len(batch)),
                }
            )
            groups = indexed.group_by(
                ["lang", "reserved"], use_threads=False
            ).aggregate([("row", "list")])
            for group in groups.to_pylist():
                for chunk in slice_text_batches(
                    [batch.take(group["row_list"])], _SLICE_BYTES
                ):
                    grams, _ = _extract_ngrams(chunk["text"])
                    for start in range(0, len(grams), _SLICE_BYTES):
                        yield _build_count_batch(
                            grams[start : start + _SLICE_BYTES],
                            group["lang"],
                            group["reserved"],
                        )

    prepare_workers(labelled.sparkSession)
    texts = labelled.select("text", "lang", "reserved")
    counts = texts.mapInArrow(
        count_partition, "lang string, gram long, seen long, reserved long"
    )
    return materialize(
        counts.groupBy("lang", "gram").agg(
            *(F.sum(name).alias(name) for name in ("seen", "reserved"))
        )
    )


def _build_count_batch(
    grams: np.ndarray, language: str, is_held_out: bool
) -> pa.RecordBatch:
    distinct, counts = map(
        np.asarray, pc.value_counts(np.ascontiguousarray(grams)).flatten()
    )
    distinct = distinct.byteswap()
    columns = {
        "gram": distinct.view(np.int64),
        "seen": counts,
        "reserved": counts * is_held_out,
    }
    return pa.record_batch(
        {"lang": pa.repeat(language, len(counts)), **columns}
    ).filter(_is_predicted(distinct))
