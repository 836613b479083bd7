"""Interpolated Kneser-Ney models of character 4-grams (Chen and Goodman, 1998).

All models are estimated in a single DataFrame. Lookups use sorted hash arrays, or a join if the models are too large.

An n-gram is packed into an unsigned 64-bit integer with 16 bits per symbol and the predicted symbol in the low bits,
so a right shift gives its context and a bit mask gives its suffixes.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.llm.arrays import mix64
from tallywave.plans.joins import lookup_join
from tallywave.sources.workspace import materialize

ORDER = 4
SYMBOL_BITS = 16


class HashArray(NamedTuple):
    """A read-only map stored as parallel arrays of sorted key hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the values for ``hashes`` along the last axis, using ``default`` for missing keys."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices].T, default)


class NgramLevel(NamedTuple):
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``) for one order."""

    shares: HashArray
    leftovers: HashArray


def _last_symbols(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (2 ** (SYMBOL_BITS * count) - 1)


def _ngram_suffix(length: int) -> Column:
    return (
        F.col("gram").bitwiseAND(2 ** (SYMBOL_BITS * length) - 1)
        if length < ORDER
        else F.col("gram")
    )


def _ngram_context(gram: Column | str) -> Column:
    return F.shiftrightunsigned(gram, SYMBOL_BITS)


def estimate_kneser_ney(counts: DataFrame) -> DataFrame:
    """Estimate the discounted probability (``share``) and backoff weight (``leftover``) per ``gram`` and ``level``.

    ``counts`` holds each distinct 4-``gram`` and its frequency (``seen``). Its other columns identify the model.
    """
    model_keys = [name for name in counts.columns if name not in ("gram", "seen")]
    levels = [counts.where("seen > 0").withColumn("level", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
        suffixes = (
            levels[-1]
            .groupBy(*model_keys, _ngram_suffix(order).alias("gram"))
            .agg(F.count("*").alias("seen"))
        )
        levels.append(suffixes.withColumn("level", F.lit(order)))
    grams = materialize(reduce(DataFrame.unionByName, levels))

    n1, n2 = (F.count_if(F.col("seen") == frequency) for frequency in (1, 2))
    discounts = grams.groupBy(*model_keys, "level").agg(
        ((n1 + 1) / (n1 + 2 * n2 + 2)).alias("discount")
    )
    # Window partitions are bounded: a context has at most one row per symbol.
    window = Window.partitionBy(*model_keys, "level", _ngram_context("gram"))
    total = F.sum("seen").over(window)
    num_successors = F.count("*").over(window)
    discount = F.col("discount")
    weights = {
        "share": (F.col("seen") - discount) / total,
        "leftover": discount * num_successors / total,
    }
    return materialize(
        lookup_join(grams, discounts, [*model_keys, "level"])
        .withColumns(weights)
        .drop("discount")
    )


def collect_models(table: DataFrame, languages: list[str]) -> list[list[NgramLevel]]:
    """Collect each language's model levels to the driver, from order 1 up. The caller must check the table's size."""
    rows = table.select("lang", "level", "gram", "share", "leftover").toArrow()

    def build_level(language: str, order: int) -> NgramLevel:
        level_rows = rows.filter(
            (pc.field("lang") == language) & (pc.field("level") == order)
        )
        grams, probs, backoffs = map(
            np.asarray, level_rows.select(["gram", "share", "leftover"])
        )
        contexts, first_indices = np.unique(
            grams.view(np.uint64) >> SYMBOL_BITS, return_index=True
        )
        return NgramLevel(
            HashArray.of(grams.view(np.uint64), probs),
            HashArray.of(contexts, backoffs[first_indices]),
        )

    return [
        [build_level(language, order) for order in range(1, ORDER + 1)]
        for language in languages
    ]


def surprisals(models: list[list[NgramLevel]], grams: np.ndarray) -> np.ndarray:
    """Return the surprisal in bits of the last symbol of each 4-gram (columns) under each model (rows)."""
    probabilities = np.full((len(models), len(grams)), 2.0**-SYMBOL_BITS)
    for order, levels in enumerate(zip(*models), 1):
        # Lookups are several times faster on sorted, deduplicated hashes.
        suffixes, suffix_indices = np.unique(
            mix64(_last_symbols(grams, order)), return_inverse=True
        )
        contexts, context_indices = np.unique(
            mix64(_last_symbols(grams, order) >> SYMBOL_BITS), return_inverse=True
        )
        for row, level in zip(probabilities, levels):
            row *= level.leftovers.get(contexts, 1.0)[context_indices]
            row += level.shares.get(suffixes, 0.0)[suffix_indices]
    return -np.log2(probabilities)


def compute_surprisals_by_join(
    table: DataFrame, languages: list[str], grams: DataFrame
) -> DataFrame:
    """Return per-language ``bits`` for each distinct 4-``gram``. Like :func:`surprisals`, for a table of any size."""
    # Backoff weights are keyed by the negated level.
    entries = table.select(
        "lang", "level", F.col("gram").alias("key"), F.col("share").alias("value")
    ).union(
        table.select(
            "lang", -F.col("level"), _ngram_context("gram"), "leftover"
        ).distinct()
    )
    orders = range(1, ORDER + 1)
    keys = {order: _ngram_suffix(order) for order in orders} | {
        -order: _ngram_context(_ngram_suffix(order)) for order in orders
    }
    lookups = F.array(
        *(
            F.struct(F.lit(level).alias("level"), key.alias("key"))
            for level, key in keys.items()
        )
    )
    matched = lookup_join(
        grams.select("gram", F.inline(lookups)), entries, ["level", "key"]
    )

    def get_level_value(level: int, default: float) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("level") == level, F.col("value"))), F.lit(default)
        )

    probability = F.lit(2.0**-SYMBOL_BITS)
    for order in orders:
        probability = probability * get_level_value(-order, 1.0) + get_level_value(
            order, 0.0
        )
    scores = matched.groupBy("gram", "lang").agg((-F.log2(probability)).alias("bits"))
    per_gram = scores.groupBy("gram").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "bits"))).alias("bits")
    )
    ordered = F.transform(
        F.lit(languages),
        lambda name: F.coalesce(F.try_element_at("bits", name), F.lit(SYMBOL_BITS)),
    )
    return per_gram.withColumn("bits", ordered)
