"""Language identification: select the Kneser-Ney character model with the lowest cross-entropy per character.

Models are trained on the 4-gram counts of all labelled texts, without pruning. Two-fold cross-validation lets every
text contribute to calibrating the score and the rejection threshold.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.batches import ID_ONLY, flatten_list_array
from tallywave.llm.columns import sanitize_utf8, with_aliases
from tallywave.llm.cross_entropy import LETTER, CharacterModels, count_ngrams
from tallywave.llm.kneser_ney import estimate_kneser_ney
from tallywave.llm.supervision import held_out
from tallywave.llm.tables import load_corpus_table
from tallywave.plans.ranking import with_position
from tallywave.sources.workspace import materialize

UNDETERMINED = "und"

_SHARPNESS_GRID = np.geomspace(0.05, 20, 40).tolist()
# Above roughly this length, variation in cross-entropy comes from style rather than sampling noise.
_STEADY_LENGTH = 500
# Texts are never rejected for a language with fewer calibration texts than this.
_MIN_CALIBRATION_TEXTS = 5

_Values = TypeVar("_Values", Column, np.ndarray)


@dataclass(frozen=True)
class LanguageSettings:
    """Language identification settings. ``false_rejections`` is the allowed false rejection rate.

    ``broadcast_entries`` limits the model entries held per task. The rest are joined, so it does not affect results.
    """

    false_rejections: float = 0.005
    max_calibration_texts: int = 10_000
    broadcast_entries: int = 2_000_000


@dataclass(frozen=True)
class Calibration:
    """Median cross-entropy per language (``typical``), rejection threshold on excess entropy, and score sharpness."""

    typical: list[float]
    max_excess: float = np.inf
    sharpness: float = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and their calibration."""

    characters: CharacterModels
    calibration: Calibration

    @property
    def languages(self) -> list[str]:
        return self.characters.languages


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model per ``lang`` on ``text``. Rows without a language or a letter are skipped; duplicates are counted."""
    labelled = docs.select(sanitize_utf8(), F.col("lang").cast("string"))
    labelled = labelled.where(F.isnotnull("lang") & F.col("text").rlike(LETTER))
    # Hash the text so that duplicates fall in the same fold.
    labelled = labelled.withColumn("draw", F.xxhash64("text", "lang"))
    labelled = labelled.withColumn("reserved", F.col("draw") % 2 == 0)
    counts = count_ngrams(labelled)
    languages = sorted(
        language for (language,) in counts.select("lang").distinct().collect()
    )

    stack_expr = "stack(3, 'whole', seen, 'reserved', reserved, 'others', seen - reserved) AS (part, seen)"
    table = estimate_kneser_ney(counts.selectExpr("lang", "gram", stack_expr))

    def load_models(split: str) -> CharacterModels:
        return CharacterModels.load(
            table.where(F.col("part") == split), languages, settings.broadcast_entries
        )

    even_fold = load_models("others").measure(
        labelled.where("reserved"), ["lang", "draw"]
    )
    odd_fold = load_models("reserved").measure(
        labelled.where("NOT reserved"), ["lang", "draw"]
    )
    return LanguageModel(
        load_models("whole"), _calibrate(even_fold.union(odd_fold), languages, settings)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ID_ONLY
) -> DataFrame:
    """Return ``keep``, ``lang_pred``, its probability ``score``, ``cross_entropy`` and ``rejected`` for each input row.

    Texts are never truncated. Ties go to the language that sorts first. ``rejected`` flags a text that exceeds the
    rejection threshold even for its best language. A text that is null or has no letter, and any text if the model has
    no languages, is ``und`` and rejected, with score 0 and a null cross-entropy. Duplicate rows get identical
    results, columns outside ``keep`` are ignored, and empty input returns no rows.
    """
    calibration = model.calibration
    min_entropy = F.col("lowest")
    length = F.col("length")
    best_index = F.array_position("entropies", min_entropy).cast("int")
    best_language = F.element_at(
        F.lit(model.languages).cast("array<string>"), best_index
    )
    baseline = F.element_at(
        F.lit(calibration.typical).cast("array<double>"), best_index
    )
    odds = F.transform(
        "entropies",
        lambda entropy: _relative_odds(
            entropy - min_entropy, length, calibration.sharpness
        ),
    )
    predictions = {
        "lang_pred": F.coalesce(best_language, F.lit(UNDETERMINED)),
        "score": F.when(min_entropy.isNull(), 0.0).otherwise(
            1 / F.aggregate(odds, F.lit(0.0), operator.add)
        ),
        "cross_entropy": min_entropy,
        "rejected": F.coalesce(
            _excess_entropy(min_entropy - baseline, length) > calibration.max_excess,
            F.lit(True),
        ),
    }

    aliased, aliases = with_aliases(docs)
    passthrough = {
        name: aliases[docs.columns.index(name)]
        for name in keep
        if name.lower() not in predictions
    }
    scored = model.characters.measure(aliased, list(passthrough.values()))
    with_min_entropy = scored.withColumn(
        "lowest", F.expr("if(has_letter, array_min(entropies), NULL)")
    )
    return with_min_entropy.select(*passthrough.values(), *predictions.values()).toDF(
        *passthrough, *predictions
    )


def _relative_odds(gap: _Values, length: _Values, sharpness: float) -> _Values:
    """Return a language's odds relative to the best. Uses ``sqrt(length)`` because characters are not independent."""
    return 2.0 ** (-sharpness * length**0.5 * gap)


def _excess_entropy(gap: _Values, length: _Values) -> _Values:
    """Normalize the gap from a language's median cross-entropy, allowing for the higher variance of short texts."""
    return gap / (1 / length + 1 / _STEADY_LENGTH) ** 0.5


def _calibrate(
    scored: DataFrame, languages: list[str], settings: LanguageSettings
) -> Calibration:
    """Fit the score sharpness and rejection threshold on the out-of-fold cross-entropies in ``scored``.

    All texts are used, after deduplication.
    """
    if not languages:
        return Calibration([])
    label_index = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    samples = scored.select(
        "draw", "length", "entropies", label_index.alias("truth")
    ).dropDuplicates(["draw"])
    samples = materialize(samples.withColumn("own", F.get("entropies", "truth")))

    medians = _median_entropies(samples)
    baselines = [medians.get(index, np.inf) for index in range(len(languages))]
    max_excess = (
        _excess_quantile(samples, baselines, 1 - settings.false_rejections)
        if medians
        else np.inf
    )
    return Calibration(baselines, max_excess, _fit_sharpness(samples, len(languages)))


def _median_entropies(samples: DataFrame) -> dict[int, float]:
    """Return the exact median cross-entropy of each language that has enough texts."""
    ranked = with_position(
        samples.select("truth", "own", "draw"), ["truth"], ["own", "draw"]
    )
    median_rows = ranked.where(
        f"group_size >= {_MIN_CALIBRATION_TEXTS} AND abs(2 * position - group_size - 1) <= 1"
    )
    return dict(median_rows.groupBy("truth").agg(F.avg("own")).collect())


def _excess_quantile(
    samples: DataFrame, baselines: list[float], quantile: float
) -> float:
    """Return the exact ``quantile`` of excess entropy over texts whose language has a finite baseline."""
    excess = _excess_entropy(
        F.col("own") - F.get(F.lit(baselines), "truth"), F.col("length")
    )
    eligible = samples.select(excess.alias("excess"), "draw").where(
        F.col("excess") > -np.inf
    )
    ranked = with_position(eligible, [], ["excess", "draw"])
    return ranked.where(
        F.col("position") - 1 == F.ceil((F.col("group_size") - 1) * quantile)
    ).first()["excess"]


def _fit_sharpness(samples: DataFrame, num_languages: int) -> float:
    """Grid search for the sharpness that minimizes the squared error of the scores over all texts."""
    num_texts = samples.count()

    def compute_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies = flatten_list_array(batch["entropies"])[0].reshape(
                -1, num_languages
            )
            gaps, lengths = (
                entropies - entropies.min(axis=1, keepdims=True),
                np.asarray(batch["length"])[:, None],
            )
            targets = (
                np.eye(num_languages)[np.asarray(batch["truth"])] * num_texts + 1
            ) / (num_texts + num_languages)
            grid_odds = (
                _relative_odds(gaps, lengths, sharpness)
                for sharpness in _SHARPNESS_GRID
            )
            errors = [
                ((odds / odds.sum(axis=1, keepdims=True) - targets) ** 2).sum()
                for odds in grid_odds
            ]
            yield pa.record_batch({"sharpness": _SHARPNESS_GRID, "error": errors})

    errors = samples.select("truth", "length", "entropies").mapInArrow(
        compute_errors, "sharpness double, error double"
    )
    totals = dict(errors.groupBy("sharpness").agg(F.sum("error")).collect())
    return min(_SHARPNESS_GRID, key=totals.get)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all documents, using models trained on 80% of them."""
    docs = load_corpus_table(spark, data_dir, "documents")
    holdout = held_out(folds=5, fold=0)
    predictions = identify_languages(docs, fit_languages(docs.where(~holdout)))
    return predictions.select(
        "doc_id", holdout, "lang_pred", "score", "cross_entropy", "rejected"
    )
