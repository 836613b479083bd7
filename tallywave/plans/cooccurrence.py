"""Item co-occurrence counts, computed without exploding each basket into item pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.plans.joins import lookup_join
from tallywave.plans.ranking import with_position
from tallywave.sources.workspace import materialize

_WORD_BITS = 32


def cooccurrence(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_baskets: int = 1
) -> DataFrame:
    """Count the baskets for each pair of items that co-occur in at least ``min_baskets`` baskets.

    ``df`` must have one row per basket and item. The result has ``item_a < item_b``, ``baskets_both``,
    ``baskets_a`` and ``baskets_b``.

    Each basket is encoded as bitmasks over the item indices, and identical baskets are deduplicated with a count.
    The masks are then summed into per-item counters, so the shuffle is no larger than the result.
    """
    item_counts = (
        df.groupBy(item_col)
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
    items = materialize(
        with_position(item_counts, [], [item_col]).select(
            item_col, "baskets", "position"
        )
    )
    basket_masks = (
        lookup_join(df, items.drop("baskets"), [item_col])
        .groupBy(*basket_cols, F.expr(f"position div {_WORD_BITS}").alias("word"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int(position % {_WORD_BITS})))").alias("mask")
        )
        .groupBy(*basket_cols)
        .agg(F.sort_array(F.collect_list(F.struct("word", "mask"))).alias("words"))
        .groupBy("words")
        .agg(F.count("*").alias("copies"))
    )
    basket_items = basket_masks.select("words", "copies", F.inline("words")).selectExpr(
        "words",
        "copies",
        f"""explode(transform(filter(sequence(0, {_WORD_BITS - 1}), bit -> bit_get(mask, bit) = 1),
                              bit -> word * {_WORD_BITS} + bit)) AS position_a""",
    )
    counters_sql = ", ".join(
        f"sum(bit_get(mask, {bit}) * copies)" for bit in range(_WORD_BITS)
    )
    pairs = (
        basket_items.select("position_a", "copies", F.inline("words"))
        .where(f"word >= position_a div {_WORD_BITS}")
        .groupBy("position_a", "word")
        .agg(F.expr(f"array({counters_sql})").alias("counters"))
        .selectExpr("position_a", "word", "posexplode(counters) AS (bit, baskets_both)")
        .withColumn("position_b", F.expr(f"word * {_WORD_BITS} + bit"))
        .where(f"position_a < position_b AND baskets_both >= {max(min_baskets, 1)}")
    )
    for side in "ab":
        pairs = pairs.join(
            items.toDF(f"item_{side}", f"baskets_{side}", f"position_{side}"),
            f"position_{side}",
        )
    return pairs.select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b")
