"""Blocking keys for Jaccard similarity joins. Any two similar sets share at least one key. There are two types:

* Single keys. With elements ordered from rare to frequent, the entire overlap lies at or after the first shared
  element, so a set's most frequent elements need not be keys (the prefix filter of Chaudhuri et al., 2006).
* Pair keys. If elements are hashed into k classes, two of the first k + 1 shared elements fall into the same
  class (Wang et al., "Local Similarity Search for Unstructured Text", 2016). Unrelated sets rarely share
  a pair key, even when there are so many sets that every individual element is frequent.

Every set is indexed under both key types, and probes with one type for sets no larger than itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.plans.joins import lookup_join
from tallywave.sources.workspace import materialize

_TIERS_PER_DOUBLING = 32

# Pair keys include more frequent elements. Fall back to single keys when pairs yield over this many times the candidates.
_PAIR_KEY_ALLOWANCE = 10


@dataclass(frozen=True)
class OverlapRule:
    """Set similarity thresholds: a minimum overlap (``at_least``) and a minimum Jaccard similarity (``percent``)."""

    at_least: int
    percent: int

    def __post_init__(self):
        if self.at_least < 2:
            raise ValueError("similar sets must share at least two elements")

    def holds(self, overlap: str, size_a: str, size_b: str) -> Column:
        """Build the similarity predicate from SQL expressions for the overlap and the two set sizes."""
        union_size = f"{size_a} + {size_b} - {overlap}"
        return F.expr(
            f"{overlap} >= {self.at_least} AND 100 * {overlap} >= {self.percent} * ({union_size})"
        )

    def least_overlap(self, size: str) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return F.expr(
            f"greatest({self.at_least}, ({size} * {self.percent} + 99) div 100)"
        )


def _rank_elements(members: DataFrame, rule: OverlapRule) -> DataFrame:
    """Add ``ahead``: for each element, the number of elements of its set in the same or a later tier.

    Elements are ordered by frequency tier rather than individually, to avoid sorting very large sets.
    """
    tier = F.floor(F.log2("crowd")) * _TIERS_PER_DOUBLING + F.pmod(
        F.hash("element"), _TIERS_PER_DOUBLING
    )
    tiered = members.where(F.col("size") >= rule.at_least).select(
        "id", "size", "element", tier.alias("tier")
    )
    suffix_size = F.sum(F.count("*")).over(
        Window.partitionBy("id").orderBy(F.desc("tier"))
    )
    tiers = tiered.groupBy("id", "tier").agg(suffix_size.alias("ahead"))
    return tiered.join(tiers, ["id", "tier"]).withColumn(
        "least_overlap", rule.least_overlap("size")
    )


def _single_keys(ranked: DataFrame) -> DataFrame:
    return ranked.where("ahead >= least_overlap").selectExpr(
        "id", "size", "element AS key", "'single' AS searches_by"
    )


def _pair_keys(ranked: DataFrame) -> DataFrame:
    """Build keys from element pairs in the same hash class. A class has about five elements regardless of set size.

    The number of classes is the largest power of two not exceeding half the probing set's minimum overlap.
    The larger set of a pair probes, so each set is also indexed under the class counts that larger sets use.
    """

    def class_exponent(overlap: str) -> Column:
        return F.length(F.bin(overlap)) - 2

    is_probe_key = F.col("exponent") == class_exponent("least_overlap")
    return (
        ranked.withColumn(
            "exponent",
            F.explode(
                F.sequence(class_exponent("least_overlap"), class_exponent("size"))
            ),
        )
        .withColumns(
            {
                "classes": F.expr("shiftleft(1L, exponent)"),
                "searches_by": F.when(is_probe_key, "double"),
            }
        )
        .where("ahead >= greatest(least_overlap - classes, classes)")
        .groupBy(
            "id",
            "size",
            "searches_by",
            "classes",
            F.pmod(F.xxhash64("element"), "classes"),
        )
        .agg(F.sort_array(F.collect_list("element")).alias("elements"))
        .select("*", F.posexplode("elements").alias("position", "second"))
        .withColumn("first", F.explode(F.slice("elements", F.lit(1), "position")))
        .select(
            "id",
            "size",
            F.xxhash64("classes", "first", "second").alias("key"),
            "searches_by",
        )
    )


def shared_blocking_keys(members: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row per set and shared ``key``, with the block size (``holders``) and a probe flag (``searches``).

    For any two similar sets, the larger probes with a key that indexes the smaller. If their sizes are equal, both do.
    """
    ranked = _rank_elements(members, rule)
    keys = materialize(_single_keys(ranked).union(_pair_keys(ranked)))
    block_sizes = (
        keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    shared_keys = materialize(lookup_join(keys, materialize(block_sizes), ["key"]))

    def count_candidates(key_type: str) -> Column:
        return F.sum(
            F.when(F.col("searches_by") == key_type, F.col("holders") - 1).otherwise(0)
        )

    probe_type = F.when(
        count_candidates("double") > _PAIR_KEY_ALLOWANCE * count_candidates("single"),
        "single",
    ).otherwise("double")
    probe_types = materialize(shared_keys.groupBy("id").agg(probe_type.alias("choice")))
    return lookup_join(shared_keys, probe_types, ["id"]).selectExpr(
        "id", "size", "key", "holders", "searches_by <=> choice AS searches"
    )
