"""Detect device fleets: subscriber lines with synchronized usage events, which is typical of machines.

A ``moment`` identifies an event by category and timestamp. It is stored as a 64-bit hash to reduce shuffle size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.plans.joins import lookup_join
from tallywave.plans.overlap_keys import OverlapRule
from tallywave.plans.similar_sets import similarity_groups
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize

# Two subscribers are linked if they share at least five events and have a Jaccard similarity of at least 40%.
LINK_RULE = OverlapRule(at_least=5, percent=40)


def _group_equivalent_subscribers(
    events: DataFrame, shared_events: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return link candidates with the representative (``leader``) and size (``twins``) of their equivalence class.

    Equivalent subscribers have the same event count and the same shared events, so they have the same links and only
    the representative needs to be compared. A fully synchronized fleet of any size needs no pairwise comparisons.
    """
    digest_cols = ["digest_high", "digest_low"]
    group_keys = ["size", "shared", *digest_cols]
    digest_aggs = [
        F.bit_xor(F.xxhash64(F.lit(name), "moment")).alias(name) for name in digest_cols
    ]
    subscribers = materialize(
        shared_events.groupBy("number")
        .agg(F.count("*").alias("shared"), *digest_aggs)
        .join(events.groupBy("number").agg(F.count("*").alias("size")), "number")
        .where(rule.holds("shared", "size", "shared"))
    )
    representatives = subscribers.groupBy(group_keys).agg(
        F.min("number").alias("leader"), F.count("*").alias("twins")
    )
    return lookup_join(subscribers, representatives, group_keys).drop(*digest_cols)


def find_lockstep_groups(
    records: DataFrame, rule: OverlapRule = LINK_RULE
) -> DataFrame:
    """Return each linked subscriber with their degree (``links``) and connected component.

    ``group_id`` is the smallest subscriber number in the component.
    """
    valid_df = records.dropna(subset=["number", "signature", "event_ts"])
    events = materialize(
        valid_df.select(
            "number", F.xxhash64("signature", "event_ts").alias("moment")
        ).distinct()
    )
    event_counts = (
        events.groupBy("moment").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    shared_events = materialize(
        lookup_join(events, materialize(event_counts), ["moment"])
    )
    subscribers = materialize(
        _group_equivalent_subscribers(events, shared_events, rule)
    )

    representatives = subscribers.where("number = leader")
    set_elements = lookup_join(
        shared_events, representatives.select("number", "size", "twins"), ["number"]
    ).selectExpr(
        "number AS id", "moment AS element", "size", "twins AS copies", "crowd"
    )
    intra_class_links = F.when(
        rule.holds("shared", "size", "size"), F.col("twins") - 1
    ).otherwise(0)
    linked = materialize(
        representatives.join(
            similarity_groups(materialize(set_elements), rule),
            F.expr("leader = id"),
            "left",
        )
        .select(
            "leader",
            "twins",
            F.coalesce("component", "leader").alias("group_id"),
            (intra_class_links + F.zeroifnull("links")).alias("links"),
        )
        .where("links > 0")
    )
    groups = lookup_join(
        linked,
        linked.groupBy("group_id").agg(F.sum("twins").alias("group_size")),
        ["group_id"],
    )
    return lookup_join(
        subscribers.select("number", "leader"), groups, ["leader"]
    ).select("number", "group_id", "group_size", "links")


def lockstep_subscriber_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleets of lines with synchronized usage, so that profiles and campaigns can handle them separately."""
    return find_lockstep_groups(load_table(spark, data_dir, "usage_records"))
