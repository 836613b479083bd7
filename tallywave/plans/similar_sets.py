"""Exact Jaccard similarity self-join that scales to large groups of mutually similar sets.

Only sets that share a blocking key are compared (see :mod:`tallywave.plans.overlap_keys`). Low-frequency keys
generate candidate pairs, which a join verifies. Hot keys would generate too many pairs, so their sets are grouped
into blocks instead. Each pair of blocks sharing a hot key (a tile) is compared once as matrices, without
materializing pairs as rows. Blocks that share no hot key are not compared, even if they are transitively connected.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywave.functions.sparse import dot_products
from tallywave.plans.components import connected_components, merge_labels
from tallywave.plans.joins import lookup_join
from tallywave.plans.overlap_keys import OverlapRule, shared_blocking_keys
from tallywave.plans.ranking import with_position
from tallywave.shipping import ship_package
from tallywave.sources.workspace import materialize

_FEW_HOLDERS = 32
_SETS_PER_BLOCK = 1000
_ELEMENTS_PER_BLOCK = 200_000
_TILE = ["cluster", "low", "high"]


def _candidate_pairs(
    keys: DataFrame, probe_keys: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the distinct pairs of size-compatible sets where a probe key of ``b`` matches a key of ``a``."""
    return (
        keys.selectExpr("key", "id AS a", "size AS size_a")
        .join(probe_keys.selectExpr("key", "id AS b", "size AS size_b"), "key")
        .where("size_a < size_b OR size_a = size_b AND a < b")
        .where(rule.holds("size_a", "size_a", "size_b"))
        .select("a", "b")
        .distinct()
    )


def _verify_candidate_pairs(
    members: DataFrame, candidates: DataFrame, rule: OverlapRule
) -> DataFrame:
    def alias_members(side: str) -> DataFrame:
        return members.selectExpr(
            f"id AS {side}",
            f"size AS size_{side}",
            f"copies AS copies_{side}",
            "element",
        )

    return (
        lookup_join(alias_members("a"), materialize(candidates), ["a"])
        .join(alias_members("b"), ["b", "element"])
        .groupBy("a", "b", "size_a", "size_b", "copies_a", "copies_b")
        .agg(F.count("*").alias("overlap"))
        .where(rule.holds("overlap", "size_a", "size_b"))
        .selectExpr(
            "stack(2, a, b, copies_b, b, a, copies_a) AS (id, connected_to, links)"
        )
    )


def _is_hot_key() -> Column:
    # Sets too large for a block fall back to the join, which distributes their elements across tasks.
    return (F.col("holders") > _FEW_HOLDERS) & (F.col("size") <= _ELEMENTS_PER_BLOCK)


def plan_blocks(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``cluster`` and ``block`` of each set matched by a hot key, and the block pairs to compare.

    Within a cluster, sets are sorted by the smallest id they share a key with, to co-locate sets with the same
    keys. A block pair is identified by its ``cluster`` and its ``low`` and ``high`` blocks, which may be equal.
    """
    is_probe = F.col("searches") & _is_hot_key()
    hubs = (
        keys.where(is_probe)
        .groupBy("key")
        .agg(F.min("id").alias("hub"), F.max("size").alias("largest"))
    )
    hot_keys = materialize(
        lookup_join(keys.withColumn("searches", is_probe), hubs, ["key"]).where(
            "size <= largest"
        )
    )
    clusters = connected_components(hot_keys.select("id", "hub")).toDF("id", "cluster")

    # Large sets occupy multiple slots, which bounds both the element count and the set count of a block.
    slot = F.explode(
        F.sequence(
            F.lit(1), F.ceil(F.col("size") * _SETS_PER_BLOCK / _ELEMENTS_PER_BLOCK)
        )
    )
    slots = (
        hot_keys.groupBy("id", "size")
        .agg(F.min("hub").alias("hub"))
        .join(clusters, "id")
        .withColumn("place", slot)
    )
    block = F.expr(f"(min(position) - 1) div {_SETS_PER_BLOCK} AS block")
    blocks = materialize(
        with_position(slots, ["cluster"], ["hub", "id", "place"])
        .groupBy("id", "cluster")
        .agg(block)
    )

    by_key = (
        hot_keys.join(blocks, "id")
        .groupBy("key", "cluster", "block")
        .agg(F.bool_or("searches").alias("searches"))
    )
    by_key = materialize(by_key)
    block_pairs = lookup_join(
        by_key, by_key.where("searches").selectExpr("key", "block AS other"), ["key"]
    )
    return blocks, materialize(
        _with_tile(block_pairs, "block", "other").select(_TILE).distinct()
    )


def _with_tile(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.withColumns(
        {"low": F.least(left_col, right_col), "high": F.greatest(left_col, right_col)}
    )


def _exclude_tiled_pairs(
    candidates: DataFrame, blocks: DataFrame, tiles: DataFrame
) -> DataFrame:
    for side in "ab":
        candidates = candidates.join(
            blocks.toDF(side, f"cluster_{side}", f"block_{side}"), side, "left"
        )
    with_cluster = candidates.withColumn(
        "cluster", F.expr("if(cluster_a = cluster_b, cluster_a, NULL)")
    )
    return lookup_join(
        _with_tile(with_cluster, "block_a", "block_b"), tiles, _TILE, "left_anti"
    ).select("a", "b")


def _links_in_tiles(
    members: DataFrame, blocks: DataFrame, tiles: DataFrame, rule: OverlapRule
) -> DataFrame:
    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("id", "size", "copies")
        )
        left, right = (
            np.flatnonzero(tile["block"] == tile[side]) for side in ("low", "high")
        )
        overlap = dot_products(tile.iloc[left], tile.iloc[right])
        union = np.add.outer(sizes[left], sizes[right]) - overlap
        is_similar = (overlap >= rule.at_least) & (
            100 * overlap >= rule.percent * union
        )
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if len(left) == len(tile) else is_similar
        )
        src, dst = left[rows], right[columns]
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        labels = merge_labels(np.arange(len(tile)), src, dst)
        return pd.DataFrame(
            {"id": ids, "connected_to": ids[labels], "links": link_counts}
        )[link_counts > 0]

    ship_package(members.sparkSession)
    sets = (
        lookup_join(members, blocks, ["id"])
        .groupBy("cluster", "block", "id", "size", "copies")
        .agg(F.collect_list("element").alias("features"))
        .withColumn("weights", F.array_repeat(F.lit(1), F.size("features")))
    )
    tile_blocks = tiles.selectExpr(
        *_TILE, "explode(array_distinct(array(low, high))) AS block"
    )
    tiled_sets = lookup_join(sets, tile_blocks, ["cluster", "block"])
    return tiled_sets.groupBy(_TILE).applyInPandas(
        compare_tile, "id string, connected_to string, links bigint"
    )


def similarity_groups(members: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return the ``links`` count and connected ``component`` (its smallest id) of each set with a similar set.

    ``members`` has one row per string ``id`` and integer ``element``. Each row also has the set's ``size``, its
    ``copies`` (its weight in other sets' link counts), and the element's ``crowd`` (the number of sets containing
    it). Elements unique to one set may be omitted, but still count toward its size.
    """
    keys = shared_blocking_keys(members, rule)
    candidates = _candidate_pairs(
        keys, keys.where(F.col("searches") & ~_is_hot_key()), rule
    )
    if keys.where(F.col("searches") & _is_hot_key()).isEmpty():
        links = _verify_candidate_pairs(members, candidates, rule)
    else:
        blocks, tiles = plan_blocks(keys)
        untiled_links = _verify_candidate_pairs(
            members, _exclude_tiled_pairs(candidates, blocks, tiles), rule
        )
        links = untiled_links.union(_links_in_tiles(members, blocks, tiles, rule))

    links = materialize(links)
    components = connected_components(links.select("id", "connected_to")).toDF(
        "id", "component"
    )
    return links.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
