"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in about
log(n) iterations even for a chain of n nodes, and never collects a node's neighbours in a single task.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywave.plans.joins import join_skewed_groups
from tallywave.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label every ``node`` of a two-column edge list with the smallest node of its ``component``."""
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges = materialize(edges.where("high <> low").distinct())
        nodes = _neighbourhoods(
            edges.selectExpr("explode(array(high, low)) AS node", "low")
        )
        if nodes.where("smallest < node AND members > 1").count() == 0:
            return nodes.select("node", F.col("smallest").alias("component"))
        edges = _small_star(_large_star(edges, nodes))


def _neighbourhoods(endpoints: DataFrame) -> DataFrame:
    return materialize(
        endpoints.groupBy("node").agg(
            F.count("*").alias("members"), F.min("low").alias("smallest")
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the smallest node in that endpoint's neighbourhood."""
    return join_skewed_groups(edges.toDF("high", "node"), nodes, ["node"]).select(
        "high", "smallest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    endpoints = edges.toDF("node", "low")
    joined = join_skewed_groups(endpoints, _neighbourhoods(endpoints), ["node"])
    return joined.selectExpr("if(low = smallest, node, low) AS high", "smallest AS low")


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of the union-find ``labels``, which map each index to the smallest in its component.

    This lets a task emit one row per connected node instead of one per edge.
    """
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
