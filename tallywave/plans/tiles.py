"""Blockwise pairwise comparison within arbitrarily large groups, with bounded task size."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, GroupedData


def _tiles(df: DataFrame, group_col: str, side: str, other_side: str) -> GroupedData:
    tiled = df.selectExpr(
        "* EXCEPT (left_blocks, right_blocks)",
        f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
        f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    return tiled.toDF(*tiled.columns).groupBy(group_col, "left_block", "right_block")


def compare_in_blocks(
    left: DataFrame,
    right: DataFrame,
    group_col: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Hash both sides of each group into blocks by ``id``, and apply ``compare`` to every left/right block pair.

    Every row must have its group's block counts in ``left_blocks`` and ``right_blocks``. ``compare`` should return
    a few rows per input row rather than one per pair.
    """

    def compare_tile(
        left_block: pd.DataFrame, right_block: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if left_block.empty or right_block.empty
            else compare(left_block, right_block)
        )

    tiles = _tiles(left, group_col, "left", "right").cogroup(
        _tiles(right, group_col, "right", "left")
    )
    return tiles.applyInPandas(compare_tile, schema)
