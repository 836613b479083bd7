"""Exact row numbering within groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.plans.joins import null_safe_join
from tallywave.sources.workspace import materialize


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` and a ``group_size`` to each row, grouping by ``keys`` and sorting by ``order``.

    Rows are sorted in range partitions of similar size, then offset by the group's row count in preceding
    partitions. ``order`` should have no ties, because tied rows cannot be split across partitions.
    """
    numbered = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*keys)
    offsets = (
        numbered.groupBy(*keys, "_range")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *keys,
            "_range",
            (
                F.sum("size").over(window.orderBy("_range"))
                - F.col("size")
                - F.col("first_row")
            ).alias("_shift"),
            F.sum("size").over(window).alias("group_size"),
        )
    )
    return (
        null_safe_join(numbered, offsets, [*keys, "_range"])
        .withColumn("position", F.expr("_row + _shift + 1"))
        .drop("_range", "_row", "_shift")
    )


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``.

    For limits up to 1000, Spark pushes the limit down to each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)
