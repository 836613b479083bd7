"""Skew-aware joins between facts and a table that may be too large to broadcast."""

import copy
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallywave.sizing import (
    broadcast_bytes,
    groups_per_task,
    rows_per_task,
    shuffle_tasks,
    stream_salts,
)
from tallywave.sources.workspace import materialize

# Maximum number of hot keys to split. Any other key has less than 1/_HOT_KEYS of the rows and is joined unsplit.
_HOT_KEYS = 10_000
# Expected number of sampled rows for a key with one task's worth of rows, when estimating key sizes.
_HITS_PER_TASK = 100
_BYTES_PER_VALUE = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``rows`` with their aggregate ``groups``, whose ``members`` column is the row count per key.

    A fixed number of the largest groups is broadcast to avoid shuffling their rows. Only the remaining rows
    are shuffled, and none of their keys can cause significant skew. Both inputs are read more than once.
    """
    hot_groups = F.broadcast(
        materialize(groups.orderBy(F.desc("members"), *keys).limit(_HOT_KEYS))
    )
    cold_rows = rows.join(hot_groups.select(*keys), list(keys), "left_anti")
    return rows.join(hot_groups, list(keys)).unionByName(
        cold_rows.join(groups, list(keys))
    )


def _measure_size_bytes(table: DataFrame) -> float:
    """Scan a table to estimate its size in bytes. Return infinity if it has nested columns."""
    if not all(isinstance(field.dataType, AtomicType) for field in table.schema):
        return math.inf
    var_width_cols = [
        field.name
        for field in table.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    size_exprs = [f"{_BYTES_PER_VALUE * len(table.columns)}L"]
    size_exprs += [f"coalesce(octet_length(`{name}`), 0)" for name in var_width_cols]
    (size_bytes,) = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return size_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a table and add a broadcast hint if it is within the broadcast threshold."""
    return (
        F.broadcast(table)
        if _measure_size_bytes(table) <= broadcast_bytes(table.sparkSession)
        else table
    )


class LookupTable:
    """A static table with few rows per key, materialized and measured once for reuse across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._table = materialize(table)
        self._keys = list(keys)
        self._bytes = _measure_size_bytes(self._table)

    def by(self, keys: Sequence[str]) -> "LookupTable":
        """Return a lookup over the same table with different join keys."""
        rekeyed = copy.copy(self)
        rekeyed._keys = list(keys)
        return rekeyed

    def join(
        self, facts: DataFrame, how: str = "inner", history: DataFrame | None = None
    ) -> DataFrame:
        """Join batch or streaming ``facts``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        The table is broadcast if it is small enough. Otherwise a salted shuffle join spreads each hot key's facts
        over several tasks and replicates the key's lookup rows to each of them. The join is null-safe.

        A stream cannot be sampled in advance, so its hot keys are estimated from ``history``, a batch of earlier
        facts. Without ``history``, every key gets a small fixed number of salts.
        """
        spark, table, keys, size_bytes = (
            self._table.sparkSession,
            self._table,
            self._keys,
            self._bytes,
        )
        if size_bytes <= broadcast_bytes(spark):
            return null_safe_join(facts, F.broadcast(table), keys, how)

        batch_facts = history if facts.isStreaming else facts
        if batch_facts is None:
            size_bytes *= stream_salts(spark)
            facts, table = (
                df.withColumn("_salts", F.lit(stream_salts(spark)))
                for df in (facts, table)
            )
        else:
            hot_keys = F.broadcast(_hot_keys(batch_facts, keys))
            facts, table = (
                null_safe_join(df, hot_keys, keys, "left").fillna({"_salts": 1})
                for df in (facts, table)
            )

        # Salt by partition ID: unlike a random salt it is stable on task retry, and unlike a hash it splits duplicates.
        facts = facts.withColumn("_salt", F.spark_partition_id() % F.col("_salts"))
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        if size_bytes / shuffle_tasks(spark) <= broadcast_bytes(spark):
            # Each partition of the table fits in memory, so use a shuffle hash join to avoid sorting the facts.
            table = table.hint("shuffle_hash")
        return null_safe_join(
            facts.drop("_salts"), table.drop("_salts"), [*keys, "_salt"], how
        ).drop("_salt")


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``facts`` with a single-use lookup ``table``. See :meth:`LookupTable.join`."""
    return LookupTable(table, keys).join(facts, how)


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` into partitions small enough to sort or group in memory.

    If the rows fit in one task, they are returned unchanged and Spark plans the shuffle.
    """
    num_tasks = math.ceil(count / groups_per_task(rows.sparkSession))
    return (
        rows.repartition(max(shuffle_tasks(rows.sparkSession), num_tasks), *keys)
        if num_tasks > 1
        else rows
    )


def aggregate_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    apart_by: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Aggregate ``rows`` by mostly unique ``keys``. The input is read more than once.

    Map-side aggregation saves nothing on such keys and makes each task buffer its entire input, so the rows are
    first repartitioned according to their count. Only rows with hot keys are aggregated before the shuffle.

    ``apart_by`` adds grouping columns that are not part of the partition key. Pass the row ``count`` if it is known.
    """
    count = rows.count() if count is None else count

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, *apart_by).agg(*aggregates)

    if count <= min(
        groups_per_task(rows.sparkSession), rows_per_task(rows.sparkSession)
    ):
        return aggregate(rows)
    hot_keys = F.broadcast(_hot_keys(rows, keys))
    if hot_keys.isEmpty():
        return aggregate(repartition_by_row_count(rows, keys, count))
    cold_rows = repartition_by_row_count(
        null_safe_join(rows, hot_keys, keys, "left_anti"), keys, count
    )
    return aggregate(cold_rows).union(
        aggregate(null_safe_join(rows, hot_keys, keys, "left_semi"))
    )


def _hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of salts each needs.

    Counts are estimated from a sample to avoid shuffling every key. They affect partitioning, never the join result.
    """
    fraction = min(1.0, _HITS_PER_TASK / rows_per_task(facts.sparkSession))
    num_salts = F.ceil(
        F.count("*") / (fraction * rows_per_task(facts.sparkSession))
    ).cast("int")
    salts_per_key = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_salts.alias("_salts"))
    )
    return materialize(
        salts_per_key.where("_salts > 1").orderBy(F.desc("_salts")).limit(_HOT_KEYS)
    )
