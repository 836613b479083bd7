"""Running aggregates and lag/lead values per key, without sorting all of a key's rows in a single task.

Each key's rows are split into ordered buckets. A first pass over one summary row per bucket computes each bucket's
carry-in value. That value is prepended to the bucket as an extra row, and each bucket is then scanned independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding (or following) rows. The function must also merge its own partial results."""

    value: str
    aggregate: Callable[[str], Column]
    includes_row: bool
    looks_ahead: bool = False

    def scan(self, column: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Build the window expression that aggregates ``column``. A carry-in row always sorts first."""
        # Look ahead by reversing the sort order, because Spark recomputes a shrinking frame for every row.
        ordering = map(F.desc if self.looks_ahead else F.asc, order)
        window = Window.partitionBy(*keys).orderBy("_is_own", *ordering)
        frame_end = Window.currentRow if self.includes_row else -1
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(expr: str) -> RunningAggregate:
    """Define the cumulative sum of a SQL expression, including the current row."""
    return RunningAggregate(expr, F.sum, includes_row=True)


def running_max(expr: str) -> RunningAggregate:
    """Define the cumulative maximum of a SQL expression, including the current row."""
    return RunningAggregate(expr, F.max, includes_row=True)


def max_before(expr: str) -> RunningAggregate:
    """Define the maximum over preceding rows. Equivalent to ``lag`` for monotonically increasing values."""
    return RunningAggregate(expr, F.max, includes_row=False)


def min_after(expr: str) -> RunningAggregate:
    """Define the minimum over following rows. Equivalent to ``lead`` for monotonically increasing values."""
    return RunningAggregate(expr, F.min, includes_row=False, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add the running aggregates in ``columns``, partitioned by ``keys`` and sorted by ``order`` (nulls first).

    ``bucket`` must be non-decreasing in the sort order, e.g. the day or hour of a timestamp. For a given key, a
    window partition holds at most one bucket's rows, or one summary row per bucket.
    """
    bucket_keys = [*keys, "_bucket"]
    values = {}
    totals = []
    across_buckets = {}
    within_bucket = {}
    for name, spec in columns.items():
        values[name] = F.expr(spec.value)
        totals.append(spec.aggregate(name).alias(name))
        across_buckets[name] = replace(spec, includes_row=False).scan(
            name, keys, ["_bucket"]
        )
        within_bucket[name] = spec.scan(name, bucket_keys, order)

    bucketed = rows.withColumns({"_bucket": bucket, "_is_own": F.lit(True), **values})
    carry_in = (
        bucketed.groupBy(bucket_keys)
        .agg(F.lit(False).alias("_is_own"), *totals)
        .withColumns(across_buckets)
    )
    scanned = bucketed.unionByName(carry_in, allowMissingColumns=True).withColumns(
        within_bucket
    )
    return scanned.where("_is_own").drop("_bucket", "_is_own")
