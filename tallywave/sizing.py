"""Tuning limits that size query plans for the cluster. They are read from the session, so ``--conf`` sets them.

None of them affects results.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallywave.broadcastBytes"
GROUPS_PER_TASK = "spark.tallywave.groupsPerTask"
ROWS_PER_TASK = "spark.tallywave.rowsPerTask"
ROWS_PER_SLICE = "spark.tallywave.rowsPerSlice"
STREAM_SALTS = "spark.tallywave.streamSalts"

_MEBIBYTE = 2**20


def _setting(spark: SparkSession, name: str, default: int) -> int:
    return int(spark.conf.get(name, str(default)))


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes a task holds in memory for a broadcast table or a hash join partition."""
    return _setting(spark, BROADCAST_BYTES, 64 * _MEBIBYTE)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows a task may receive for one key before that key is split across tasks."""
    return _setting(spark, ROWS_PER_TASK, 5_000_000)


def groups_per_task(spark: SparkSession) -> int:
    """Return the target number of in-memory rows per task for sorts and high-cardinality aggregations."""
    return _setting(spark, GROUPS_PER_TASK, 500_000)


def stream_salts(spark: SparkSession) -> int:
    """Return the number of salt values per key for a stream whose hot keys are unknown."""
    return _setting(spark, STREAM_SALTS, 8)


def rows_per_slice(spark: SparkSession) -> int:
    """Return the maximum rows per replay slice. Defaults to shuffle partitions times rows per task."""
    return _setting(spark, ROWS_PER_SLICE, shuffle_tasks(spark) * rows_per_task(spark))


def bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum bytes of input files that a stream reads per micro-batch."""
    return shuffle_tasks(spark) * 128 * _MEBIBYTE
