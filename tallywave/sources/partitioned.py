"""Result tables stored as partitioned files and updated by partition overwrite."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywave.sizing import groups_per_task
from tallywave.sources.files import Files

ROWS_PER_FILE = 5_000_000

# Each task writes one file per partition it has rows for. Above this many files, a shuffle is worth the cost.
FILES_PER_TASK = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The values of a table's partition columns: integers, dates or None.
Partition = tuple


def cluster_by_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Large partitions are still split across tasks."""
    return df.hint("rebalance", *columns)


def cluster_if_scattered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`cluster_by_partition`, but scan ``columns`` first and skip the shuffle if already well clustered.

    Input is usually stored in arrival order, so it can be partitioned by date without a shuffle.
    """
    pairs = df.select(
        F.spark_partition_id().alias("task"), F.xxhash64(*columns).alias("partition")
    ).distinct()
    n_files, n_tasks, n_partitions = pairs.agg(
        F.count("*"), *map(F.approx_count_distinct, pairs.columns)
    ).first()
    return (
        cluster_by_partition(df, columns)
        if n_files > FILES_PER_TASK * (n_tasks + n_partitions)
        else df
    )


def cluster_with_bounded_tasks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`cluster_if_scattered`, but also limit the rows each task sorts for a partitioned write.

    If any task exceeds the limit, repartition by range so that each task still writes to few partitions.
    """
    tagged_df = df.withColumn("_task", F.spark_partition_id())
    row_limit = groups_per_task(df.sparkSession)
    total_rows, max_task_rows = (
        tagged_df.groupBy("_task").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not total_rows or max_task_rows <= row_limit:
        return cluster_if_scattered(df, columns)
    range_keys = [*columns, "_task", F.xxhash64(*df.columns)]
    return tagged_df.repartitionByRange(
        math.ceil(total_rows / row_limit), *range_keys
    ).drop("_task")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class PartitionedTable:
    """A file-based table with a declared schema, partitioned by calendar period or a fixed set of buckets.

    Partition lists therefore stay small regardless of row count. Writes do not shuffle; apply
    :func:`cluster_by_partition` first if every task has rows for many partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str],
        format: str = "parquet",
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.format = format
        self._files = Files(spark)

    def folder(self, partition: Partition) -> str:
        """Return the directory path of a partition."""
        values = [_NULL_PARTITION if value is None else value for value in partition]
        return "/".join(
            [
                self.root,
                *(f"{name}={value}" for name, value in zip(self.partition_by, values)),
            ]
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``df``."""
        return {tuple(row) for row in df.select(self.partition_by).distinct().collect()}

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a filter for ``partitions`` that enables pruning on any source with the same partition columns."""
        predicates = [
            " AND ".join(
                f"`{name}` IS NULL" if value is None else f"`{name}` = '{value}'"
                for name, value in zip(self.partition_by, partition)
            )
            for partition in partitions
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        return self.spark.range(1).selectExpr(*null_columns).limit(0)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the rest. Missing paths read as empty."""
        requested_paths = (
            [self.root]
            if partitions is None
            else sorted({self.folder(part) for part in partitions})
        )
        existing_paths = [path for path in requested_paths if self._files.exists(path)]
        if not existing_paths:
            return self.empty()
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.root)
        )
        return reader.load(existing_paths).select(self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Write a new table. Raise ``FileExistsError`` if it already contains rows."""
        if not self.read().isEmpty():
            raise FileExistsError(f"there is a table at {self.root} already")
        self._writer(df).mode("append").save(self.root)

    def replace_partitions(
        self, df: DataFrame, including: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        Partitions in ``including`` are overwritten even if ``df`` has no rows for them.
        """
        old_files = {
            path: self._files.any_file(path) for path in map(self.folder, including)
        }
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.root)
        # Dynamic overwrite skips partitions with no new rows, so clear any that still have their old files.
        for path, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self.empty().drop(*self.partition_by).write.format(self.format).mode(
                    "overwrite"
                ).save(path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.select(self.schema.names).write.format(self.format)
        return writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            self.partition_by
        )
