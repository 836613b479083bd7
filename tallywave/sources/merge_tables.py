"""Single-writer Parquet tables that are updated in place without losing data if a job is interrupted."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.pseudonyms import number_bucket
from tallywave.plans.joins import LookupTable, null_safe_join
from tallywave.sources.files import Files
from tallywave.sources.partitioned import (
    FILES_PER_TASK,
    Partition,
    PartitionedTable,
    cluster_by_partition,
)


class MergeTable(PartitionedTable):
    """A table that supports recoverable read-modify-write updates.

    Partition overwrites are not atomic, so an interruption would lose the existing rows that a retry needs.
    Each change is therefore fully staged first, and publishing it can be retried until it succeeds.
    """

    @property
    def _staging(self) -> str:
        return f"{self.root}/_staged"

    def recover(self) -> int | None:
        """Publish any interrupted change, and return the step of the latest change if known."""
        marker = self._files.read_marker(f"{self._staging}/_change")
        if marker is None:
            return None
        manifest = json.loads(marker)
        # Staged files can only be missing if they were already published and the next change began overwriting them.
        if (
            not self._files.exists(f"{self._staging}/_published")
            and self._staged_files() == manifest["files"]
        ):
            self._publish(manifest["partitions"])
        return manifest["step"]

    def has_applied(self, step: int) -> bool:
        """Run recovery and return whether a stream already committed ``step``. Call this before reading the table."""
        latest = self.recover()
        if latest is not None and latest > step:
            raise RuntimeError(
                f"{self.root} is at step {latest}, ahead of its stream's checkpoint at step {step}"
            )
        return latest == step

    def rewrite(
        self,
        df: DataFrame,
        partitions: Iterable[Partition],
        step: int | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from the table itself.

        Disable ``regroup`` to avoid a shuffle when ``df`` is still partitioned as it was read from the table.
        """
        partitions = list(partitions)
        df = df.select(self.schema.names)
        if regroup and len(partitions) > FILES_PER_TASK:
            df = cluster_by_partition(df, self.partition_by)
        df.write.mode("overwrite").parquet(self._staging)
        manifest = json.dumps(
            {"step": step, "partitions": partitions, "files": self._staged_files()},
            default=str,
        )
        self._files.write_marker(f"{self._staging}/_change", manifest)
        self._publish(partitions)

    def clear_staging(self) -> None:
        """Overwrite the staging directory with an empty dataset to remove its copy of the last rewrite."""
        self.empty().write.mode("overwrite").parquet(self._staging)

    def _staged_files(self) -> int:
        return self._files.count_matches(f"{self._staging}/part-*")

    def _publish(self, partitions: Iterable[Partition]) -> None:
        staged = self.spark.read.schema(self.schema).parquet(f"{self._staging}/part-*")
        self.replace_partitions(staged, including=partitions)
        self._files.write_marker(f"{self._staging}/_published")


class SubscriberTable(MergeTable):
    """A table with one row per hashed ``number`` and a bucket count that is fixed at creation.

    An update rewrites only the affected buckets, so use more buckets for more subscribers.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, num_buckets: int = 8
    ):
        super().__init__(spark, root, f"{schema}, bucket int", ["bucket"])
        self.all_buckets = [(bucket,) for bucket in range(num_buckets)]

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column, derived from ``number``."""
        return df.withColumn("bucket", number_bucket("number", len(self.all_buckets)))


class UpsertTable:
    """A merge-on-read table for streaming upserts, whose write cost scales with batch size rather than table size.

    Each batch writes only its changed rows to the next of ``fold_every`` slots and commits them with a step marker.
    When all slots are full, they are compacted into the ``settled`` base table and reused.
    :meth:`read` reflects every committed batch. A key must always belong to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str],
        fold_every: int = 60,
    ):
        self.settled = MergeTable(spark, f"{root}/settled", schema, partition_by)
        change_schema = f"{schema}, is_removal boolean, step bigint, slot int"
        self._changes = PartitionedTable(
            spark, f"{root}/changes", change_schema, ["slot"]
        )
        self.keys = list(keys)
        self._files = Files(spark)
        self._fold_every = fold_every

    def has_applied(self, step: int) -> bool:
        """Return whether a stream already committed ``step``. Also completes any interrupted compaction."""
        latest, slot = max(self._marked_slots(), default=(-1, None))
        if latest > step:
            raise RuntimeError(
                f"{self._changes.root} is at step {latest}, ahead of its stream at step {step}"
            )
        if slot == self._fold_every - 1 and self.settled.recover() != latest:
            self._fold(latest)
        return latest == step

    def upsert(
        self, df: DataFrame, step: int, remove_where: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Rows matching ``remove_where`` delete their key instead.

        ``df`` may be derived from the table itself. Steps must increase, and retrying the latest step is a no-op.
        """
        if self.has_applied(step):
            return
        slot = self._next_slot(self._marked_slots())
        is_removal = F.lit(False) if remove_where is None else remove_where
        changes = df.select(
            *self.settled.schema.names,
            is_removal.alias("is_removal"),
            F.expr(f"{step}L AS step"),
        )
        changes.write.mode("overwrite").parquet(self._changes.folder((slot,)))
        self._files.write_marker(f"{self._changes.folder((slot,))}/_step-{step}")
        if slot == self._fold_every - 1:
            self._fold(step)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._apply(self._recent_changes(), self.settled.read())

    def lookup(self, keys: LookupTable, partitions: Iterable[Partition]) -> DataFrame:
        """Return the current rows for ``keys`` in ``partitions``. Broadcasts small key sets to avoid a full shuffle."""
        changes = self._recent_changes()
        base_df = self.settled.read(partitions)
        return self._latest(
            keys.join(
                changes.unionByName(base_df, allowMissingColumns=True), "left_semi"
            )
        )

    def _marked_slots(self) -> list[tuple[int, int]]:
        """Return ``(step, slot)`` for each committed slot."""
        markers = self._files.matches(f"{self._changes.root}/slot=*/_step-*")
        matches = (re.search(r"slot=(\d+)/_step-(\d+)$", marker) for marker in markers)
        return [(int(match[2]), int(match[1])) for match in matches]

    def _next_slot(self, committed: list[tuple[int, int]]) -> int:
        return (max(committed, default=(0, -1))[1] + 1) % self._fold_every

    def _recent_changes(self) -> DataFrame:
        # Skip the next slot to be written, which is already compacted. Other slots may be compacted too, but
        # reapplying them is safe because they hold the latest changes.
        committed = self._marked_slots()
        return self._changes.read(
            [(slot,) for _, slot in committed if slot != self._next_slot(committed)]
        )

    def _fold(self, step: int) -> None:
        changes = self._changes.read([(slot,) for _, slot in self._marked_slots()])
        affected_partitions = self.settled.partitions_of(changes)
        self.settled.rewrite(
            self._apply(changes, self.settled.read(affected_partitions)),
            affected_partitions,
            step,
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        columns = self.settled.schema.names
        value_cols = [
            name for name in [*columns, "is_removal"] if name not in self.keys
        ]
        latest_values = [
            F.max_by(name, F.coalesce("step", F.lit(-1))).alias(name)
            for name in value_cols
        ]
        return (
            changes.groupBy(self.keys)
            .agg(*latest_values)
            .where("is_removal IS NOT TRUE")
            .select(columns)
        )

    def _apply(self, changes: DataFrame, base_df: DataFrame) -> DataFrame:
        return null_safe_join(
            base_df, changes.select(self.keys), self.keys, "left_anti"
        ).union(self._latest(changes))
