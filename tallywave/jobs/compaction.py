"""Compact the lake's many small CSV files into a few typed Parquet files per day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.errors import VerificationError
from tallywave.functions.clock import arrival_date
from tallywave.plans.joins import broadcast_if_small
from tallywave.schema import ARRIVAL_DAY, RECORD_SCHEMA
from tallywave.sources.files import Files
from tallywave.sources.lake import (
    decode_lines,
    lake_files,
    lake_partition_path,
    restore_lake,
    scan_lake_lines,
)
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.partitioned import Partition, cluster_by_partition
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import PARSED_LAKE_LINES

_DAY_SCHEMA = ", ".join(f"{name} int" for name in ARRIVAL_DAY)
_QUARANTINE_SCHEMA = f"generation bigint, number string, line_text string, reject_reason string, {_DAY_SCHEMA}"
_LEDGER_SCHEMA = f"{_DAY_SCHEMA}, file_name string, bytes bigint"
_FILE = [*ARRIVAL_DAY, "file_name"]


class CompactedLake:
    """A typed ``records`` table, a ``quarantine`` table of malformed lines, and a ledger of compacted CSV files.

    Both tables are record lakes, so they support erasure, expiry and rekeying. Compacted files are never reprocessed,
    so erased records cannot reappear and the source CSV may be deleted. A row's ``generation`` is the number of files
    already in the ledger for its day; it distinguishes committed rows from those left by an interrupted pass.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.records = MergeTable(
            spark, f"{root}/records", f"generation bigint, {RECORD_SCHEMA}", ARRIVAL_DAY
        )
        self.quarantine = MergeTable(
            spark, f"{root}/quarantine", _QUARANTINE_SCHEMA, ARRIVAL_DAY
        )
        self._ledger = f"{root}/ledger"
        Files(spark).make_folder(self._ledger)

    def done_files(self) -> DataFrame:
        """Read the arrival day, ``file_name`` and ``bytes`` of each compacted file from the ledger."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger)

    def compact(
        self, lake: str, days_per_pass: int = 31, tz: str = TIME_ZONE
    ) -> list[date]:
        """Compact the unprocessed files in the CSV ``lake`` and return their dates. The source is not modified.

        Each daily partition is rewritten in full, and its files are committed to the ledger only after its row count
        is verified, so an interrupted run resumes from the incomplete pass without creating duplicates.
        """
        source_files = lake_files(self.spark, lake)
        ledger = self.done_files().withColumnRenamed("bytes", "done_bytes")
        files = materialize(source_files.join(ledger, _FILE, "full"))
        days = files.groupBy(ARRIVAL_DAY).agg(
            F.count("done_bytes").alias("done"),
            F.count("*").alias("known"),
            F.bool_or(F.expr("bytes <> done_bytes")).alias("changed"),
        )
        days = sorted(days.where("done < known OR changed").collect())
        if changed_days := [day[:3] for day in days if day.changed]:
            raise VerificationError(
                f"files of these days have changed since they were compacted: {changed_days}"
            )

        for start in range(0, len(days), days_per_pass):
            generations = {
                day[:3]: day.done for day in days[start : start + days_per_pass]
            }
            pending_files = files.where(
                F.isnull("done_bytes") & self.records.within(generations)
            ).drop("done_bytes")
            self._add_files(lake, pending_files, generations, tz)
            pending_files.write.mode("append").parquet(self._ledger)
        return [date(*day[:3]) for day in days]

    def summary(self) -> DataFrame:
        """Return statistics for each compacted day, computed from the output files."""
        day = arrival_date().alias("arrival_date")
        quarantine_stats = (
            self.quarantine.read().groupBy(day).agg(F.count("*").alias("bad_lines"))
        )
        record_stats = (
            self.records.read()
            .groupBy(day)
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("number").alias("subscribers"),
                F.sum("usage").alias("total_usage"),
                F.min("event_ts").alias("first_event_ts"),
                F.max("event_ts").alias("last_event_ts"),
            )
        )
        days = self.done_files().select(day).distinct()
        return (
            days.join(quarantine_stats, "arrival_date", "left")
            .join(record_stats, "arrival_date", "left")
            .fillna(0)
        )

    def _add_files(
        self,
        lake: str,
        pending_files: DataFrame,
        generations: dict[Partition, int],
        tz: str,
    ) -> None:
        generation = _lookup_by_arrival_date(generations)
        lines = scan_lake_lines(
            self.spark, lake, [lake_partition_path(lake, *day) for day in generations]
        )
        lines = lines.selectExpr(
            "*", "_metadata.file_name", "_metadata.file_modification_time AS arrival_ts"
        )
        decoded = (
            decode_lines(lines, tz)
            .where(self.records.within(generations))
            .join(broadcast_if_small(pending_files), _FILE, "left_semi")
            .withColumns(
                {
                    "generation": generation,
                    "line_text": F.when(F.col("malformed"), F.col("line_text")),
                }
            )
            .select(*self.records.schema.names, "line_text", "reject_reason")
        )
        workspace = Workspace(self.spark, "compaction")
        decoded = workspace.store("decoded", decoded)
        try:
            deltas = decoded.selectExpr(*ARRIVAL_DAY, "1 AS lines")
            for table, predicate in (
                (self.records, F.isnull),
                (self.quarantine, F.isnotnull),
            ):
                _append_generation(
                    table,
                    decoded.where(predicate("reject_reason")).select(
                        table.schema.names
                    ),
                    generations,
                )
                written_rows = table.read(generations).where(
                    F.col("generation") == generation
                )
                deltas = deltas.union(written_rows.selectExpr(*ARRIVAL_DAY, "-1"))
            if (
                mismatches := deltas.groupBy(ARRIVAL_DAY)
                .agg(F.sum("lines").alias("lost"))
                .where("lost <> 0")
                .collect()
            ):
                raise VerificationError(
                    f"compacted days do not match their lines: {mismatches}"
                )
        finally:
            workspace.remove(workspace.path("decoded"))


def _lookup_by_arrival_date(values_by_day: dict[Partition, int]) -> Column:
    map_args = [
        F.lit(item)
        for day, value in values_by_day.items()
        for item in (date(*day), value)
    ]
    return F.create_map(*map_args)[arrival_date()].cast("bigint")


def _append_generation(
    table: MergeTable, new_rows: DataFrame, generations: dict[Partition, int]
) -> None:
    """Rewrite each partition as its prior generations plus ``new_rows``. Only committed data requires staging."""
    table.recover()
    if any(generations.values()):
        committed_rows = table.read(generations).where(
            F.col("generation") < _lookup_by_arrival_date(generations)
        )
        table.rewrite(
            cluster_by_partition(committed_rows.union(new_rows), ARRIVAL_DAY),
            generations,
            regroup=False,
        )
        table.clear_staging()
    else:
        table.replace_partitions(
            cluster_by_partition(new_rows, ARRIVAL_DAY), including=generations
        )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the CSV lake and return each day's bad lines, records, subscribers, usage and time span."""
    workspace = Workspace(spark, "compact-lake")
    restore_lake(load_table(spark, data_dir, "lake_lines"), workspace.path("lake"))
    compacted = CompactedLake(spark, workspace.path("compacted"))
    compacted.compact(workspace.path("lake"))
    workspace.remove(workspace.path("lake"))
    return compacted.summary()


COMPACT_LAKE_SQL = f"""
WITH {PARSED_LAKE_LINES}, judged AS (SELECT *, reject_reason IS NULL AS is_valid FROM parsed)
SELECT arrival_date, count(reject_reason) FILTER (NOT is_header AND line_text <> '') AS bad_lines,
       count(*) FILTER (is_valid) AS records, count(DISTINCT number) FILTER (is_valid) AS subscribers,
       coalesce(sum(usage) FILTER (is_valid), 0) AS total_usage,
       min(event_ts) FILTER (is_valid) AS first_event_ts, max(event_ts) FILTER (is_valid) AS last_event_ts
FROM judged GROUP BY ALL
"""
