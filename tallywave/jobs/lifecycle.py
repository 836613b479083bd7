"""Run the full lake lifecycle: ingest, compact, erase withdrawn subscribers, and expire old partitions."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import arrival_date
from tallywave.jobs.compaction import CompactedLake
from tallywave.jobs.erasure import (
    erase_subscribers,
    verify_csv_erased,
    withdrawn_numbers,
)
from tallywave.jobs.retention import expire_days, expired_totals, usage_by_tier
from tallywave.plans.joins import null_safe_join
from tallywave.schema import ARRIVAL_DAY
from tallywave.sources.lake import lake_files, lake_partition_path
from tallywave.sources.merge_tables import MergeTable
from tallywave.sources.tables import load_table, stream_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import CHANGES, PARSED_MESSAGES
from tallywave.streaming.ingest import ingest_job

DETAIL_DAYS = 7

_GENERATION = [*ARRIVAL_DAY, "generation"]
_INTAKE_SCHEMA = "arrival_year int, arrival_month int, arrival_day int, generation bigint, signature string, ingested bigint"


class RetainedLake:
    """A lake under ``root`` that retains detail for ``keep_days`` before its latest day, and totals for older days.

    This library only deletes data it created, so the lake's owner must supply ``remove_folder``. It is called on
    a day's CSV partition after compaction, and on a day's detail partition after its totals are persisted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        remove_folder: Callable[[str], None],
        keep_days: int = DETAIL_DAYS,
    ):
        self.csv = f"{root}/csv"
        self.compacted = CompactedLake(spark, f"{root}/compacted")
        self.totals = expired_totals(spark, f"{root}/totals")
        self._intake = MergeTable(
            spark, f"{root}/intake", _INTAKE_SCHEMA, ["arrival_year"]
        )
        self._spark = spark
        self._checkpoint = f"{root}/checkpoint"
        self._remove_folder = remove_folder
        self._keep_days = keep_days

    def run(
        self, messages: DataFrame, updates: DataFrame, tz: str = TIME_ZONE
    ) -> DataFrame:
        """Process new ``messages`` from the stream through all stages and return the :meth:`account` report.

        Each stage resumes from persisted state, so rerunning after an interruption or with more messages neither
        creates duplicates nor restores erased or expired records.
        """
        records = self.compacted.records
        ingest_job(messages, self.csv, self._checkpoint, tz=tz).catch_up()
        self.compacted.compact(self.csv, tz=tz)
        self._count_intake()
        for day in records.partitions_of(lake_files(self._spark, self.csv)):
            self._remove_folder(lake_partition_path(self.csv, *day))

        withdrawn = materialize(withdrawn_numbers(updates))
        erase_subscribers(records, withdrawn)
        verify_csv_erased(self.csv, withdrawn)
        expire_days(
            records,
            self.totals,
            self._remove_folder,
            self._keep_days,
            self._latest_day(),
        )
        return self.account()

    def account(self) -> DataFrame:
        """Report ``tier``, ``erased_records``, and remaining ``records`` and usage per ingested day and category."""
        join_keys = ["arrival_date", "signature"]
        ingested = self._intake.read().withColumn("arrival_date", arrival_date())
        ingested = ingested.groupBy(join_keys).agg(F.sum("ingested").alias("ingested"))
        remaining_totals = usage_by_tier(self.compacted.records, self.totals).drop(
            "tier"
        )
        is_expired = F.col("arrival_date") < self._latest_day() - timedelta(
            days=self._keep_days
        )
        return (
            null_safe_join(ingested, remaining_totals, join_keys, "left")
            .fillna(0)
            .withColumn("tier", F.when(is_expired, "summary").otherwise("detail"))
            .selectExpr(
                *join_keys,
                "tier",
                "ingested - records AS erased_records",
                "records",
                "total_usage",
            )
        )

    def _count_intake(self) -> None:
        """Persist the row counts of each newly compacted generation before erasure runs."""
        self._intake.recover()
        counts = (
            self.compacted.records.read()
            .groupBy(*_GENERATION, "signature")
            .agg(F.count("*").alias("ingested"))
        )
        new_counts = materialize(
            counts.join(self._intake.read(), _GENERATION, "left_anti")
        )
        if years := self._intake.partitions_of(new_counts):
            self._intake.rewrite(
                self._intake.read(years).unionByName(new_counts), years
            )

    def _latest_day(self) -> date:
        return self._intake.read().agg(F.max(arrival_date())).first()[0] or date.max


def messages_to_retained_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and compact messages, erase withdrawn subscribers, expire old partitions, and reconcile record counts."""
    workspace = Workspace(spark, "retained-lake")
    lake = RetainedLake(spark, workspace.path("lake"), workspace.remove)
    return lake.run(
        stream_table(spark, data_dir, "usage_messages"),
        load_table(spark, data_dir, "consent_updates"),
    )


MESSAGES_TO_RETAINED_LAKE_SQL = f"""
WITH {PARSED_MESSAGES}, {CHANGES},
newest AS (
    SELECT number, first(granted ORDER BY changed_at DESC, update_id DESC) AS granted FROM changes GROUP BY ALL),
judged AS (
    SELECT valid.*, coalesce(granted, true) AS stays FROM valid LEFT JOIN newest ON newest.number = md5(valid.number))
SELECT arrival_date, signature,
       if(arrival_date < (SELECT max(arrival_date) FROM valid) - 7, 'summary', 'detail') AS tier,
       count(*) FILTER (NOT stays) AS erased_records, count(*) FILTER (stays) AS records,
       coalesce(sum(usage) FILTER (stays), 0) AS total_usage
FROM judged GROUP BY arrival_date, signature
"""
