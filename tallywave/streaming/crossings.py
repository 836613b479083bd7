"""Notifications for running usage totals that cross a threshold based on an allowance or a baseline.

Both jobs expect a stream in arrival order. Totals are stored in a table and updated with DataFrame
operations rather than a per-key stateful function, so a hot key, such as a subscriber with a third of the
traffic, is still spread over many tasks. Each batch looks up and upserts only the totals for its own keys.
Only consenting subscribers have a limit, and totals are stored only for keys with a limit.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import MINUTE, TIME_ZONE
from tallywave.functions.clock import local_date, slot
from tallywave.operators.consent import ConsentGate, load_consent_filter
from tallywave.operators.deviations import HIGH_RATIO, MIN_BASELINE_DAYS
from tallywave.operators.profiles import profile_totals, with_averages
from tallywave.operators.records import add_hour, filter_positive_usage
from tallywave.operators.subscribers import load_allowances
from tallywave.plans.joins import (
    LookupTable,
    aggregate_small_groups,
    repartition_by_row_count,
    lookup_join,
)
from tallywave.schema import ARRIVAL_DAY, ARRIVAL_MONTH, PROFILE_ENTRY, PROFILE_SCHEMA
from tallywave.sources.merge_tables import UpsertTable
from tallywave.sources.partitioned import Partition, PartitionedTable
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, cached, materialize
from tallywave.sql_fragments import CONSENTING_RECORDS, profile_sql
from tallywave.streaming.hold_back import ordered_job
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import BatchLog, Sink, through

ALLOWANCE_LEVELS = (50, 80, 100)

NOTICE_SCHEMA = (
    "number string, event_year int, event_month int, level_percent int, allowance bigint, "
    "crossed_at timestamp, usage_so_far double"
)
_HOUR_OF_DAY = "arrival_year int, arrival_month int, arrival_day int, number string, signature string, event_hour int"
DEVIATION_SCHEMA = (
    f"{_HOUR_OF_DAY}, average_usage double, alerted_at timestamp, usage_so_far double"
)


def monthly_totals(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of running usage totals per subscriber, partitioned by event month."""
    schema = "number string, event_year int, event_month int, usage double"
    month_cols = ["event_year", "event_month"]
    return UpsertTable(spark, root, schema, ["number", *month_cols], month_cols)


def hourly_totals(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of running usage totals per subscriber, category and hour, partitioned by arrival day."""
    return UpsertTable(
        spark,
        root,
        f"{_HOUR_OF_DAY}, usage double",
        [*ARRIVAL_DAY, *PROFILE_ENTRY],
        ARRIVAL_DAY,
    )


def baseline_tables(spark: SparkSession, root: str) -> PartitionedTable:
    """Return the table of monthly profiles, with the number of ``active_days`` included in each average."""
    return PartitionedTable(
        spark, root, f"{PROFILE_SCHEMA}, active_days int", ARRIVAL_MONTH
    )


def write_baselines(
    records: DataFrame,
    consent_filter: ConsentGate,
    baselines: PartitionedTable,
    tz: str = TIME_ZONE,
) -> None:
    """Overwrite the baselines for the arrival months in ``records`` with the consenting subscribers' profiles."""
    baselines.replace_partitions(
        with_averages(
            consent_filter.admit_summaries(
                profile_totals(filter_positive_usage(records), tz)
            )
        )
    )


@dataclass(frozen=True)
class _ThresholdMonitor:
    """Updates the running ``totals`` and publishes each threshold crossing, with its timestamp, to ``topic``.

    ``limits_for`` returns the limits for the given partitions of ``totals``, keyed by a subset of its key columns.
    ``is_over`` tests a total against the limit column and ``level``, and is evaluated for each of ``levels``.
    """

    totals: UpsertTable
    limits_for: Callable[[set[Partition]], DataFrame]
    levels: Sequence[float]
    is_over: Callable[[Column], Column]
    topic: Sink

    def __call__(self, rows: DataFrame, step: int) -> None:
        # Totals are committed last, so a retried step resends the same notifications.
        if self.totals.has_applied(step):
            return
        keys = self.totals.keys
        rows = rows.withColumn("minute", slot("arrival_ts", MINUTE))
        usage_sum = F.sum("usage").alias("usage")
        with cached(
            aggregate_small_groups(rows, keys, usage_sum, apart_by=["minute"])
        ) as minute_sums:
            batch_keys = materialize(minute_sums.select(keys).distinct())
            partitions = self.totals.settled.partitions_of(batch_keys)
            if not partitions:
                return
            running_totals = materialize(
                self._totals_by_minute(minute_sums, batch_keys, partitions)
            )
        is_crossing = self.is_over(F.col("closing")) & ~self.is_over(F.col("opening"))
        crossings = running_totals.withColumn(
            "level", F.explode(F.lit(list(self.levels)))
        ).where(is_crossing)
        self.topic(self._instants_of(crossings, rows), step)
        self.totals.upsert(
            running_totals.groupBy(keys).agg(F.max("closing").alias("usage")), step
        )

    def _totals_by_minute(
        self, minute_sums: DataFrame, batch_keys: DataFrame, partitions: set[Partition]
    ) -> DataFrame:
        """Return each key's limit and its ``opening`` and ``closing`` totals per arrival minute.

        Limit and stored-total rows have a null minute and sort first, so one window pass carries both forward.
        """
        keys = self.totals.keys
        limits = self.limits_for(partitions)
        (limit_col,) = set(limits.columns) - set(keys)
        key_lookup = LookupTable(batch_keys, keys)
        preceding = (
            Window.partitionBy(keys)
            .orderBy("minute")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        stored = self.totals.lookup(key_lookup, partitions)
        limits = key_lookup.by(limits.drop(limit_col).columns).join(limits)
        combined = minute_sums.unionByName(
            stored, allowMissingColumns=True
        ).unionByName(limits, allowMissingColumns=True)
        return (
            repartition_by_row_count(
                combined, keys, minute_sums.count() + 2 * batch_keys.count()
            )
            .withColumns(
                {
                    limit_col: F.max(limit_col).over(preceding),
                    "opening": F.zeroifnull(F.sum("usage").over(preceding)),
                }
            )
            .where(F.isnotnull("minute") & F.isnotnull(limit_col))
            .withColumn("closing", F.expr("opening + usage"))
            .drop("usage")
        )

    def _instants_of(self, crossings: DataFrame, rows: DataFrame) -> DataFrame:
        """Compute ``crossed_at`` and ``usage_so_far`` from only the minutes that contain a crossing."""
        running_window = Window.partitionBy(*self.totals.keys, "level").orderBy(
            "arrival_ts"
        )

        def value_at_crossing(col_name: str) -> Column:
            # A different summation order can leave the total short by a rounding error. Fall back to the last arrival.
            return F.coalesce(
                F.min(F.when(self.is_over(F.col("total")), F.col(col_name))),
                F.max(col_name),
            )

        return (
            lookup_join(rows, crossings, [*self.totals.keys, "minute"])
            .groupBy(*crossings.columns, "arrival_ts")
            .agg(F.sum("usage").alias("usage"))
            .withColumn("total", F.col("opening") + F.sum("usage").over(running_window))
            .groupBy(crossings.columns)
            .agg(
                value_at_crossing("arrival_ts").alias("crossed_at"),
                value_at_crossing("total").alias("usage_so_far"),
            )
        )


def allowance_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    allowances: DataFrame,
    totals: UpsertTable,
    topic: Sink,
    checkpoint: str,
    levels: Sequence[int] = ALLOWANCE_LEVELS,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Notify consenting subscribers once when their monthly usage reaches each allowance percentage in ``levels``.

    Late records count toward their event month. Numbers in ``allowances`` must already be hashed.
    """
    limits = materialize(
        consent_filter.admit_summaries(
            allowances.where("allowance > 0").select("number", "allowance")
        )
    )
    event_date = local_date("event_ts", tz)
    stream = filter_positive_usage(records).select(
        "number",
        F.year(event_date).alias("event_year"),
        F.month(event_date).alias("event_month"),
        "arrival_ts",
        "usage",
    )

    def reaches_threshold(total: Column) -> Column:
        return total * 100 >= F.expr("double(allowance) * level")

    def to_notifications(crossings: DataFrame) -> DataFrame:
        key_cols = ["number", "event_year", "event_month"]
        return crossings.selectExpr(
            *key_cols,
            "level AS level_percent",
            "allowance",
            "crossed_at",
            "usage_so_far",
        )

    monitor = _ThresholdMonitor(
        totals,
        lambda _months: limits,
        levels,
        reaches_threshold,
        through(to_notifications, topic),
    )
    return ordered_job("allowance crossings", stream, "arrival_ts", monitor, checkpoint)


def deviation_job(
    records: DataFrame,
    consent_filter: ConsentGate,
    baselines: PartitionedTable,
    totals: UpsertTable,
    topic: Sink,
    checkpoint: str,
    ratio: float = HIGH_RATIO,
    min_days: int = MIN_BASELINE_DAYS,
    tz: str = TIME_ZONE,
) -> StreamJob:
    """Alert once when a consenting subscriber's hourly usage exceeds ``ratio`` times its previous-month average.

    Each batch reads the baselines it needs, so a new month's table is picked up without a restart.
    """
    key_cols = [*ARRIVAL_DAY, *PROFILE_ENTRY]
    stream = add_hour(filter_positive_usage(records), tz).select(
        *key_cols, "arrival_ts", "usage"
    )

    def load_baselines(days: set[Partition]) -> DataFrame:
        previous_months = {
            (year, month - 1) if month > 1 else (year - 1, 12)
            for year, month, _ in days
        }
        return (
            consent_filter.admit_summaries(baselines.read(previous_months))
            .where(F.col("active_days") >= min_days)
            .selectExpr(
                "arrival_year + int(arrival_month = 12) AS arrival_year",
                "arrival_month % 12 + 1 AS arrival_month",
                *PROFILE_ENTRY,
                "average_usage",
            )
        )

    def exceeds_threshold(total: Column) -> Column:
        return total > F.expr("average_usage * level")

    def to_alerts(crossings: DataFrame) -> DataFrame:
        return crossings.selectExpr(
            *key_cols, "average_usage", "crossed_at AS alerted_at", "usage_so_far"
        )

    monitor = _ThresholdMonitor(
        totals, load_baselines, [ratio], exceeds_threshold, through(to_alerts, topic)
    )
    return ordered_job("profile deviations", stream, "arrival_ts", monitor, checkpoint)


def stream_allowance_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications sent when a subscriber reaches 50, 80 and 100 percent of their monthly allowance.

    Replays the records in arrival order through :func:`allowance_job`.
    """
    workspace = Workspace(spark, "allowances")
    records = load_table(spark, data_dir, "usage_records").select(
        "number", "usage", "event_ts", "arrival_ts"
    )
    replay = Replay(workspace, (records, "arrival_ts"))
    totals = monthly_totals(spark, workspace.path("totals"))
    notifications = BatchLog(spark, workspace.path("notices"), NOTICE_SCHEMA)
    consent_filter = load_consent_filter(spark, data_dir)
    allowances = load_allowances(spark, data_dir)
    play(
        replay,
        allowance_job(
            replay.stream,
            consent_filter,
            allowances,
            totals,
            notifications,
            workspace.path("checkpoint"),
        ),
    )
    return notifications.read()


def stream_profile_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a subscriber's hourly usage exceeds four times its previous-month average.

    Writes the monthly profiles and replays the records in arrival order through :func:`deviation_job`.
    """
    workspace = Workspace(spark, "live-deviations")
    records = load_table(spark, data_dir, "usage_records")
    consent_filter = load_consent_filter(spark, data_dir)
    baselines = baseline_tables(spark, workspace.path("baselines"))
    write_baselines(records, consent_filter, baselines)
    replay = Replay(workspace, (records, "arrival_ts"))
    totals = hourly_totals(spark, workspace.path("totals"))
    alerts = BatchLog(spark, workspace.path("alerts"), DEVIATION_SCHEMA)
    play(
        replay,
        deviation_job(
            replay.stream,
            consent_filter,
            baselines,
            totals,
            alerts,
            workspace.path("checkpoint"),
        ),
    )
    return alerts.read()


STREAM_ALLOWANCE_CROSSINGS_SQL = f"""
WITH {CONSENTING_RECORDS},
running AS (
    SELECT k.number, year(event_date)::INT AS event_year, month(event_date)::INT AS event_month, allowance,
           arrival_ts, sum(usage) OVER (PARTITION BY k.number, last_day(event_date) ORDER BY arrival_ts) AS total
    FROM kept k JOIN allowances a ON md5(a.number) = k.number WHERE usage > 0 AND allowance > 0),
levels AS (SELECT *, unnest([50, 80, 100]) AS level_percent FROM running)
SELECT number, event_year, event_month, level_percent, allowance, min(arrival_ts) AS crossed_at,
       arg_min(total, arrival_ts) AS usage_so_far
FROM levels WHERE total * 100 >= allowance::DOUBLE * level_percent GROUP BY ALL
"""

STREAM_PROFILE_DEVIATION_ALERTS_SQL = f"""
WITH {CONSENTING_RECORDS}, used AS (SELECT * FROM kept WHERE usage > 0), {profile_sql('used')},
baseline AS (
    SELECT arrival_year * 12 + arrival_month + 1 AS judged, number, signature, event_hour,
           avg(total_usage) AS average_usage
    FROM daily GROUP BY ALL HAVING count(*) >= 3),
running AS (
    SELECT *, sum(usage) OVER (PARTITION BY arrival_date, number, signature, event_hour ORDER BY arrival_ts)
                  AS total
    FROM used)
SELECT arrival_year, arrival_month, arrival_day, r.number, r.signature, r.event_hour, average_usage,
       min(arrival_ts) AS alerted_at, arg_min(total, arrival_ts) AS usage_so_far
FROM running r JOIN baseline b
  ON b.judged = r.arrival_year * 12 + r.arrival_month AND b.number = r.number
 AND b.signature IS NOT DISTINCT FROM r.signature AND b.event_hour = r.event_hour
WHERE total > 4 * average_usage GROUP BY ALL
"""
