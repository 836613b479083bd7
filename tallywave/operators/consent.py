"""Subscriber consent: snapshots, change history, record filtering and coverage."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import HOUR
from tallywave.functions.clock import slot
from tallywave.operators.records import pseudonymize, usable
from tallywave.plans.intervals import point_in_time_join
from tallywave.plans.joins import LookupTable, broadcast_if_small, lookup_join
from tallywave.plans.running import (
    max_before,
    min_after,
    running_sum,
    with_running_aggregates,
)
from tallywave.schema import ARRIVAL_MONTH, RECORD_FIELDS
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize
from tallywave.sql_fragments import CONSENTS, CHANGES, RECORDS

GRANTING_ANSWER = "yes"


def _normalize_consents(consents: DataFrame) -> DataFrame:
    """Hash the non-empty numbers in consent rows or updates and add a boolean ``granted`` column."""
    pseudonymized = pseudonymize(consents.where("number <> ''"))
    return pseudonymized.withColumn(
        "granted", F.col("consent").eqNullSafe(GRANTING_ANSWER)
    )


def current_consents(consents: DataFrame) -> DataFrame:
    """Build the consent snapshot: ``consent`` and ``granted`` from the last line for each hashed ``number``.

    Only an exact ``yes`` grants consent. Numbers are deduplicated first, so a later refusal overrides a grant.
    """
    latest_aggs = [
        F.expr("max_by(nullif(consent, ''), line_no) AS consent"),
        F.max_by("granted", "line_no").alias("granted"),
    ]
    return _normalize_consents(consents).groupBy("number").agg(*latest_aggs)


def consent_changes(updates: DataFrame) -> DataFrame:
    """Normalize batch or streaming consent updates, hashing numbers and replacing ``consent`` with ``granted``."""
    return _normalize_consents(updates).select(
        "number", "granted", "update_id", "changed_at", "received_at"
    )


def snapshot_as_changes(snapshot: DataFrame) -> DataFrame:
    """Convert the snapshot to changes with a null id and timestamp, so any real change takes precedence."""
    return snapshot.selectExpr(
        "number",
        "granted",
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS changed_at",
    )


def change_precedence() -> Column:
    """Return a struct that orders changes by precedence: later ``changed_at``, then higher ``update_id``."""
    return F.struct("changed_at", "update_id", "granted")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each number, regardless of arrival order."""
    latest = changes.groupBy("number").agg(F.max(change_precedence()).alias("change"))
    return latest.select(
        "number", "change.granted", "change.update_id", "change.changed_at"
    )


def filter_by_consent(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Keep the records of the subscribers that ``snapshot`` marks as ``granted``.

    Refused, unlisted and null numbers are dropped. Streaming input is filtered with a :class:`ConsentGate`.
    """
    if records.isStreaming:
        return ConsentGate(snapshot).admit(records)
    granted_numbers = snapshot.where("granted").select("number")
    return lookup_join(
        records.where("number IS NOT NULL"), granted_numbers, ["number"], "left_semi"
    )


def filter_summaries_by_consent(summaries: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Filter like :func:`filter_by_consent`, but for aggregates, which are much smaller and have no hot keys.

    Uses an inner join because Spark pushes a semi join below the aggregate when the consent file looks small. If the
    snapshot then proves too large to broadcast, all records are shuffled and a single task sorts the hottest key.
    """
    granted_numbers = snapshot.where("granted").select("number").distinct()
    return summaries.join(granted_numbers, "number").select(summaries.columns)


class ConsentGate:
    """Consent filter for streaming jobs. The ``snapshot`` is materialized once and never refreshed.

    A snapshot that is too large to broadcast uses a shuffle join. ``history``, a batch of earlier records, is then
    used to detect hot keys and spread them across tasks. It never affects the result.
    """

    def __init__(self, snapshot: DataFrame, history: DataFrame | None = None):
        self._granted = materialize(snapshot.where("granted").select("number"))
        self._history = history

    def admit(self, records: DataFrame) -> DataFrame:
        """Return the records of consenting subscribers."""
        return self._lookup.join(
            records.where("number IS NOT NULL"), "left_semi", self._history
        )

    def admit_summaries(self, summaries: DataFrame) -> DataFrame:
        """Filter a table without hot keys, such as an aggregate, by consent. Avoids shuffling the raw records.

        If the snapshot is small enough to broadcast, Spark pushes the join below the aggregate.
        """
        return summaries.join(self._sized_answers, "number", "left_semi")

    @cached_property
    def _lookup(self) -> LookupTable:
        return LookupTable(self._granted, ["number"])

    @cached_property
    def _sized_answers(self) -> DataFrame:
        return broadcast_if_small(self._granted)


def _consent_timeline(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one consent state per number and ``valid_from``: the initial state, then each change.

    The initial state has a null ``valid_from`` and comes from the snapshot, defaulting to not granted.
    """
    default_states = changes.select("number", F.lit(False).alias("granted"))
    initial_states = snapshot_as_changes(
        snapshot.select("number", "granted").union(default_states)
    )
    return (
        initial_states.unionByName(changes.select(initial_states.columns))
        .groupBy("number", F.col("changed_at").alias("valid_from"))
        .agg(F.max(F.struct("update_id", "granted")).alias("answer"))
        .select("number", "valid_from", "answer.*")
    )


def _with_timeline_aggregates(timeline: DataFrame, **aggregates) -> DataFrame:
    return with_running_aggregates(
        timeline, ["number"], ["valid_from"], slot("valid_from", HOUR), **aggregates
    )


def consent_periods(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge each number's consecutive equal consent states into validity periods, numbered chronologically.

    The first period has a null ``valid_from`` and the last a null ``valid_to``; periods alternate in ``granted``.
    """
    previous_state = max_before("struct(valid_from, granted)")
    timeline = _with_timeline_aggregates(
        _consent_timeline(snapshot, changes), earlier=previous_state
    )
    transitions = timeline.where("earlier IS NULL OR earlier.granted <> granted")
    periods = _with_timeline_aggregates(
        materialize(transitions.select("number", "granted", "valid_from")),
        period_no=running_sum("1"),
        valid_to=min_after("valid_from"),
    )
    return periods.select(
        "number", F.col("period_no").cast("int"), "granted", "valid_from", "valid_to"
    )


def filter_by_consent_at_event_time(
    records: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Keep the records with consent in effect at ``event_ts``, and add the ``update_id`` that granted it.

    ``update_id`` is null when the grant comes from the consent file.
    """
    timeline = _with_timeline_aggregates(
        _consent_timeline(snapshot, changes), valid_to=min_after("valid_from")
    )
    valid_records = records.where("number IS NOT NULL AND event_ts IS NOT NULL")
    return point_in_time_join(
        valid_records, timeline.where("granted").drop("granted"), "number", "event_ts"
    )


def coverage_by_status(records: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Aggregate traffic by arrival month and consent status: granted, refused, unclear or unlisted."""
    subscriber_totals = (
        usable(records)
        .groupBy(*ARRIVAL_MONTH, "number")
        .agg(F.count("*").alias("records"), F.sum("usage").alias("total_usage"))
    )
    status = (
        F.when(F.isnull("granted"), "unlisted")
        .when(F.col("granted"), "granted")
        .when(F.col("consent") == "no", "refused")
        .otherwise("unclear")
    )
    return (
        subscriber_totals.join(snapshot, "number", "left")
        .groupBy(*ARRIVAL_MONTH, status.alias("consent_status"))
        .agg(
            F.count("*").alias("subscribers"),
            F.sum("records").alias("records"),
            F.sum("total_usage").alias("total_usage"),
        )
        .withColumn(
            "record_share",
            F.col("records") / F.sum("records").over(Window.partitionBy(ARRIVAL_MONTH)),
        )
    )


def load_consents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the consent snapshot from ``data_dir``."""
    return current_consents(load_table(spark, data_dir, "consents"))


def load_consent_filter(spark: SparkSession, data_dir: str) -> ConsentGate:
    """Build a streaming consent filter from the consents and usage records in ``data_dir``."""
    return ConsentGate(
        load_consents(spark, data_dir), load_table(spark, data_dir, "usage_records")
    )


def consenting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records the monitor may process: those of subscribers whose latest consent is ``yes``."""
    return filter_by_consent(
        load_table(spark, data_dir, "usage_records"), load_consents(spark, data_dir)
    )


def records_consented_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records that were covered by consent at event time."""
    records = load_table(spark, data_dir, "usage_records").select(RECORD_FIELDS)
    changes = consent_changes(load_table(spark, data_dir, "consent_updates"))
    return filter_by_consent_at_event_time(
        records, load_consents(spark, data_dir), changes
    )


def consent_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each month's traffic covered by consent, and why the rest is excluded."""
    return coverage_by_status(
        load_table(spark, data_dir, "usage_records"), load_consents(spark, data_dir)
    )


CONSENTING_RECORDS_SQL = (
    f"WITH {CONSENTS} SELECT * FROM usage_records SEMI JOIN agreed USING (number)"
)

RECORDS_CONSENTED_AT_EVENT_TIME_SQL = f"""
WITH {CONSENTS}, {CHANGES},
deciding AS (
    SELECT * FROM changes QUALIFY update_id = max(update_id) OVER (PARTITION BY number, changed_at))
SELECT r.number, r.signature, r.usage, r.event_ts, c.update_id
FROM (SELECT * FROM usage_records WHERE number IS NOT NULL AND event_ts IS NOT NULL) r
ASOF LEFT JOIN deciding c ON r.number = c.number AND r.event_ts >= c.changed_at
LEFT JOIN answers a ON r.number = a.number
WHERE coalesce(c.granted, a.granted)
"""

CONSENT_COVERAGE_SQL = f"""
WITH {RECORDS}, {CONSENTS}
SELECT *, records / sum(records) OVER (PARTITION BY arrival_year, arrival_month) AS record_share
FROM (
    SELECT arrival_year, arrival_month,
           CASE WHEN granted IS NULL THEN 'unlisted' WHEN granted THEN 'granted'
                WHEN consent = 'no' THEN 'refused' ELSE 'unclear' END AS consent_status,
           count(DISTINCT number) AS subscribers, count(*) AS records, sum(usage) AS total_usage
    FROM usable LEFT JOIN answers USING (number) GROUP BY ALL)
"""
