"""Apply consent updates to running streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import HOUR
from tallywave.functions.clock import slot
from tallywave.functions.pseudonyms import number_bucket
from tallywave.operators.consent import (
    snapshot_as_changes,
    consent_changes,
    load_consents,
    change_precedence,
    latest_changes,
)
from tallywave.plans.intervals import point_in_time_join
from tallywave.plans.joins import LookupTable
from tallywave.plans.running import running_max, min_after, with_running_aggregates
from tallywave.schema import RECORD_FIELDS
from tallywave.sources.merge_tables import UpsertTable
from tallywave.sources.replay import Replay
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace, materialize
from tallywave.sql_fragments import CONSENTS, CHANGES
from tallywave.streaming.hold_back import ordered_job
from tallywave.streaming.job import StreamJob, play
from tallywave.streaming.sinks import BatchLog, Sink, publish

_CONSENT_COLUMNS = ["number", "granted", "update_id", "changed_at"]
_CONSENTED_RECORD_SCHEMA = "number string, signature string, usage double, event_ts timestamp, arrival_ts timestamp"


class ConsentTable(UpsertTable):
    """The current consent state per hashed number. ``num_buckets`` must not change once the table exists."""

    def __init__(self, spark: SparkSession, root: str, num_buckets: int = 8):
        schema = "number string, granted boolean, update_id bigint, changed_at timestamp, bucket int"
        super().__init__(spark, root, schema, ["number"], ["bucket"])
        self._buckets = [(bucket,) for bucket in range(num_buckets)]

    def answers(self) -> DataFrame:
        """Return the current consent state, usable as a consent snapshot."""
        return self.read().select(_CONSENT_COLUMNS)

    def answers_for(self, df: DataFrame) -> DataFrame:
        """Return the current consent state for the numbers in ``df``."""
        return self.lookup(
            LookupTable(df.select("number").distinct(), ["number"]), self._buckets
        ).select(_CONSENT_COLUMNS)

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize the base table from ``snapshot`` if it is empty. Changes take precedence over snapshot rows."""
        self.settled.recover()
        if self.settled.read().isEmpty():
            self.settled.rewrite(
                self._with_bucket(snapshot_as_changes(snapshot)), self._buckets
            )

    def merge(self, changes: DataFrame, step: int) -> None:
        """Upsert the latest consent state for changed numbers only. Tolerates late and duplicate changes."""
        if not self.has_applied(step):
            latest_consents = latest_changes(
                self.answers_for(changes).union(changes.select(_CONSENT_COLUMNS))
            )
            self.upsert(self._with_bucket(latest_consents), step)

    def _with_bucket(self, consents: DataFrame) -> DataFrame:
        return consents.withColumn(
            "bucket", number_bucket("number", len(self._buckets))
        )


def consent_merge_job(
    updates: DataFrame, snapshot: DataFrame, table: ConsentTable, checkpoint: str
) -> StreamJob:
    """Seed the table from ``snapshot`` and build a job that merges in a stream of consent updates."""
    table.seed(snapshot)
    return StreamJob(
        "consent merge", [publish(consent_changes(updates), table.merge, checkpoint)]
    )


def _get_consent_periods(current_consents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the arrival-time intervals in which each number had consent, based on the changes received by then."""
    received_changes = (
        current_consents.unionByName(changes, allowMissingColumns=True)
        .groupBy("number", F.col("received_at").alias("valid_from"))
        .agg(F.max(change_precedence()).alias("change"))
    )
    periods = with_running_aggregates(
        received_changes,
        keys=["number"],
        order=["valid_from"],
        bucket=slot("valid_from", HOUR),
        deciding=running_max("change"),
        valid_to=min_after("valid_from"),
    )
    return periods.where("deciding.granted").select("number", "valid_from", "valid_to")


def live_consent_job(
    records: DataFrame,
    updates: DataFrame,
    snapshot: DataFrame,
    table: ConsentTable,
    sink: Sink,
    checkpoint: str,
    grace_seconds: int = 0,
) -> StreamJob:
    """Emit records whose subscriber had consent at arrival time, based on the updates received by then.

    The two streams are merged by ``arrival_ts`` and ``received_at``; ``grace_seconds`` is the maximum allowed
    lag between them. Consent state is stored in ``table``, which is seeded from ``snapshot``.
    """
    table.seed(snapshot)
    changes = consent_changes(updates)
    merged = (
        records.where("number IS NOT NULL")
        .unionByName(changes, allowMissingColumns=True)
        .withColumn("known_at", F.coalesce("arrival_ts", "received_at"))
    )

    def apply_consent(batch_df: DataFrame, step: int) -> None:
        # Consent state is committed last, so an applied step has already written its records to the sink.
        if table.has_applied(step):
            return
        batch_records = batch_df.where("received_at IS NULL").select(records.columns)
        batch_changes = materialize(
            batch_df.where("received_at IS NOT NULL").select(changes.columns)
        )
        periods = _get_consent_periods(table.answers_for(batch_records), batch_changes)
        sink(point_in_time_join(batch_records, periods, "number", "arrival_ts"), step)
        table.merge(batch_changes, step)

    return ordered_job(
        "live consent filter",
        merged,
        "known_at",
        apply_consent,
        checkpoint,
        grace_seconds,
    )


def merge_consent_updates(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Incrementally merge the consent change feed into the uploaded snapshot and return the resulting state."""
    workspace = Workspace(spark, "consent-merge")
    replay = Replay(
        workspace,
        (load_table(spark, data_dir, "consent_updates"), "received_at"),
        at_least=min_batches,
    )
    table = ConsentTable(spark, workspace.path("consents"))
    snapshot = load_consents(spark, data_dir)
    play(
        replay,
        consent_merge_job(replay.stream, snapshot, table, workspace.path("checkpoint")),
    )
    return table.answers()


def stream_live_consent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consented records, applying each consent change as soon as it is received.

    Replays records and consent changes together through :func:`live_consent_job`.
    """
    workspace = Workspace(spark, "live-consent")
    records = load_table(spark, data_dir, "usage_records").select(
        *RECORD_FIELDS, "arrival_ts"
    )
    updates = load_table(spark, data_dir, "consent_updates")
    replay = Replay(workspace, (records, "arrival_ts"), (updates, "received_at"))
    table = ConsentTable(spark, workspace.path("consents"))
    sink = BatchLog(spark, workspace.path("passed"), _CONSENTED_RECORD_SCHEMA)
    snapshot = load_consents(spark, data_dir)
    play(
        replay,
        live_consent_job(
            *replay.streams, snapshot, table, sink, workspace.path("checkpoint")
        ),
    )
    return sink.read()


MERGE_CONSENT_UPDATES_SQL = f"""
WITH {CONSENTS}, {CHANGES}
SELECT number, granted, update_id, changed_at FROM changes
QUALIFY row_number() OVER (PARTITION BY number ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT number, granted, NULL, NULL FROM answers ANTI JOIN changes USING (number)
"""

STREAM_LIVE_CONSENT_FILTER_SQL = f"""
WITH {CONSENTS}, {CHANGES}
SELECT number, signature, usage, event_ts, arrival_ts
FROM usage_records r LEFT JOIN answers USING (number)
WHERE coalesce(
    (SELECT arg_max(c.granted, (changed_at, update_id)) FROM changes c
     WHERE c.number = r.number AND c.received_at <= r.arrival_ts),
    answers.granted)
"""
