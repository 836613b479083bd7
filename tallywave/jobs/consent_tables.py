"""Write the consent snapshot and consent history tables. Neither contains plaintext phone numbers."""

from pyspark.sql import DataFrame, SparkSession

from tallywave.operators.consent import (
    consent_changes,
    consent_periods,
    current_consents,
    load_consents,
)
from tallywave.sources.consent_file import read_consent_file, write_consent_file
from tallywave.sources.partitioned import replace_table
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace
from tallywave.sql_fragments import CONSENTS, CHANGES


def write_consent_snapshot(
    spark: SparkSession, upload_path: str, target: str, multi_line: bool = False
) -> DataFrame:
    """Overwrite the snapshot at ``target`` with the current consent statuses from an uploaded consent file."""
    return replace_table(
        current_consents(read_consent_file(spark, upload_path, multi_line)), target
    )


def write_consent_history(
    snapshot: DataFrame, updates: DataFrame, target: str
) -> DataFrame:
    """Overwrite the history at ``target`` with validity periods built from a snapshot and subsequent updates."""
    return replace_table(consent_periods(snapshot, consent_changes(updates)), target)


def load_consent_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded consent file into a pseudonymized table with one current status per subscriber."""
    workspace = Workspace(spark, "consent-snapshot")
    upload_path = workspace.path("upload")
    write_consent_file(load_table(spark, data_dir, "consents"), upload_path)
    snapshot = write_consent_snapshot(
        spark, upload_path, workspace.path("snapshot"), multi_line=True
    )
    workspace.remove(upload_path)
    return snapshot


def consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each subscriber's consent periods as an audit trail of when their data could be processed."""
    target = Workspace(spark, "consent-history").path("history")
    updates = load_table(spark, data_dir, "consent_updates")
    return write_consent_history(load_consents(spark, data_dir), updates, target)


LOAD_CONSENT_SNAPSHOT_SQL = f"""
WITH {CONSENTS} SELECT number, nullif(consent, '') AS consent, granted FROM answers
"""

CONSENT_HISTORY_SQL = f"""
WITH {CONSENTS}, {CHANGES},
timeline AS (
    SELECT number, granted, NULL::TIMESTAMPTZ AS valid_from FROM answers
    UNION SELECT number, false, NULL FROM changes ANTI JOIN answers USING (number)
    UNION SELECT number, arg_max(granted, update_id), changed_at FROM changes GROUP BY ALL),
turns AS (
    SELECT * FROM timeline
    QUALIFY granted IS DISTINCT FROM lag(granted) OVER (PARTITION BY number ORDER BY valid_from NULLS FIRST))
SELECT number, row_number() OVER history::INT AS period_no, granted, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM turns WINDOW history AS (PARTITION BY number ORDER BY valid_from NULLS FIRST)
"""
