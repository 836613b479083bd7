"""Read input tables from a data directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from tallywave.schema import RECORD_SCHEMA
from tallywave.sizing import bytes_per_batch
from tallywave.sources.files import Files

TABLE_SCHEMAS = {
    "usage_records": RECORD_SCHEMA,
    "usage_messages": "message_id bigint, payload binary, arrival_ts timestamp",
    "lake_lines": "file_path string, line_no bigint, line_text string",
    "consents": "line_no bigint, number string, consent string",
    "consent_updates": (
        "update_id bigint, number string, consent string, changed_at timestamp, received_at timestamp"
    ),
    "allowances": "number string, plan_name string, allowance bigint",
    "campaign_offers": (
        "offer_id bigint, number string, signature string, offered_at timestamp, accepted boolean"
    ),
    "signature_rules": "signature string, family_name string, threshold bigint",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, in size-limited micro-batches with no ordering guarantee."""
    if not Files(spark).exists(f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch(spark)
    )
    # The streaming file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
