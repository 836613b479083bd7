"""Replace the lake's unsalted phone number hashes, which can be brute-forced, with keyed pseudonyms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.errors import VerificationError
from tallywave.functions.pseudonyms import keyed_pseudonym
from tallywave.schema import ARRIVAL_DAY
from tallywave.sources.record_lake import write_record_lake
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import Workspace

# Placeholder key for demo runs only. It provides no security.
EXAMPLE_SECRET = b"example-secret"


def rekey_lake(records: DataFrame, target: str, secret: bytes) -> DataFrame:
    """Write ``records`` to a new record lake, replacing each number with its HMAC, and return that lake.

    The mapping is deterministic, so per-subscriber metrics are preserved. Raises ``VerificationError`` if any
    day's row count differs from the source.
    """
    rekeyed = write_record_lake(
        records.withColumn("number", keyed_pseudonym(F.col("number"), secret)), target
    ).read()
    deltas = records.selectExpr(*ARRIVAL_DAY, "1 AS rows").union(
        rekeyed.selectExpr(*ARRIVAL_DAY, "-1")
    )
    if (
        mismatches := deltas.groupBy(ARRIVAL_DAY)
        .agg(F.sum("rows").alias("lost"))
        .where("lost <> 0")
        .collect()
    ):
        raise VerificationError(f"rekeyed days do not match their source: {mismatches}")
    return rekeyed


def rekey_pseudonyms(
    spark: SparkSession, data_dir: str, secret: bytes = EXAMPLE_SECRET
) -> DataFrame:
    """Rewrite the lake with keyed pseudonyms and return the new lake."""
    target = Workspace(spark, "rekey").path("lake")
    return rekey_lake(load_table(spark, data_dir, "usage_records"), target, secret)


def _padded_key_sql(pad: int) -> str:
    padded_key = EXAMPLE_SECRET.ljust(64, bytes(1))
    return f"unhex('{bytes(byte ^ pad for byte in padded_key).hex()}')"


REKEY_PSEUDONYMS_SQL = f"""
SELECT * REPLACE (
    sha256({_padded_key_sql(0x5C)} || unhex(sha256({_padded_key_sql(0x36)} || encode(number)))) AS number)
FROM usage_records
"""
