"""Audits of residual privacy risk: re-identification from masked numbers, and stale consent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.functions.usage import finite_usage, sum_or_zero
from tallywave.operators.consent import (
    consent_changes,
    filter_by_consent,
    consent_periods,
    filter_summaries_by_consent,
    load_consents,
)
from tallywave.plans.intervals import point_in_time_join
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import CHANGES, CONSENTING_RECORDS

CANDIDATE_MASK_LENGTHS = (2, 3, 4, 6, 8, 12)


def mask_collision_stats(
    records: DataFrame,
    snapshot: DataFrame,
    lengths: Sequence[int] = CANDIDATE_MASK_LENGTHS,
) -> DataFrame:
    """Compute collision statistics for monitored subscribers' masked numbers, per mask length.

    ``identified`` counts subscribers with a unique mask; ``largest_group`` is the most subscribers sharing one mask.
    """
    return (
        filter_summaries_by_consent(records.select("number").distinct(), snapshot)
        .withColumn("mask_length", F.explode(F.lit(list(lengths))))
        .groupBy("mask_length", F.right("number", "mask_length"))
        .agg(F.count("*").alias("sharers"))
        .groupBy("mask_length")
        .agg(
            F.sum("sharers").alias("subscribers"),
            F.count("*").alias("masks"),
            F.count_if(F.col("sharers") == 1).alias("identified"),
            F.max("sharers").alias("largest_group"),
        )
    )


def usage_after_withdrawal(
    records: DataFrame, snapshot: DataFrame, changes: DataFrame
) -> DataFrame:
    """Summarize, per subscriber, the records that ``snapshot`` allows although consent was withdrawn as of event time.

    Records without finite usage are also counted, because the monitor reports them if they arrive late.
    """
    withdrawals = filter_by_consent(
        consent_periods(snapshot, changes).where("NOT granted"), snapshot
    )
    joinable_records = records.dropna(subset=["number", "event_ts"])
    return (
        point_in_time_join(
            joinable_records,
            withdrawals.select("number", "valid_from", "valid_to"),
            "number",
            "event_ts",
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("records"),
            sum_or_zero(finite_usage()).alias("total_usage"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def mask_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mask collisions among monitored subscribers, to help choose the mask length for outbound messages."""
    return mask_collision_stats(
        load_table(spark, data_dir, "usage_records"), load_consents(spark, data_dir)
    )


def stale_consent_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report subscribers whose data is processed without consent if a monitor never reloads the consent file."""
    changes = consent_changes(load_table(spark, data_dir, "consent_updates"))
    return usage_after_withdrawal(
        load_table(spark, data_dir, "usage_records"),
        load_consents(spark, data_dir),
        changes,
    )


MASK_COLLISIONS_SQL = f"""
WITH {CONSENTING_RECORDS},
masked AS (SELECT number, unnest([2, 3, 4, 6, 8, 12]) AS mask_length FROM consenting),
masks AS (
    SELECT mask_length, count(DISTINCT number) AS sharers FROM masked GROUP BY mask_length, right(number, mask_length))
SELECT mask_length, sum(sharers)::BIGINT AS subscribers, count(*) AS masks,
       count(*) FILTER (sharers = 1) AS identified, max(sharers) AS largest_group
FROM masks GROUP BY ALL
"""

STALE_CONSENT_EXPOSURE_SQL = f"""
WITH {CONSENTING_RECORDS}, {CHANGES},
deciding AS (SELECT * FROM changes QUALIFY update_id = max(update_id) OVER (PARTITION BY number, changed_at))
SELECT k.number, count(*) AS records, coalesce(sum(usage) FILTER (isfinite(usage)), 0) AS total_usage,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM consenting k ASOF JOIN deciding c ON k.number = c.number AND k.event_ts >= c.changed_at
WHERE NOT c.granted GROUP BY ALL
"""
