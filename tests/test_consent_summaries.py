"""Test that records are aggregated before the consent join, so high-volume subscribers do not cause task skew."""

import re

from pyspark.sql import DataFrame

from tallywave.jobs.month_tables import consented_monthly_profile
from tallywave.operators import consent
from tallywave.operators.privacy import mask_collisions
from tallywave.sources.partitioned import PartitionedTable
from tests.support import assert_rows, get_physical_plan


def _get_operators_before_consent(df: DataFrame) -> list[str]:
    """Return the physical operators before the second scan, which apply only to the records table."""
    operators = re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)
    return operators[: operators.index("Scan", 1)]


def test_duplicate_consent_rows_do_not_duplicate_summaries(spark):
    summaries_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)], "total int, number string"
    )
    consent_rows = [("a", True), ("a", True), ("b", False), (None, True)]
    snapshot_df = spark.createDataFrame(consent_rows, "number string, granted boolean")
    assert_rows(
        consent.filter_summaries_by_consent(summaries_df, snapshot_df),
        [(1, "a"), (1, "a")],
    )


def test_profile_is_aggregated_before_consent_join(spark, awkward_dir, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        PartitionedTable,
        "replace_partitions",
        lambda _table, df, including: written_dfs.append(df),
    )
    consented_monthly_profile(spark, awkward_dir)
    assert "HashAggregate" in _get_operators_before_consent(*written_dfs)


def test_masked_numbers_are_deduplicated_before_consent_join(spark, awkward_dir):
    assert "HashAggregate" in _get_operators_before_consent(
        mask_collisions(spark, awkward_dir)
    )
