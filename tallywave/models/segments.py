"""Segment subscribers by their hourly usage profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.records import add_hour, filter_positive_usage
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize

_HOURS = range(24)


def hourly_shares(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute each subscriber's usage distribution by local hour, as 24 ``shares`` that sum to 1."""
    shares_sql = ", ".join(
        f"sum(if(event_hour = {hour}, usage, 0)) / sum(usage)" for hour in _HOURS
    )
    return (
        add_hour(filter_positive_usage(records), tz)
        .groupBy("number")
        .agg(F.expr(f"array({shares_sql}) AS shares"))
    )


def cluster_hourly_profiles(
    records: DataFrame, num_segments: int = 5, seed: int = 1, tz: str = TIME_ZONE
) -> DataFrame:
    """Cluster subscribers' hourly shares with k-means; ``distance`` is measured to their ``segment`` centroid."""
    profiles = materialize(hourly_shares(records, tz))
    if profiles.isEmpty():
        return profiles.selectExpr("number", "0 AS segment", "0D AS distance")
    vectors = profiles.withColumn("features", array_to_vector("shares"))
    # The default block solver fails when there are fewer distinct profiles than segments.
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=50,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    ).fit(vectors)
    assignments = model.transform(vectors)

    # The model's centroids lag its assignments by one iteration, so recompute them from the final assignments.
    means_sql = ", ".join(f"avg(shares[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("segment").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_diffs_sql = (
        "zip_with(shares, centre, (share, mean) -> pow(share - mean, 2))"
    )
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "number",
        "segment",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )


def segment_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into five segments by hourly usage profile, for campaign timing and plan design."""
    return cluster_hourly_profiles(load_table(spark, data_dir, "usage_records"))
