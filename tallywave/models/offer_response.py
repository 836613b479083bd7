"""Predict the probability that a subscriber accepts a data pass offer for a category."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import DAY
from tallywave.functions.clock import local_midnight, slot
from tallywave.models.fitting import fit_probability
from tallywave.operators.records import filter_positive_usage
from tallywave.plans.joins import null_safe_join
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize

_SCOPES = {"all": ["number"], "offered": ["number", "signature"]}
_LOOKBACKS = {"ever": Window.unboundedPreceding, "week": -7}
_MEASURES = ["records", "usage"]
_FEATURES = [
    *(
        f"log1p({scope}_{measure}_{lookback})"
        for scope in _SCOPES
        for lookback in _LOOKBACKS
        for measure in _MEASURES
    ),
    *(f"offered_{measure}_ever / (all_{measure}_ever + 1)" for measure in _MEASURES),
]


def with_prior_usage(offers: DataFrame, records: DataFrame) -> DataFrame:
    """Add the subscriber's point-in-time usage features to each offer, overall and for the offered category.

    Only records that arrived on earlier UTC days are included. This prevents data leakage and limits each
    subscriber's timeline to one row per day and category, regardless of the number of records or offers.
    """
    join_keys = ["number", "signature", "day"]
    offers_with_day = offers.withColumn("day", slot("offered_at", DAY))
    arrivals = filter_positive_usage(records).select(
        "number", "signature", slot("arrival_ts", DAY).alias("day"), "usage"
    )
    timeline = (
        arrivals.unionByName(
            offers_with_day.select(join_keys), allowMissingColumns=True
        )
        .groupBy(join_keys)
        .agg(
            F.count("usage").alias("records"),
            F.sum("usage").alias("usage"),
            F.expr("any(usage IS NULL) AS asked"),
        )
        .repartition("number")
    )
    features = {
        f"{scope}_{measure}_{lookback}": F.coalesce(
            F.sum(measure).over(
                Window.partitionBy(partition_keys)
                .orderBy("day")
                .rangeBetween(start, -1)
            ),
            F.lit(0),
        )
        for scope, partition_keys in _SCOPES.items()
        for lookback, start in _LOOKBACKS.items()
        for measure in _MEASURES
    }
    return null_safe_join(
        offers_with_day,
        timeline.withColumns(features).where("asked").select(*join_keys, *features),
        join_keys,
    ).drop("day")


def predict_acceptance(
    offers: DataFrame, records: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled offers before ``cutoff`` and ``score`` every offer at or after it."""
    features_df = materialize(with_prior_usage(offers, records))
    before_cutoff = F.col("offered_at") < cutoff
    train_df = features_df.where(
        before_cutoff & F.isnotnull("accepted")
    ).withColumnRenamed("accepted", "label")
    return features_df.where(~before_cutoff).select(
        "offer_id", fit_probability(train_df, _FEATURES).alias("score")
    )


def campaign_response_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 11, 17)
) -> DataFrame:
    """Predict each new offer's acceptance probability, training on past offers and the usage that preceded them."""
    offers, records = (
        load_table(spark, data_dir, name)
        for name in ("campaign_offers", "usage_records")
    )
    return predict_acceptance(offers, records, local_midnight(cutoff))
