"""Recommend categories that a subscriber has not used yet, with item-to-item collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import local_date, local_midnight
from tallywave.operators.records import filter_positive_usage
from tallywave.plans.cooccurrence import cooccurrence
from tallywave.plans.joins import lookup_join
from tallywave.plans.ranking import top_rows, with_position
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize


def _category_similarities(interactions: DataFrame) -> DataFrame:
    """Compute the cosine similarity between the user sets of each co-occurring ``signature`` and ``candidate``."""
    return cooccurrence(interactions, ["number"], "signature").selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (signature, candidate)",
        "baskets_both / sqrt(baskets_a) / sqrt(baskets_b) AS similarity",
    )


def recommend(records: DataFrame, k: int = 3, tz: str = TIME_ZONE) -> DataFrame:
    """Recommend up to ``k`` unused categories per subscriber, ranked by score.

    A category's ``score`` is its mean similarity to those that the subscriber uses, weighted by days of use.
    If there are too few similar categories, fall back to the most popular ones with a score of 0.
    """
    interactions = materialize(
        filter_positive_usage(records)
        .where("signature IS NOT NULL")
        .groupBy("number", "signature")
        .agg(F.count_distinct(local_date("event_ts", tz)).alias("days"))
    )
    weighted = interactions.withColumn(
        "weight", F.col("days") / F.sum("days").over(Window.partitionBy("number"))
    )
    similarity_scores = (
        lookup_join(
            weighted, materialize(_category_similarities(interactions)), ["signature"]
        )
        .groupBy("number", "candidate")
        .agg(F.expr("sum(weight * similarity) AS score"))
        .withColumnRenamed("candidate", "signature")
    )

    # For a subscriber who uses n categories, the n + k most popular are enough to find k unused ones.
    popularity = with_position(
        interactions.groupBy("signature").count(), [], [F.desc("count"), "signature"]
    )
    ranks = (
        interactions.groupBy("number")
        .count()
        .selectExpr("number", f"explode(sequence(1L, count + {k})) AS position")
    )
    fallbacks = lookup_join(
        ranks, popularity.select("position", "signature"), ["position"]
    )

    candidates = (
        similarity_scores.unionByName(fallbacks, allowMissingColumns=True)
        .unionByName(interactions, allowMissingColumns=True)
        .repartition("number")
        .groupBy("number", "signature")
        .agg(*[F.max(name).alias(name) for name in ("score", "position", "days")])
        .where("days IS NULL")
        .fillna({"score": 0.0})
    )
    order_by = [F.desc("score"), F.asc_nulls_last("position"), "signature"]
    return top_rows(candidates, ["number"], order_by, k, "pick_rank").select(
        "number", "pick_rank", "signature", "score"
    )


def recommend_signatures(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 11, 1)
) -> DataFrame:
    """Recommend three new categories to offer each subscriber, based on usage before ``cutoff``."""
    records = load_table(spark, data_dir, "usage_records")
    return recommend(records.where(F.col("event_ts") < local_midnight(cutoff)))
