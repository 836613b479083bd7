"""Find lookalike subscribers with similar usage by category and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.records import add_hour, filter_positive_usage
from tallywave.plans.neighbours import SearchSettings, nearest_neighbours
from tallywave.sources.tables import load_table


def usage_vectors(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Build a sparse unit vector per subscriber from the square root of their usage share per category and hour.

    The square root prevents a single large download from dominating the vector.
    """
    return (
        add_hour(filter_positive_usage(records).where("signature IS NOT NULL"), tz)
        .groupBy("number", F.xxhash64("signature", "event_hour").alias("feature"))
        .agg(F.sum("usage").alias("usage"))
        .groupBy("number")
        .agg(
            F.expr("sort_array(collect_list(struct(feature, usage))) AS entries"),
            F.sum("usage").alias("total"),
        )
        .selectExpr(
            "number AS id",
            "entries.feature AS features",
            "transform(entries.usage, usage -> sqrt(usage / total)) AS weights",
        )
    )


def find_lookalikes(
    records: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Find each subscriber's ``k`` nearest neighbours by cosine similarity, with recall near ``settings.recall``."""
    neighbours = nearest_neighbours(usage_vectors(records, tz), k, settings)
    return neighbours.toDF("number", "match_rank", "similar_number", "similarity")


def lookalike_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscriber's five closest matches by usage profile, for campaign audience expansion."""
    return find_lookalikes(load_table(spark, data_dir, "usage_records"))
