"""Per-subscriber usage forecasts and inactivity (churn) risk scores.

Both models use only historical data. They are trained on snapshots at earlier cutoffs, where the outcome is known,
and then applied at the actual cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import local_date, local_midnight
from tallywave.models.fitting import fit_estimate, fit_probability
from tallywave.operators.records import filter_positive_usage
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize

# Feature lookback windows, as inclusive ranges of days before the snapshot date.
_LOOKBACK_WINDOWS = {"week_1": (1, 7), "week_2": (8, 14), "weeks_3_4": (15, 28)}
_MEASURES = ["usage", "records", "days"]
_LOOKBACK_DAYS = 28

_ACTIVE_DAY_RATIO = (
    "(days_week_1 + days_week_2 + days_weeks_3_4 + 0.5D) / (days_known - days_idle + 2)"
)
_FEATURES = [
    *(
        f"log1p({measure}_{lookback})"
        for lookback in _LOOKBACK_WINDOWS
        for measure in _MEASURES
    ),
    "log1p(days_idle)",
    "log1p(days_known)",
    "typical_size",
    "log1p((usage_week_1 + usage_week_2 + usage_weeks_3_4) / days_known)",
    f"ln({_ACTIVE_DAY_RATIO})",
    # Negative log-likelihood of the current idle streak given the subscriber's past activity rate, log-scaled.
    f"log1p((1 - days_idle) * ln(1 - {_ACTIVE_DAY_RATIO}))",
]


def build_features_at_cutoffs(
    records: DataFrame,
    cutoff: date,
    cutoff_offsets: Sequence[int],
    horizon: int,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Build a feature snapshot of previously seen subscribers at each ``cut``, an offset in days before ``cutoff``.

    ``next_usage`` is the usage in the ``horizon`` days from the snapshot. Records on or after ``cutoff`` are excluded.
    """
    daily_usage = (
        filter_positive_usage(records)
        .where(F.col("event_ts") < local_midnight(cutoff, tz))
        .groupBy(
            "number",
            F.datediff(F.lit(cutoff), local_date("event_ts", tz)).alias("days_before"),
        )
        .agg(
            F.sum("usage").alias("usage"),
            F.count("*").alias("records"),
            F.expr("sum(log1p(usage)) AS logs"),
        )
    )
    lookback_aggs = [
        f"sum(if(age BETWEEN {min_age} AND {max_age}, {measure}, 0)) AS {measure}_{lookback}"
        for lookback, (min_age, max_age) in _LOOKBACK_WINDOWS.items()
        for measure in _MEASURES
    ]
    other_aggs = [
        f"min(least(age, {_LOOKBACK_DAYS})) FILTER (WHERE age > 0) AS days_idle",
        f"max(least(age, {_LOOKBACK_DAYS})) AS days_known",
        "try_divide(sum(if(age > 0, logs, 0)), sum(if(age > 0, records, 0))) AS typical_size",
        f"sum(if(age BETWEEN {1 - horizon} AND 0, usage, 0)) AS next_usage",
    ]
    return materialize(
        daily_usage.withColumn("cut", F.explode(F.lit(list(cutoff_offsets))))
        .selectExpr("*", "days_before - cut AS age", "1 AS days")
        .groupBy("number", "cut")
        .agg(*map(F.expr, lookback_aggs + other_aggs))
        .where("days_known > 0")
    )


def weekly_usage_forecast(
    records: DataFrame, week_start: date, training_weeks: int = 3, tz: str = TIME_ZONE
) -> DataFrame:
    """Return each known subscriber's ``forecast_usage`` for the week from ``week_start`` and their prior week's usage.

    The model is fitted on a log scale, so it predicts a typical week rather than one with a rare spike.
    """
    features_df = build_features_at_cutoffs(
        records, week_start, range(0, 7 * training_weeks + 1, 7), 7, tz
    )
    train_df = features_df.where("cut > 0").withColumn("label", F.log1p("next_usage"))
    forecast = F.expm1(F.greatest(fit_estimate(train_df, _FEATURES), F.lit(0.0)))
    return features_df.where("cut = 0").select(
        "number",
        F.col("usage_week_1").alias("last_week_usage"),
        forecast.alias("forecast_usage"),
    )


def inactivity_risk(
    records: DataFrame, cutoff: date, horizon: int = 14, tz: str = TIME_ZONE
) -> DataFrame:
    """Predict the probability of ``horizon`` idle days for subscribers active in the two weeks before ``cutoff``."""
    features_df = build_features_at_cutoffs(
        records, cutoff, [0, horizon, horizon + 7], horizon, tz
    )
    active_df = features_df.withColumn(
        "active_days", F.expr("int(days_week_1 + days_week_2)")
    ).where("active_days > 0")
    train_df = active_df.where("cut > 0").withColumn("label", F.col("next_usage") == 0)
    score = fit_probability(train_df, _FEATURES)
    return active_df.where("cut = 0").select(
        "number", "active_days", score.alias("score")
    )


def forecast_subscriber_usage(
    spark: SparkSession, data_dir: str, week_start: date = date(2025, 11, 24)
) -> DataFrame:
    """Forecast each subscriber's usage in the last week of the month, to warn before their allowance runs out."""
    return weekly_usage_forecast(
        load_table(spark, data_dir, "usage_records"), week_start
    )


def inactivity_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 11, 17)
) -> DataFrame:
    """Score each active subscriber's risk of using no data in the next two weeks, for retention campaigns."""
    return inactivity_risk(load_table(spark, data_dir, "usage_records"), cutoff)
