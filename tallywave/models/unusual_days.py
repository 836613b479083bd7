"""Daily anomaly scores that compare each subscriber's day with a baseline of their other days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.records import add_event_date, add_hour, filter_positive_usage
from tallywave.plans.joins import lookup_join
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize

# Weight of the network-wide prior, in days of subscriber history. Smooths estimates for short histories.
_PRIOR_DAYS = 2
_MEASURES = ["volume", "hour", "signature"]


def _build_daily_features(records: DataFrame, tz: str) -> DataFrame:
    """Compute log usage (``volume``) and the ``hour`` and ``signature`` divergences per subscriber and day.

    Each is the Kullback-Leibler divergence of the day's record distribution from the mean distribution of the
    subscriber's other days. Leaving the day out keeps an anomaly from biasing its own baseline.
    """
    dimension_keys = ["by_hour", "member"]
    daily_totals = materialize(
        add_hour(add_event_date(filter_positive_usage(records), tz), tz)
        .selectExpr(
            "*",
            "stack(2, true, string(event_hour), false, signature) AS (by_hour, member)",
        )
        .groupBy("number", "event_date", *dimension_keys)
        .agg(F.count("*").alias("records"), F.sum("usage").alias("usage"))
    )
    total_records = F.sum(F.sum("records")).over(Window.partitionBy("by_hour"))
    prior = materialize(
        daily_totals.groupBy(dimension_keys).agg(
            (F.sum("records") / total_records).alias("network_share")
        )
    )

    share = F.col("share")
    other_shares = (
        F.sum(share).over(Window.partitionBy("number", *dimension_keys)) - share
    )
    other_day_count = F.sum(share).over(Window.partitionBy("number", "by_hour")) - 1
    expected_share = (other_shares + _PRIOR_DAYS * F.col("network_share")) / (
        other_day_count + _PRIOR_DAYS
    )
    day_window = Window.partitionBy("number", "by_hour", "event_date")
    return (
        lookup_join(daily_totals, prior, dimension_keys)
        .repartition("number")
        .withColumn("share", F.col("records") / F.sum("records").over(day_window))
        .withColumn("divergence", share * F.ln(share / expected_share))
        .groupBy("number", "event_date")
        .agg(
            F.expr("sum(if(by_hour, records, 0)) AS records"),
            F.expr("sum(if(by_hour, usage, 0)) AS total_usage"),
            F.expr("sum(if(by_hour, divergence, 0)) AS hour"),
            F.expr("sum(if(by_hour, 0, divergence)) AS signature"),
        )
        .withColumn("volume", F.log1p("total_usage"))
    )


def _leave_one_out_z_score(measure: str, prior_variance: float) -> Column:
    """Return a day's z-score against the subscriber's other days, or 0 if there are no other days."""
    subscriber_window = Window.partitionBy("number")
    value = F.col(measure)
    day_count = F.count("*").over(subscriber_window)
    residual = value - F.avg(value).over(subscriber_window)
    loo_residual = F.coalesce(
        F.try_divide(residual * day_count, day_count - 1), F.lit(0.0)
    )
    loo_sum_squares = F.greatest(
        F.var_pop(value).over(subscriber_window) * day_count - residual * loo_residual,
        F.lit(0.0),
    )
    return loo_residual / F.sqrt(
        (loo_sum_squares + _PRIOR_DAYS * prior_variance) / (day_count - 2 + _PRIOR_DAYS)
    )


def score_daily_anomalies(records: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute an unsupervised anomaly score for every day on which a subscriber used data.

    ``volume_score``, ``hour_score`` and ``signature_score`` are z-scores. ``score`` combines them as a Euclidean
    norm, so typical days are near 1, and ``main_cause`` names the largest component. Volume contributes in either
    direction; a divergence contributes only when it is above its baseline.
    """
    features = materialize(_build_daily_features(records, tz))
    variances = features.groupBy("number").agg(
        *[F.var_samp(name).alias(name) for name in _MEASURES]
    )
    priors = variances.agg(*map(F.avg, _MEASURES)).first()
    scores = {
        f"{name}_score": _leave_one_out_z_score(name, variance or 1.0)
        for name, variance in zip(_MEASURES, priors)
    }
    magnitudes = dict(
        zip(
            _MEASURES,
            [
                "abs(volume_score)",
                "greatest(hour_score, 0)",
                "greatest(signature_score, 0)",
            ],
        )
    )
    causes = ", ".join(
        f"struct({magnitude} AS size, '{name}' AS name)"
        for name, magnitude in magnitudes.items()
    )
    return features.withColumns(scores).selectExpr(
        "number",
        "event_date",
        "records",
        "total_usage",
        *scores,
        f"sqrt({' + '.join(f'pow({magnitude}, 2)' for magnitude in magnitudes.values())}) AS score",
        f"greatest({causes}).name AS main_cause",
    )


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each subscriber's days against their baseline volume, hours and categories."""
    return score_daily_anomalies(load_table(spark, data_dir, "usage_records"))
