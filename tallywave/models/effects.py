"""Additive model of log hourly usage: an overall mean plus subscriber, category and hour effects.

The effects minimize the squared residuals plus an L2 penalty. Given the shared category and hour effects, each
subscriber effect has a closed form. Substituting it leaves a linear system in only the shared effects, which the
conjugate gradient method solves in a few iterations. The system and its vectors are all DataFrames.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.operators.records import add_event_date, add_hour, filter_positive_usage
from tallywave.plans.joins import lookup_join
from tallywave.schema import PROFILE_ENTRY
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import cached, materialize

_FACTOR_LEVEL_KEYS = ["factor", "member"]


def _aggregate_cells(records: DataFrame, tz: str) -> DataFrame:
    """Compute the count and ``total`` of ln(1 + hourly usage) per subscriber, category and hour of day.

    The result is partitioned by subscriber so that later passes do not need to reshuffle it.
    """
    return (
        add_hour(
            add_event_date(
                filter_positive_usage(records).where("signature IS NOT NULL"), tz
            ),
            tz,
        )
        .groupBy(*PROFILE_ENTRY, "event_date")
        .agg(F.log1p(F.sum("usage")).alias("observed"))
        .repartition("number")
        .groupBy(PROFILE_ENTRY)
        .agg(F.count("*").alias("observations"), F.sum("observed").alias("total"))
        .sortWithinPartitions("number")
    )


def _with_shared_effects(cells: DataFrame, levels: DataFrame, column: str) -> DataFrame:
    """Add ``shared``: the sum of ``column`` for the cell's category and hour, times its observation count."""
    signatures = levels.where("factor = 'signature'").selectExpr(
        "member AS signature", f"{column} AS of_signature"
    )
    hours_of_day = levels.where("factor = 'hour'").selectExpr(
        "member AS hour", f"{column} AS of_hour"
    )
    return (
        lookup_join(cells, signatures, ["signature"])
        .join(F.broadcast(hours_of_day), F.expr("hour = string(event_hour)"))
        .withColumn("shared", F.expr("observations * (of_signature + of_hour)"))
    )


def _residuals(cells: DataFrame, target: Column) -> DataFrame:
    """Subtract the subscriber effect from each cell's ``target``, emitting one row each for its category and hour."""
    by_subscriber = Window.partitionBy("number")
    subscriber_effect = F.sum(target).over(by_subscriber) / (
        F.sum("observations").over(by_subscriber) + 1
    )
    return cells.withColumn(
        "residual", target - F.col("observations") * subscriber_effect
    ).selectExpr(
        "stack(2, 'signature', signature, 'hour', string(event_hour)) AS (factor, member)",
        "observations",
        "residual",
    )


def _solve_shared_effects(
    cells: DataFrame, centered_total: Column, tolerance: float
) -> DataFrame:
    """Solve for the category and hour effects by conjugate gradient (CG), preconditioned by ``weight``.

    ``slack`` is the CG residual: the sum of a factor level's residuals minus its effect.
    """
    initial_state = (
        _residuals(cells, centered_total)
        .groupBy(_FACTOR_LEVEL_KEYS)
        .agg(
            F.expr("sum(observations) + 1 AS weight"), F.sum("residual").alias("slack")
        )
    )
    state = materialize(initial_state).selectExpr(
        "*", "0D AS effect", "slack / weight AS direction"
    )
    while not state.where(F.abs("slack") > F.col("weight") * tolerance).isEmpty():
        # ``response`` is the matrix-vector product: the decrease in slack per unit step along the search direction.
        direction_residuals = _residuals(
            _with_shared_effects(cells, state, "direction"), F.col("shared")
        )
        state_with_response = materialize(
            state.join(
                direction_residuals.groupBy(_FACTOR_LEVEL_KEYS).agg(
                    F.sum("residual").alias("residual")
                ),
                _FACTOR_LEVEL_KEYS,
            ).selectExpr(*state.columns, "direction + residual AS response")
        )
        slack_sq_norm, curvature, response_sq_norm = state_with_response.selectExpr(
            "sum(slack * slack / weight)",
            "sum(direction * response)",
            "sum(response * response / weight)",
        ).first()
        alpha = slack_sq_norm / curvature
        # Successive CG residuals are orthogonal, which gives the ratio of their squared norms without a second pass.
        beta = alpha * response_sq_norm / curvature - 1
        state = (
            state_with_response.withColumn(
                "effect", F.col("effect") + F.col("direction") * alpha
            )
            .withColumn("slack", F.col("slack") - F.col("response") * alpha)
            .withColumn(
                "direction",
                F.col("slack") / F.col("weight") + F.col("direction") * beta,
            )
            .drop("response")
        )
    return state.selectExpr(*_FACTOR_LEVEL_KEYS, "weight - 1 AS observations", "effect")


def fit_additive_effects(
    records: DataFrame, tolerance: float = 5e-4, tz: str = TIME_ZONE
) -> DataFrame:
    """Fit the overall mean and an ``effect`` for each level (``member``) of the number, signature and hour factors.

    At the optimum, each level's residuals sum to its effect. The result satisfies this for every level to within
    ``tolerance`` * (observations + 1).
    """
    with cached(_aggregate_cells(records, tz)) as cells:
        overall_mean = materialize(
            cells.selectExpr(
                "'overall' AS factor",
                "'overall' AS member",
                "zeroifnull(sum(observations)) AS observations",
                "zeroifnull(sum(total) / sum(observations)) AS effect",
            )
        )
        centered_total = (
            F.col("total") - F.col("observations") * overall_mean.first().effect
        )
        shared_effects = _solve_shared_effects(cells, centered_total, tolerance)
        subscriber_effects = materialize(
            _with_shared_effects(cells, shared_effects, "effect")
            .groupBy(F.lit("number"), "number")
            .agg(
                F.sum("observations"),
                F.sum(centered_total - F.col("shared")) / (F.sum("observations") + 1),
            )
        )
    return overall_mean.union(shared_effects).union(subscriber_effects)


def smoothed_usage_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit subscriber, category and hour effects, which estimate usage even for unobserved combinations."""
    return fit_additive_effects(load_table(spark, data_dir, "usage_records"))
