"""Cheapest-plan recommendations based on each subscriber's historical usage."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.operators.records import usable
from tallywave.operators.subscribers import load_allowances
from tallywave.schema import ARRIVAL_MONTH
from tallywave.sources.tables import load_table
from tallywave.sql_fragments import RECORDS


class Price(NamedTuple):
    """Plan pricing: a monthly ``fee``, the ``included`` usage (None for unlimited) and a ``per_unit`` overage rate."""

    fee: float
    included: float | None = None
    per_unit: float = 0

    def over_months(self, monthly_usage: Column) -> Column:
        """Return an aggregate expression for the total cost across months. Unused allowance does not roll over."""
        overage = (
            F.lit(0.0)
            if self.included is None
            else F.sum(F.greatest(monthly_usage - self.included, F.lit(0.0)))
        )
        return F.count("*") * float(self.fee) + overage * self.per_unit


# Available plans.
PRICE_LIST = {
    "pebble": Price(500_000, 60_000, 8),
    "brook": Price(900_000, 160_000, 6),
    "river": Price(1_500_000, 400_000, 4),
    "delta": Price(2_400_000, 1_000_000, 2),
    "ocean": Price(4_000_000),
}


def cheapest_plans(
    records: DataFrame, allowances: DataFrame, prices: Mapping[str, Price] = PRICE_LIST
) -> DataFrame:
    """Return each subscriber's ``best_plan`` over their active months, its cost and the ``saving`` from switching.

    Ties are broken by plan name. The saving is null if the current plan is unknown or not in ``prices``.
    ``allowances`` must have hashed numbers. All plans are priced in one aggregation to avoid duplicating rows per plan.
    """
    plan_costs = [
        F.struct(
            price.over_months(F.col("usage")).alias("cost"), F.lit(name).alias("plan")
        )
        for name, price in prices.items()
    ]
    return (
        usable(records)
        .groupBy("number", *ARRIVAL_MONTH)
        .agg(F.sum("usage").alias("usage"))
        .groupBy("number")
        .agg(F.array(*plan_costs).alias("costs"))
        .join(allowances, "number", "left")
        .selectExpr(
            "number",
            "plan_name AS current_plan",
            "array_min(costs).plan AS best_plan",
            "array_min(costs).cost AS best_cost",
            "map_from_arrays(costs.plan, costs.cost)[plan_name] - best_cost AS saving",
        )
    )


def cheapest_plan_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest plan for each subscriber's historical usage, and how much it would have saved."""
    return cheapest_plans(
        load_table(spark, data_dir, "usage_records"), load_allowances(spark, data_dir)
    )


CHEAPEST_PLAN_ADVICE_SQL = f"""
WITH {RECORDS},
prices (plan, fee, included, per_unit) AS (
    VALUES ('pebble', 500000, 60000, 8), ('brook', 900000, 160000, 6), ('river', 1500000, 400000, 4),
           ('delta', 2400000, 1000000, 2), ('ocean', 4000000, 0, 0)),
months AS (SELECT number, sum(usage) AS usage FROM usable GROUP BY number, arrival_year, arrival_month),
costs AS (
    SELECT number, plan, sum(fee + per_unit * greatest(usage - included, 0)) AS cost FROM months, prices GROUP BY ALL)
SELECT c.number, plan_name AS current_plan, first(plan ORDER BY cost, plan) AS best_plan, min(cost) AS best_cost,
       min(cost) FILTER (plan = plan_name) - min(cost) AS saving
FROM costs c LEFT JOIN allowances a ON md5(a.number) = c.number GROUP BY ALL
"""
