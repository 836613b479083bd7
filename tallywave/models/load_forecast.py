"""Forecast each category's typical hourly load for the coming week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywave.defaults import TIME_ZONE
from tallywave.functions.clock import local_midnight
from tallywave.operators.records import add_event_date, add_hour, filter_positive_usage
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize

# Prior strength: the number of days at which a category's own data has the same weight as the network-wide prior.
_HOUR_PRIOR_DAYS = 10
_WEEKEND_PRIOR_DAYS = 100

_SATURDAY = 5
_HOURS = list(range(24))
_SLOT_KEYS = ["is_weekend", "event_hour"]


def _log_load_totals(records: DataFrame, tz: str) -> DataFrame:
    """Compute the ``total`` of ln(1 + hourly load) per category, day type and hour, along with the network total."""
    totals = materialize(
        add_hour(
            add_event_date(
                filter_positive_usage(records).where("signature IS NOT NULL"), tz
            ),
            tz,
        )
        .groupBy("signature", "event_date", "event_hour")
        .agg(F.log1p(F.sum("usage")).alias("log_load"))
        .withColumn("is_weekend", F.weekday("event_date") >= _SATURDAY)
        .groupBy("signature", *_SLOT_KEYS)
        .agg(F.sum("log_load").alias("total"))
    )
    # Safe to broadcast: at most 48 rows (2 day types x 24 hours).
    network_totals = F.broadcast(
        totals.groupBy(_SLOT_KEYS).agg(F.sum("total").alias("network_total"))
    )
    return (
        totals.select("signature")
        .distinct()
        .withColumn("is_weekend", F.explode(F.lit([False, True])))
        .withColumn("event_hour", F.explode(F.lit(_HOURS)))
        .join(totals, ["signature", *_SLOT_KEYS], "left")
        .join(network_totals, _SLOT_KEYS, "left")
        .fillna(0.0, ["total", "network_total"])
    )


def _smoothed_log_load(training_days: list[date]) -> Column:
    """Return a slot's mean log load, shrunk towards a prior based on the category mean and network seasonality."""
    by_category = Window.partitionBy("signature")
    by_category_hour = Window.partitionBy("signature", "event_hour")
    total_days = len(training_days)
    weekend_days = sum(day.weekday() >= _SATURDAY for day in training_days)
    slot_days = F.when(F.col("is_weekend"), weekend_days).otherwise(
        total_days - weekend_days
    )

    network_hour_total = F.sum("network_total").over(by_category_hour)
    prior = (
        F.sum("total").over(by_category)
        / total_days
        * network_hour_total
        / F.sum("network_total").over(by_category)
    )
    hourly_mean = (F.sum("total").over(by_category_hour) + _HOUR_PRIOR_DAYS * prior) / (
        total_days + _HOUR_PRIOR_DAYS
    )

    day_factor = F.coalesce(
        F.try_divide(
            F.col("network_total") * total_days, network_hour_total * slot_days
        ),
        F.lit(1.0),
    )
    return (F.col("total") + _WEEKEND_PRIOR_DAYS * hourly_mean * day_factor) / (
        slot_days + _WEEKEND_PRIOR_DAYS
    )


def hourly_load_forecast(
    records: DataFrame,
    train_from: date,
    forecast_from: date,
    horizon: int = 7,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Forecast hourly load over ``horizon`` days for each category used in [``train_from``, ``forecast_from``).

    The forecast is based on the mean of ln(1 + load) per category, hour and day type (weekday or weekend), including
    hours with no usage. Sparse categories are smoothed towards the network-wide daily and weekly seasonality.
    """
    training_days = [
        train_from + timedelta(days=n) for n in range((forecast_from - train_from).days)
    ]
    event_ts = F.col("event_ts")
    in_training = (event_ts >= local_midnight(train_from, tz)) & (
        event_ts < local_midnight(forecast_from, tz)
    )
    forecast_dates = F.sequence(
        F.lit(forecast_from), F.lit(forecast_from + timedelta(days=horizon - 1))
    )
    return (
        _log_load_totals(records.where(in_training), tz)
        .withColumn("forecast_usage", F.expm1(_smoothed_log_load(training_days)))
        .withColumn("forecast_date", F.explode(forecast_dates))
        .where(F.col("is_weekend") == (F.weekday("forecast_date") >= _SATURDAY))
        .select("signature", "forecast_date", "event_hour", "forecast_usage")
    )


def forecast_signature_load(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2025, 10, 1),
    forecast_from: date = date(2025, 11, 24),
) -> DataFrame:
    """Forecast each category's typical hourly usage in the coming week, for capacity planning."""
    return hourly_load_forecast(
        load_table(spark, data_dir, "usage_records"), train_from, forecast_from
    )
