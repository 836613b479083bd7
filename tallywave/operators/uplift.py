"""Campaign uplift: how accepting an offer changes a subscriber's usage in the offer's category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.defaults import DAY, MICROS_PER_SECOND
from tallywave.operators.consent import filter_by_consent, load_consents
from tallywave.operators.records import filter_positive_usage
from tallywave.plans.intervals import usage_after
from tallywave.sources.tables import load_table
from tallywave.sources.workspace import materialize
from tallywave.sql_fragments import CONSENTING_RECORDS

_SERIES_KEY = ["number", "signature"]
_DAY_MICROS = DAY * MICROS_PER_SECOND


def _observed_days(records: DataFrame, max_days: int) -> Column:
    """Return the number of full days of data on both sides of ``offered_at``, capped at ``max_days``.

    The observed range runs from the first arrival to the last event, ignoring events timestamped after their arrival.
    """
    valid_event_micros = F.when(
        F.expr("event_ts <= arrival_ts"), F.unix_micros("event_ts")
    )
    first_arrival, last_event = records.agg(
        F.min(F.unix_micros("arrival_ts")), F.max(valid_event_micros)
    ).first()
    if last_event is None:
        return F.lit(0)
    offered_at = F.unix_micros("offered_at")
    covered_days = F.floor(
        F.least(offered_at - first_arrival, last_event - offered_at) / _DAY_MICROS
    )
    return F.greatest(F.least(covered_days, F.lit(max_days)), F.lit(0))


def uplift_by_category(
    offers: DataFrame, records: DataFrame, days: int = 3
) -> DataFrame:
    """Estimate uplift by difference-in-differences over the ``days`` before and after each answered offer.

    Change is measured in ln(1 + usage) to limit the influence of outliers. ``uplift`` is the mean change for accepted
    offers minus the mean change for declined offers, which controls for category-wide trends.
    Subscribers self-select into accepting, so the result suggests an effect but does not establish causation.

    Near either end of the observed range, both periods are truncated to the same number of full days and the offer
    counts as ``shortened``. If no full day remains, it counts as ``unobserved`` and is excluded from all other metrics.
    """
    offer_keys = [*_SERIES_KEY, "offered_at", "accepted", "days"]
    offer_days = materialize(
        offers.dropna(subset=[*_SERIES_KEY, "accepted"])
        .withColumn("days", _observed_days(records, days))
        .groupBy(offer_keys)
        .agg(F.count("*").alias("offers"))
        .withColumn(
            "day",
            F.explode_outer(F.expr("if(days > 0, sequence(-days, days - 1), NULL)")),
        )
        .withColumn(
            "start_ts",
            F.timestamp_micros(
                F.unix_micros("offered_at") + F.col("day") * _DAY_MICROS
            ),
        )
    )
    daily_usage = usage_after(
        offer_days.where("days > 0"), filter_positive_usage(records), _SERIES_KEY, DAY
    )
    before, after = (
        F.expr(f"log1p(zeroifnull(sum(total_usage) FILTER (WHERE day {op} 0)))")
        for op in ("<", ">=")
    )
    offer_usage = offer_days.join(daily_usage, [*_SERIES_KEY, "start_ts"], "left")
    changes = offer_usage.groupBy(*offer_keys, "offers").agg(
        (after - before).alias("change")
    )

    def offer_count_sql(condition: str) -> str:
        return f"sum(if({condition}, offers, 0))"

    def cohort_metrics(cohort: str, condition: str) -> list[Column]:
        count = offer_count_sql(f"days > 0 AND {condition}")
        change = f"sum(if({condition}, offers * change, 0))"
        return [
            F.expr(f"{count} AS {cohort}"),
            F.expr(f"try_divide({change}, {count}) AS {cohort}_change"),
        ]

    return (
        changes.groupBy("signature")
        .agg(
            *cohort_metrics("accepted", "accepted"),
            *cohort_metrics("declined", "NOT accepted"),
            F.expr(offer_count_sql(f"days > 0 AND days < {days}")).alias("shortened"),
            F.expr(offer_count_sql("days = 0")).alias("unobserved"),
        )
        .withColumn("uplift", F.expr("accepted_change - declined_change"))
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usage uplift of accepted over declined offers per category, for consenting subscribers."""
    offers = filter_by_consent(
        load_table(spark, data_dir, "campaign_offers"), load_consents(spark, data_dir)
    )
    return uplift_by_category(offers, load_table(spark, data_dir, "usage_records"))


CAMPAIGN_UPLIFT_SQL = f"""
WITH {CONSENTING_RECORDS},
covered AS (
    SELECT min(epoch_us(arrival_ts)) AS first, max(epoch_us(event_ts)) FILTER (event_ts <= arrival_ts) AS last
    FROM records),
offers AS (
    SELECT *, least(epoch_us(offered_at) - first, coalesce(last - epoch_us(offered_at), 0)) // 86400000000 AS whole,
           greatest(least(whole, 3), 0) AS days
    FROM campaign_offers SEMI JOIN agreed USING (number), covered WHERE signature NOTNULL AND accepted NOTNULL),
changes AS (
    SELECT o.signature, days, CASE WHEN days > 0 THEN accepted END AS taken,
           ln(1 + sum(if(event_ts >= offered_at, usage, 0)))
               - ln(1 + sum(if(event_ts < offered_at, usage, 0))) AS change
    FROM offers o LEFT JOIN positive p
      ON p.number = o.number AND p.signature = o.signature
     AND event_ts >= offered_at - to_hours(24 * days) AND event_ts < offered_at + to_hours(24 * days)
    GROUP BY offer_id, o.signature, accepted, days)
SELECT signature, count(*) FILTER (taken) AS accepted, avg(change) FILTER (taken) AS accepted_change,
       count(*) FILTER (NOT taken) AS declined, avg(change) FILTER (NOT taken) AS declined_change,
       count(*) FILTER (days IN (1, 2)) AS shortened, count(*) FILTER (days = 0) AS unobserved,
       accepted_change - declined_change AS uplift
FROM changes GROUP BY signature
"""
