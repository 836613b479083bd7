"""Range joins between timestamps and time intervals that avoid a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywave.defaults import DAY, MICROS_PER_SECOND
from tallywave.functions.clock import slot
from tallywave.plans.joins import lookup_join
from tallywave.sources.workspace import materialize

_PERIODS_PER_BUCKET = 32


def point_in_time_join(
    facts: DataFrame, periods: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Inner-join each fact to the period with the same ``key`` that is valid at ``timestamp_col``.

    A key's periods must not overlap. ``valid_from`` is inclusive, ``valid_to`` is exclusive, and null means
    unbounded. Keys with many periods are split into time buckets, so each fact is compared only with
    the few periods in its own bucket.
    """
    periods = materialize(periods)
    start = F.unix_micros("valid_from")
    num_buckets = F.ceil(F.count("*") / _PERIODS_PER_BUCKET)
    bucket_specs = periods.groupBy(key).agg(
        F.min(start).alias("_origin"),
        ((F.max(start) - F.min(start) + 1) / num_buckets).alias("_width"),
        (num_buckets - 1).alias("_last"),
    )
    bucket_specs = materialize(bucket_specs.where("_last > 0"))
    if bucket_specs.isEmpty():
        joined = lookup_join(facts, periods, [key])
    else:
        # Timestamps before a key's first change or after its last go to underflow and overflow buckets.
        underflow = F.lit(-1)
        overflow = F.coalesce(F.col("_last") + 1, F.lit(-1))

        def bucket_index(column: str, default: Column) -> Column:
            index = F.floor(
                (F.unix_micros(column) - F.col("_origin")) / F.col("_width")
            )
            return F.greatest(underflow, F.least(F.coalesce(index, default), overflow))

        def with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
            return lookup_join(df, bucket_specs, [key], "left").select(
                *df.columns, bucket.alias("_stretch")
            )

        period_bucket = F.explode(
            F.sequence(
                bucket_index("valid_from", underflow),
                bucket_index("valid_to", overflow),
            )
        )
        bucketed_facts = with_bucket(facts, bucket_index(timestamp_col, underflow))
        joined = lookup_join(
            bucketed_facts, with_bucket(periods, period_bucket), [key, "_stretch"]
        )

    has_started = F.col("valid_from").isNull() | (
        F.col("valid_from") <= F.col(timestamp_col)
    )
    not_ended = F.col("valid_to").isNull() | (F.col(timestamp_col) < F.col("valid_to"))
    return joined.where(has_started & not_ended).drop(
        "_stretch", "valid_from", "valid_to"
    )


def usage_after(
    starts: DataFrame, records: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Aggregate each key's ``records`` over ``[start_ts, start_ts + seconds)`` for each distinct ``start_ts``.

    The result has ``records``, ``total_usage`` and ``first_event_ts`` per key and ``start_ts``. Intervals
    with no usage are omitted.

    Time is split into buckets of at most a day. An interval is a suffix of one bucket plus prefixes of the next ones,
    so it is computed from per-bucket running totals. The cost is linear in both inputs, however many intervals overlap.
    """
    bucket_seconds = min(seconds, DAY)
    bucket_keys = [*keys, "_bucket"]
    start = F.unix_micros("start_ts")
    end = start + seconds * MICROS_PER_SECOND
    is_first_bucket = F.col("_bucket") == slot("start_ts", bucket_seconds)
    buckets = F.sequence(
        slot("start_ts", bucket_seconds),
        slot(F.timestamp_micros(end - 1), bucket_seconds),
    )
    probes = (
        starts.select(*keys, "start_ts")
        .distinct()
        .withColumn("_bucket", F.explode(buckets))
        .withColumn("_at", F.when(is_first_bucket, start).otherwise(end))
    )
    probe_keys = starts.select(*keys, F.explode(buckets).alias("_bucket")).distinct()
    usage_points = (
        lookup_join(
            records.withColumn("_bucket", slot("event_ts", bucket_seconds)),
            probe_keys,
            bucket_keys,
            "left_semi",
        )
        .groupBy(*bucket_keys, F.col("event_ts").alias("first_event_ts"))
        .agg(F.count("*").alias("records"), F.sum("usage").alias("total_usage"))
        .withColumn("_at", F.unix_micros("first_event_ts"))
    )

    # Probes have null records and sort before usage at the same timestamp, so suffixes include it and prefixes do not.
    bucket_window = Window.partitionBy(bucket_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix = bucket_window.orderBy("_at", "records")
    suffix = bucket_window.orderBy(F.desc("_at"), F.desc("records"))
    measures = {"records": F.sum, "total_usage": F.sum, "first_event_ts": F.min}
    partial_aggs = {
        name: F.when(is_first_bucket, agg_fn(name).over(suffix)).otherwise(
            agg_fn(name).over(prefix)
        )
        for name, agg_fn in measures.items()
    }
    return (
        probes.unionByName(usage_points, allowMissingColumns=True)
        .withColumns(partial_aggs)
        .where("start_ts IS NOT NULL AND records IS NOT NULL")
        .groupBy(*keys, "start_ts")
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in measures.items()])
    )
