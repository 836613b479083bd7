"""Mix sources to target weights by Poisson resampling, using only Spark expressions.

A source's *rate* is the expected number of copies per document needed to reach its target share. Each document's copy
count is drawn from a Poisson distribution with that mean, by inverse transform sampling on a hash of its id. The count
therefore needs no coordination, is deterministic across task retries, and never decreases when the rate increases.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywave.llm.columns import with_aliases
from tallywave.llm.tables import load_corpus_table
from tallywave.plans.joins import null_safe_join, lookup_join
from tallywave.sizing import shuffle_tasks
from tallywave.sources.workspace import materialize

# A 53-bit uniform sample cannot map further from the mean than this many standard deviations (plus as many counts).
_TAIL_STDDEVS = 12
_COPIES_PER_RUN = 64


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = "1",
) -> DataFrame:
    """Compute the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    ``size`` is a SQL expression for a document's size, such as its token count; nulls count as zero. Shares are
    ``weights`` normalized to sum to 1 over sources with a positive size; omitted sources get zero. Without weights,
    shares are proportional to ``size ** (1 / temperature)``, which upsamples small sources. The expected output size
    is ``epochs`` times the input size. A null source is treated as a separate source.
    """
    if (
        not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()])
        or temperature <= 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    by_source = docs.groupBy(F.col("source").cast("string").alias("source"))
    sizes = by_source.agg(F.sum(F.expr(size)).alias("size")).where("size > 0")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        entries = F.array(
            *(
                F.struct(F.lit(name), F.lit(float(weight)))
                for name, weight in weights.items()
            )
        )
        entries = entries.cast("array<struct<source: string, weight: double>>")
        weights_df = docs.sparkSession.range(1).select(F.inline(entries))
        weighted = null_safe_join(
            sizes, F.broadcast(weights_df), ["source"], "left"
        ).fillna({"weight": 0.0})
    weighted = materialize(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_size or 0) / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, which must be in [0, 1).

    The sum skips the negligible left tail, so it takes about ``sqrt(rate)`` steps and cannot underflow.
    """
    margin = _TAIL_STDDEVS * (F.sqrt(rate) + 1)
    lower = F.greatest(F.floor(rate - margin), F.lit(0))
    upper = F.ceil(rate + margin)
    log_pmf = (
        F.when(lower > 0, lower * F.log(rate) - _log_factorial(lower)).otherwise(0.0)
        - rate
    )

    def make_state(pmf: Column, cdf: Column, count: Column) -> Column:
        return F.struct(pmf.alias("mass"), cdf.alias("below"), count.alias("count"))

    def advance(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + acc["mass"]
        return make_state(
            acc["mass"] * rate / (count + 1),
            cdf,
            acc["count"] + (cdf <= probability).cast("long"),
        )

    return F.aggregate(
        F.sequence(lower, upper), make_state(F.exp(log_pmf), F.lit(0.0), lower), advance
    )["count"]


def _log_factorial(count: Column) -> Column:
    n = count.cast("double")
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    stirling = (n + 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi) + correction
    return F.when(count <= 20, F.log(F.factorial(count))).otherwise(stirling)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-resample each document at the ``rate`` of its ``source`` and return the rows in a seeded random order.

    The result has the input columns, a 1-based ``copy_no``, and the ``shuffle_key`` by which it is globally sorted;
    input columns with these two names are replaced. Null, empty and long texts pass through unchanged. Rows with the
    same id get the same copy count, and a row with a null id is sampled by its ``text``, if that column exists. Sources
    without a rate are dropped, and empty input returns no rows.
    """
    docs = docs.drop("copy_no", "shuffle_key")
    aliased, aliases = with_aliases(docs)
    fallback_key = (
        F.when(F.isnull("doc_id"), F.col("text"))
        if "text" in docs.columns
        else F.lit(None)
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", fallback_key).alias("identity")
    rows = aliased.select(*aliases, doc_hash, F.col("source").cast("string"))
    rates = materialize(rates.select("source", "rate"))
    uniform = F.shiftrightunsigned("identity", 11) / 2.0**53

    def explode_runs(selected_rates: DataFrame) -> DataFrame:
        """Explode the selected sources' rows into one row per run of copies, starting at copy number ``first``."""
        num_copies = poisson_quantile(F.col("rate"), uniform).alias("copies")
        with_counts = lookup_join(rows, selected_rates, ["source"]).select(
            "*", num_copies
        )
        run_starts = f"if(copies > 0, sequence(1, copies, {_COPIES_PER_RUN}), NULL)"
        return with_counts.selectExpr("*", f"explode({run_starts}) AS first")

    # Repartition high-rate runs to avoid skew: a single task would otherwise replicate a tiny, heavily weighted source.
    high_rate = F.col("rate") > _COPIES_PER_RUN
    runs = explode_runs(rates.where(~high_rate))
    if rates.where(high_rate).count():
        runs = runs.union(
            explode_runs(rates.where(high_rate)).repartition(
                shuffle_tasks(docs.sparkSession), uniform, "first"
            )
        )
    copies = runs.selectExpr(
        "*",
        f"explode(sequence(first, least(first + {_COPIES_PER_RUN} - 1, copies))) copy_no",
    )
    keyed = copies.select(*aliases, "copy_no", F.xxhash64("identity", "copy_no"))
    # Rows of a heavily duplicated id share keys. Breaking ties by partition id lets the sort split them across tasks.
    return keyed.toDF(*docs.columns, "copy_no", "shuffle_key").orderBy(
        "shuffle_key", F.spark_partition_id()
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch from all documents, weighting each source by the square root of its size."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, source_rates(docs))
