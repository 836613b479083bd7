"""Test the Poisson inverse CDF against a reference calculation, and the source mix against its target weights."""

import math
from bisect import bisect_right
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallywave.llm.mixing import (
    mix_sources,
    mixed_documents,
    poisson_quantile,
    source_rates,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    as_pandas,
    assert_rows,
    configured,
    get_physical_plan,
)


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 16000 THEN 'web' WHEN id < 19600 THEN 'books' END"
    return spark.range(20_000).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_poisson_quantiles_match_cdf_search(spark, rng):
    expected = [(0.0, 0.999, 0)]
    for rate in (1e-6, 0.3, 1.0, 7.5, 170.0, 200.0, 800.0, 5000.0):
        pmf = [
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            for k in range(int(2 * rate) + 50)
        ]
        cdf = list(accumulate(pmf))
        draws = [1e-9, 1 - 1e-7, *(rng.random() for _ in range(40))]
        expected += [(rate, draw, bisect_right(cdf, draw)) for draw in draws]
    input_df = spark.createDataFrame(
        [row[:2] for row in expected], "rate double, draw double"
    )
    assert_rows(
        input_df.withColumn("count", poisson_quantile(F.col("rate"), F.col("draw"))),
        expected,
    )


def test_sampling_rates_follow_weights_or_temperature(docs):
    weighted_rates = source_rates(docs, {"web": 1, None: 3, "absent": 5}, epochs=2)
    assert_rows(
        weighted_rates,
        [
            ("web", 16000, 0.25, 0.625),
            ("books", 3600, 0.0, 0.0),
            (None, 400, 0.75, 75.0),
        ],
    )
    assert_rows(source_rates(docs, temperature=1).select("rate"), [(1.0,)] * 3)
    assert_rows(source_rates(docs, {}).select("rate"), [(0.0,)] * 3)
    rates_by_length = source_rates(
        docs, {"web": 1, "books": 1}, size="nullif(length(source), 0)"
    ).drop("share")
    assert_rows(rates_by_length, [("web", 48_000, 33 / 48), ("books", 18_000, 33 / 18)])
    with pytest.raises(ValueError):
        source_rates(docs, {"web": -1})


def test_counts_are_poisson_and_sources_are_interleaved(docs):
    mix = as_pandas(
        mix_sources(docs, source_rates(docs, {"web": 0.4, "books": 0.45, None: 0.15}))
    )
    assert list(mix.source.fillna("none").value_counts()) == pytest.approx(
        [9000, 8000, 3000], rel=0.06
    )
    copies = mix[mix.source == "books"].groupby("doc_id").copy_no
    counts = copies.size().reindex(range(16000, 19600), fill_value=0)
    assert (counts.mean(), counts.var()) == pytest.approx((2.5, 2.5), rel=0.08)
    assert (
        copies.max() == copies.nunique()
    ).all() and mix.shuffle_key.is_monotonic_increasing
    assert (mix.source.head(2000) == "web").mean() == pytest.approx(0.4, abs=0.04)


def test_single_document_can_be_upsampled_to_half_the_mix(docs):
    docs = docs.withColumn("source", F.expr("if(doc_id = 0, 'rare', 'common')"))
    mix = as_pandas(mix_sources(docs, source_rates(docs, {"rare": 1, "common": 1})))
    copy_numbers = sorted(mix.copy_no[mix.source == "rare"])
    assert copy_numbers == list(range(1, len(copy_numbers) + 1))
    assert (len(copy_numbers), len(mix)) == pytest.approx((10_000, 20_000), rel=0.04)


def test_mix_depends_on_seed_but_not_partitioning(spark, docs):
    rates = source_rates(docs)
    mix = as_pandas(mix_sources(docs, rates))
    with configured(spark, LARGE_DATA_CONF):
        assert as_pandas(mix_sources(docs.repartition(7), rates)).equals(mix)
    assert not as_pandas(mix_sources(docs, rates, seed=1)).equals(mix)


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = (
        documents(spark, EDGE_CASE_TEXTS)
        .union(spark.sql("SELECT NULL, 'no id'"))
        .withColumn("source", F.lit(None))
    )
    docs = with_conflicting_columns(
        docs.union(docs), "rate", "copies", "copy_no", "shuffle_key", "_salt"
    )
    mix = mix_sources(docs, source_rates(docs, epochs=12))
    assert mix.columns == [
        *docs.drop("copy_no", "shuffle_key").columns,
        "copy_no",
        "shuffle_key",
    ]
    first_copies = mix.where("copy_no = 1").select("doc_id", "text", "rate")
    assert_rows(
        first_copies,
        [(*row, "extra") for row in [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]] * 2,
    )


def test_rows_with_null_ids_are_sampled_independently(spark):
    docs = spark.range(5000).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text", "'web' AS source"
    )
    mix = as_pandas(mix_sources(docs, source_rates(docs)))
    assert (len(mix), mix.text.nunique()) == pytest.approx(
        (5000, 5000 * (1 - math.exp(-1))), rel=0.05
    )
    assert mix.shuffle_key.is_unique


def test_heavily_duplicated_row_does_not_skew_sort(spark):
    docs = spark.range(8000, numPartitions=8).selectExpr(
        "1L AS doc_id", "'web' AS source"
    )
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        mix = as_pandas(
            mix_sources(docs, source_rates(docs, epochs=6)).withColumn(
                "task", F.spark_partition_id()
            )
        )
    assert (
        mix.task.value_counts().max() <= 4000
        and mix.shuffle_key.is_monotonic_increasing
    )


def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir):
    plan = get_physical_plan(mixed_documents(spark, sample_dir))
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
