"""Test that the reusable plans return exact results, handle key skew and do not block Spark optimizations."""

import random
import re
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tallywave.operators.consent import consenting_records
from tallywave.operators.profiles import monthly_profile
from tallywave.operators.records import decoded_messages
from tallywave.operators.subscribers import top_subscribers_by_signature
from tallywave.plans import joins, similar_sets
from tallywave.plans.components import connected_components
from tallywave.plans.cooccurrence import cooccurrence
from tallywave.plans.joins import null_safe_join, lookup_join
from tallywave.plans.overlap_keys import OverlapRule, shared_blocking_keys
from tallywave.plans.ranking import with_position
from tallywave.plans.running import (
    max_before,
    min_after,
    running_sum,
    with_running_aggregates,
)
from tallywave.plans.similar_sets import similarity_groups
from tallywave.sizing import BROADCAST_BYTES
from tests.support import (
    LARGE_DATA_CONF,
    as_pandas,
    assert_rows,
    configured,
    get_physical_plan,
    to_sorted_rows,
)

NO_AQE_CONF = {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
OVERLAP_RULE = OverlapRule(at_least=5, percent=40)


def _count_plan_operators(df) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE))


def _create_skewed_facts_df(spark):
    """Create a fact table where a third of the rows have key 0 and some have a null key."""
    return spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )


def _create_set_members_df(spark, sets: dict[str, set[int]]):
    frequencies = Counter(element for elements in sets.values() for element in elements)
    rows = [
        (set_id, element, len(elements), 1, frequencies[element])
        for set_id, elements in sets.items()
        for element in elements
    ]
    return spark.createDataFrame(
        rows, "id string, element bigint, size bigint, copies bigint, crowd bigint"
    ).cache()


def _expected_similarity_groups(sets: dict[str, set[int]]) -> list[tuple]:
    """Compare all pairs of sets and return the connected components of the similarity graph."""
    components = {set_id: {set_id} for set_id in sets}
    degrees = Counter()
    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 5 and 5 * len(sets[a] & sets[b]) >= 2 * len(
            sets[a] | sets[b]
        ):
            degrees.update([a, b])
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (set_id, degree, min(components[set_id])) for set_id, degree in degrees.items()
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = _create_skewed_facts_df(spark)
    lookup_df = spark.range(600).selectExpr("nullif(id div 2, 9) AS key", "id AS value")
    with configured(spark, LARGE_DATA_CONF):
        assert_rows(
            lookup_join(facts_df, lookup_df, ["key"], how),
            to_sorted_rows(null_safe_join(facts_df, lookup_df, ["key"], how)),
        )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    with configured(spark, {**NO_AQE_CONF, "spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            _create_skewed_facts_df(spark), spark.range(500).toDF("key"), ["key"]
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 8


def test_consent_join_strategy_respects_size_threshold(spark, sample_dir):
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        consenting_records(spark, sample_dir)
    )
    with configured(spark, {**LARGE_DATA_CONF, BROADCAST_BYTES: "4000"}):
        assert "ShuffledHashJoin LeftSemi" in get_physical_plan(
            consenting_records(spark, sample_dir)
        )
    with configured(spark, LARGE_DATA_CONF):
        assert "SortMergeJoin LeftSemi" in get_physical_plan(
            consenting_records(spark, sample_dir)
        )


def test_profile_uses_single_shuffle_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    profile_df = monthly_profile(spark, sample_dir)
    assert _count_plan_operators(profile_df)["Exchange"] == 1
    assert "IsNotNull(number)" in get_physical_plan(
        profile_df
    ) and "arrival_ts" not in get_physical_plan(profile_df)


def test_top_subscribers_applies_group_limit_before_shuffle(spark, sample_dir):
    assert (
        _count_plan_operators(top_subscribers_by_signature(spark, sample_dir))[
            "WindowGroupLimit"
        ]
        == 2
    )


def test_decoding_splits_message_once_without_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        decoded_messages(spark, sample_dir).where("reject_reason IS NULL")
    )
    assert plan.count("split(") == 1 and "Python" not in plan and "Exchange" not in plan


def test_running_aggregates_carry_across_buckets(spark):
    times = sorted(random.Random(1).sample(range(1000), 60))
    df = spark.createDataFrame(
        [(key, time) for key in ("a", None) for time in times], "key string, time int"
    )
    aggregates = {
        "total": running_sum("time"),
        "before": max_before("time"),
        "after": min_after("time"),
    }
    expected_per_key = list(
        zip(times, accumulate(times), [None, *times], [*times[1:], None])
    )
    assert_rows(
        with_running_aggregates(
            df, ["key"], ["time"], F.expr("time div 25"), **aggregates
        ),
        [(key, *values) for key in ("a", None) for values in expected_per_key],
    )


def test_positions_are_contiguous_across_range_partitions_of_large_group(spark):
    df = spark.range(900).selectExpr("if(id < 800, NULL, 'small') AS key", "id")
    expected = [(None, n, 800, 800 - n) for n in range(800)] + [
        ("small", n, 100, 900 - n) for n in range(800, 900)
    ]
    with configured(spark, NO_AQE_CONF):
        assert_rows(with_position(df, ["key"], [F.desc("id")]), expected)


def test_connected_components_of_long_permuted_path_and_star_graph(spark):
    path_nodes = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((399, leaf) for leaf in range(300, 399)),
    ]
    expected = [(node, 0) for node in path_nodes] + [
        (node, 300) for node in range(300, 400)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_cooccurrence_handles_more_items_than_fit_in_one_bitmask(spark):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(80), rng.randrange(1, 25))) for _ in range(40)
    ] * 2
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [(index, item) for index, basket in enumerate(baskets) for item in basket]
    assert_rows(
        cooccurrence(
            spark.createDataFrame(rows, "basket int, item int"),
            ["basket"],
            "item",
            min_baskets=4,
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 4
        ],
    )


def test_finds_sets_at_similarity_threshold_when_all_elements_are_frequent(spark):
    rng = random.Random(4)
    sets = {}
    for pair_id in range(200):
        # Vary set sizes and size ratios, with the overlap either at the threshold or one element below it.
        union = rng.sample(range(3000), rng.randrange(5, 160))
        overlap = max(5, -(-2 * len(union) // 5)) - (pair_id % 5 == 0)
        split = rng.choice([overlap, rng.randint(overlap, len(union))])
        sets[f"{pair_id}a"], sets[f"{pair_id}b"] = set(union[:split]), set(
            union[:overlap] + union[split:]
        )
    expected = _expected_similarity_groups(sets)
    assert len(expected) == 2 * 160
    assert_rows(
        similarity_groups(_create_set_members_df(spark, sets), OVERLAP_RULE), expected
    )


def test_large_near_duplicate_clusters_have_exact_edge_counts(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "_FEW_HOLDERS", 8)
    monkeypatch.setattr(similar_sets, "_ELEMENTS_PER_BLOCK", 400)
    rng = random.Random(6)
    sets = {
        f"loose {n}": set(rng.sample(range(40), rng.randrange(5, 30)))
        for n in range(120)
    }
    sets |= {f"chain {n}": set(range(30 + 2 * n, 70 + 2 * n)) for n in range(40)}
    sets |= {
        f"huge {n}": set(rng.sample(range(1000, 1700), rng.randrange(380, 420)))
        for n in range(25)
    }
    assert_rows(
        similarity_groups(_create_set_members_df(spark, sets), OVERLAP_RULE),
        _expected_similarity_groups(sets),
    )


def test_block_pairs_scale_linearly_with_chain_of_overlapping_fleets(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_sets, "_FEW_HOLDERS", 8)
    monkeypatch.setattr(similar_sets, "_SETS_PER_BLOCK", 10)

    def build_fleets(count: int) -> dict[str, set]:
        return {
            f"{f:02}-{n}": {*range(8 * f, 8 * f + 24), -10 * f - n - 1}
            for f in range(count)
            for n in range(10)
        }

    _, short_chain_pairs_df = similar_sets.plan_blocks(
        shared_blocking_keys(
            _create_set_members_df(spark, build_fleets(8)), OVERLAP_RULE
        )
    )
    blocks_df, long_chain_pairs_df = similar_sets.plan_blocks(
        shared_blocking_keys(
            _create_set_members_df(spark, build_fleets(32)), OVERLAP_RULE
        )
    )
    assert (
        blocks_df.select("cluster").distinct().count() == 1
        and long_chain_pairs_df.where("low > high").isEmpty()
    )
    assert (
        long_chain_pairs_df.count() <= 5 * short_chain_pairs_df.count()
        and long_chain_pairs_df.count() < 32 * 32 / 8
    )
    assert_rows(
        similarity_groups(_create_set_members_df(spark, build_fleets(8)), OVERLAP_RULE),
        _expected_similarity_groups(build_fleets(8)),
    )


def test_skew_join_broadcasts_hot_keys_and_shuffles_the_rest(spark, monkeypatch):
    monkeypatch.setattr(joins, "_HOT_KEYS", 3)
    df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "id"
    )
    group_sizes_df = df.groupBy("key").agg(F.count("*").alias("members"))
    with configured(spark, LARGE_DATA_CONF | NO_AQE_CONF):
        joined_df = joins.join_skewed_groups(df, group_sizes_df, ["key"])
        assert_rows(joined_df, to_sorted_rows(df.join(group_sizes_df, "key")))
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 500
        )


@pytest.mark.parametrize("common_elements", [0, 20])
def test_blocking_keys_prune_most_dissimilar_pairs(spark, common_elements):
    rng = random.Random(5)
    sets = {
        str(set_id): {*range(-common_elements, 0), *rng.sample(range(10_000), 50)}
        for set_id in range(400)
    }
    overlapping_pair_count = sum(
        not a.isdisjoint(b) for a, b in combinations(sets.values(), 2)
    )
    blocking_keys = as_pandas(
        shared_blocking_keys(_create_set_members_df(spark, sets), OVERLAP_RULE)
    )
    candidate_pairs = blocking_keys.merge(
        blocking_keys[blocking_keys.searches], on="key"
    ).query("id_x < id_y")
    assert (
        len(candidate_pairs.drop_duplicates(["id_x", "id_y"]))
        < overlapping_pair_count / 8
    )
