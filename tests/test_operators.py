"""Test the reusable operators against brute-force implementations on skewed input."""

import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import create_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_tuples
from threadmart.operators import graphs, key_filter, overlap, quantiles
from threadmart.operators.joins import TARGET_SPLITS_PER_CORE, lookup_join, spread
from threadmart.operators.merge import Batch
from threadmart.operators.ordered import (
    HOT_GROUP_ROWS_SETTING,
    OrderedWindowSpec,
    OrderedGroups,
)
from threadmart.operators.tally import Tally
from threadmart.storage.scratch import scratch_space


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = create_df(spark, "key string, value long", [("a", 1), (None, 2)])
    assert dict(collect_tuples(lookup_join(df, lookup_df, ["key"], "left"))) == {
        "a": 1,
        "b": None,
        None: None,
    }
    assert dict(
        collect_tuples(lookup_join(df, lookup_df, ["key"], "left", match_nulls=True))
    ) == {"a": 1, "b": None, None: 2}


def test_lookup_join_splits_skewed_partition_despite_aggregations_on_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.col("id") * (F.col("id") % 3 > 0).cast("long")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    max_df = (
        joined_df.groupBy("key")
        .agg(F.max(F.col("count") - F.col("id")).alias("lead"))
        .agg(F.max("lead"))
    )
    assert max_df.collect()[0][0] == 20_000
    assert "skew=true" in get_physical_plan(max_df)


@pytest.mark.parametrize("words", [1, key_filter.DEFAULT_FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words):
    keys = [
        (name, number) for name in ("a", "", None) for number in (None, *range(-50, 50))
    ]
    stored_df = create_df(spark, "name string, number long", keys * 2)
    batch_df = create_df(spark, "name string, number int", keys[::4])
    assert set(
        collect_tuples(
            key_filter.bloom_filter_by_keys(
                stored_df, batch_df, ["name", "number"], words
            )
        )
    ) >= set(keys[::4])
    assert_same_rows(
        collect_tuples(
            key_filter.semi_join_by_keys(stored_df, batch_df, ["name", "number"])
        ),
        keys[::4] * 2,
    )


def test_bloom_filter_has_low_false_positive_rate_at_five_keys_per_word(spark):
    unmatched_df = spark.range(5_000, 105_000)
    batch_df = spark.range(5_000)
    assert (
        key_filter.bloom_filter_by_keys(
            unmatched_df, batch_df, ["id"], words=1_000
        ).count()
        < 1_500
    )


def test_semi_join_filters_stored_keys_before_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan_tree = get_physical_plan(
        key_filter.semi_join_by_keys(spark.range(1_000), spark.range(10), ["id"])
    ).partition("\n\n")[0]
    operators_top_down = re.findall(r"(?:\+-|:-) (\w+)", plan_tree)
    assert operators_top_down[:5] == [
        "SortMergeJoin",
        "Sort",
        "Exchange",
        "BroadcastHashJoin",
        "Range",
    ]


def test_large_batch_broadcasts_only_compact_bloom_filter(spark, warehouse):
    keys_df = spark.range(500_000).selectExpr("id div 1000 as day", "id % 1000 as name")
    table = warehouse.table("keys")
    table.append(keys_df)
    with scratch_space() as scratch:
        match_count_df = (
            Batch.of(scratch, keys_df, keys_df.columns)
            .stored_in(table)
            .groupBy()
            .count()
        )
        assert match_count_df.collect()[0][0] == 500_000
    (num_words,) = re.findall(
        r"BroadcastQueryStage .*rowCount=([\d.E+]+)", get_physical_plan(match_count_df)
    )
    assert float(num_words) < 150_000


def test_spread_repartitions_only_when_needed(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in (cores, TARGET_SPLITS_PER_CORE * cores):
        balanced_df = spark.range(100 * num_partitions, numPartitions=num_partitions)
        assert spread(balanced_df) is balanced_df
    skewed_df = spark.range(1000 * cores, numPartitions=cores).filter(
        "id < 1000 or id % 100 = 0"
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            spread(skewed_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        len(partition_sizes) == cores
        and max(partition_sizes) - min(partition_sizes) <= cores
    )


@pytest.mark.parametrize("hot_above", [10, 1_000])
def test_ordered_window_results_match_with_and_without_hot_key_splitting(
    spark, settings, hot_above
):
    settings({HOT_GROUP_ROWS_SETTING: hot_above})
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 40 + ["small"] * 3 + ["single"]
    rows = [
        (key, step, rng.choice([None, "x", "y"]), rng.randint(-5, 9))
        for step, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        labels, running_sums = [None, *[row[2] for row in group], None], list(
            accumulate(row[3] for row in group)
        )
        final_values = (running_sums[-1], labels[-2])
        expected += [
            (*row, labels[i], labels[i + 2], running_sums[i], *final_values)
            for i, row in enumerate(group)
        ]

    unordered_df = create_df(
        spark,
        "key string, step long, label string, amount long",
        rng.sample(rows, len(rows)),
    )
    groups = OrderedGroups.of(unordered_df, "key")
    window_spec = OrderedWindowSpec(
        ["step"],
        previous=["label"],
        following=["label"],
        sums=["amount"],
        final=["label"],
    )
    annotated_df = groups.annotate(window_spec)
    assert (groups.slices > 1) == (hot_above == 10)
    assert_same_rows(collect_tuples(annotated_df), expected)


def test_hot_key_detection_is_not_capped(spark, settings):
    settings({HOT_GROUP_ROWS_SETTING: 2})
    groups = OrderedGroups.of(
        spark.range(9_000).withColumn("key", F.col("id") % 3_000), "key"
    )
    assert groups.hot_keys.count() == 3_000


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    samples = {
        f"of {size}": sorted(rng.randint(-9, 30) for _ in range(size))
        for size in (1, 2, 19, 20, 21, 300)
    }
    df = create_df(
        spark,
        "key string, value long",
        [(key, value) for key in samples for value in samples[key]],
    )
    distribution_df = quantiles.cumulative_distribution(df, "key", "value")
    actual_df = distribution_df.groupBy("key").agg(
        quantiles.median("value"), quantiles.nearest_rank("value", 95)
    )
    expected = [
        (key, float(statistics.median(values)), values[-(-95 * len(values) // 100) - 1])
        for key, values in samples.items()
    ]
    assert_same_rows(collect_tuples(actual_df), expected)


@pytest.mark.parametrize("least_shared", [1, 4])
def test_overlapping_sets_finds_every_pair(spark, monkeypatch, least_shared):
    monkeypatch.setattr(overlap, "BLOCK_SIZE", 4)
    rng, sets = random.Random(3), defaultdict(set)
    for owner in range(40):
        sets[owner] = {f"bot{n}" for n in range(4) if rng.random() < 0.8}
        sets[owner] |= {f"u{rng.randrange(50)}" for _ in range(rng.randint(1, 12))}
    memberships = [
        (owner, member) for owner, members in sets.items() for member in members
    ]
    actual_df = overlap.find_overlapping_sets(
        create_df(spark, "owner long, member string", memberships * 2), least_shared
    )
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_same_rows(
        collect_tuples(actual_df), [pair for pair in pairs if pair[-1] >= least_shared]
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1, 0, node) for node in range(1, 301)]
    rootless_edges = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 503)]
    parents_df = create_df(
        spark, "node long, parent long", [row[:2] for row in chain] + rootless_edges
    )
    assert_same_rows(
        collect_tuples(graphs.find_roots(parents_df)),
        chain + [(*edge, None, None) for edge in rootless_edges],
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(200), 200))) + [
        (350, node) for node in range(300, 400)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    expected = brute_force.connected_components(range(600), edges)
    actual_df = graphs.connected_components(create_df(spark, "a long, b long", edges))
    assert_same_rows(
        collect_tuples(actual_df),
        [(node, min_node) for node, min_node in expected.items() if node != min_node],
    )


def test_page_rank_converges_to_fixed_point(spark):
    rng, nodes = random.Random(5), list(range(30))
    weights = Counter(
        (rng.randrange(20), rng.choice([0, rng.randrange(25)])) for _ in range(150)
    )
    edges_df = create_df(
        spark,
        "source long, target long, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = graphs.page_rank(create_df(spark, "node long", zip(nodes)), edges_df)
    assert dict(collect_tuples(ranks_df)) == pytest.approx(
        brute_force.compute_pagerank(nodes, weights), abs=1e-8
    )


def test_tally_counts_matching_rows_before_shuffle(spark):
    counter = Tally()
    counter.counting(spark.range(0, 100, 1, 7), F.col("id") < 30).repartition(
        2
    ).collect()
    assert counter.result() == 30
