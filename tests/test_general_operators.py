"""Brute-force and skew tests for joins, ranking, row copies, connected components and itemsets."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from tests.building import to_sorted_tuples
from tillpoints.operators import joins
from tillpoints.operators.components import find_component_roots
from tillpoints.operators.copies import expand_copies, subtract_rows
from tillpoints.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillpoints.operators.ranking import (
    with_count_below,
    with_row_number,
    with_running_totals,
)
from tillpoints.session import create_literal_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    return spark.range(0, 60_000, 1, 12).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_lookup_between_aggregations_uses_skew_join(skewed, configure):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    configure(NO_BROADCAST | small_partition_conf)
    joined_df = joins.lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
    )


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="bigint against int"):
        joins.lookup(skewed, skewed.select(col("key").cast("int")), ["key"])


def test_large_dimension_join_is_salted(skewed, configure):
    configure(NO_BROADCAST | NO_COALESCING)
    dimension_df = skewed.sparkSession.range(900).selectExpr(
        "id AS key", "-id AS label"
    )
    joined_df = joins.lookup_dimension(skewed, dimension_df, "key")
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(dimension_df, "key", "left")
    )
    assert largest_task_share(joined_df) < 0.3


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    skewed, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "0"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", 10_000)
    for length, is_broadcast in (1, True), (500, False):
        lookup_df = skewed.sparkSession.range(100).selectExpr(
            "id AS key", f"repeat('x', {length})"
        )
        joined_df = joins.lookup(skewed, joins.materialize_lookup(lookup_df), ["key"])
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast


def test_running_totals_continue_across_partitions(spark, configure):
    configure(NO_COALESCING)
    values = Random(0).sample(range(-5000, 5000), 2000)
    df = create_literal_df(spark, zip(values), "value bigint")
    ranked_df = with_running_totals(
        df, [desc("value")], {"n": lit(1), "sum": col("value")}
    )
    sorted_values = sorted(values, reverse=True)
    assert to_sorted_tuples(ranked_df) == sorted(
        zip(sorted_values, range(1, 2001), accumulate(sorted_values))
    )
    assert largest_task_share(ranked_df) < 0.5
    assert to_sorted_tuples(with_row_number(df, [desc("value")])) == to_sorted_tuples(
        ranked_df.drop("sum")
    )


def test_count_below_is_equal_for_ties(spark, configure):
    configure(NO_COALESCING)
    rng = Random(0)
    pairs = [(rng.randrange(4), rng.randrange(-90, 90)) for _ in range(300)]
    measures = {"below_a": col("a"), "below_b": col("b")}
    actual_df = with_count_below(
        create_literal_df(spark, pairs, "a int, b bigint"), measures
    )
    assert to_sorted_tuples(actual_df) == sorted(
        (a, b, sum(x < a for x, _ in pairs), sum(y < b for _, y in pairs))
        for a, b in pairs
    )


def test_expand_copies_spreads_hot_row_across_partitions(spark):
    counts = {"hot": 10_001, "full": 100, None: 1, "gone": 0, "owed": -2}
    expanded_df = expand_copies(
        create_literal_df(spark, counts.items(), "x string, copies bigint"), 100
    )
    assert Counter(row.x for row in expanded_df.collect()) == +Counter(counts)
    assert largest_task_share(expanded_df) < 0.3


def test_subtract_rows_handles_duplicates_and_nulls(spark):
    left_df = create_literal_df(
        spark, zip(["a", "a", "a", None, None, "b"]), "x string"
    )
    right_df = create_literal_df(spark, zip(["a", None, "b", "b", "c"]), "x string")
    assert to_sorted_tuples(subtract_rows(left_df, right_df)) == [
        ("a",),
        ("a",),
        (None,),
    ]


@pytest.mark.parametrize("seed", [0, 1])
def test_connected_components_of_path_star_and_random_graphs(spark, seed):
    rng = Random(seed)
    nodes = rng.sample(range(10_000), 900)
    edges = list(pairwise(nodes[:300])) + [
        (nodes[300], node) for node in nodes[300:500]
    ]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(220)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        to_sorted_tuples(
            find_component_roots(create_literal_df(spark, edges, "a int, b int"))
        )
        == expected
    )


def build_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_literal_df(spark, rows, "basket int, item int")


@pytest.mark.parametrize("min_baskets, block_size", [(3, 512), (3, 6), (1, 4), (5, 1)])
def test_frequent_itemsets_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = Random(min_baskets)
    sizes = [rng.randint(1, 6) for _ in range(80)] + [9, 12, 12, 15, 22]
    baskets = [sorted(rng.sample(range(24), size)) for size in sizes]
    counts = Counter(
        s for basket in baskets for k in (2, 3, 4) for s in combinations(basket, k)
    )
    itemsets_df = find_frequent_itemsets(
        build_basket_items(spark, baskets), min_baskets, 4, block_size, block_size
    )
    assert to_sorted_tuples(itemsets_df) == sorted(
        (list(s), n) for s, n in counts.items() if n >= min_baskets
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Expanding the two large baskets would produce ten billion pairs.
    baskets = [range(100_000), range(100_000), [5, 70_000], [5, 100_001]]
    assert to_sorted_tuples(
        find_frequent_pairs(build_basket_items(spark, baskets), 3)
    ) == [(5, 70_000, 3)]


def test_large_basket_itemsets_are_generated_across_all_partitions(spark):
    itemsets_df = find_frequent_itemsets(build_basket_items(spark, [range(40)]), 1, 3)
    assert "RoundRobinPartitioning(8), REPARTITION_BY_NUM" in get_final_plan(
        itemsets_df
    )
    assert itemsets_df.count() == 40 * 39 // 2 + 40 * 39 * 38 // 6
