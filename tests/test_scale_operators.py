"""Tests for the operators that distribute hot keys, long chains and large groups across tasks.

Thresholds are lowered so that small inputs exercise the code paths used for large ones.
"""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from salesmart.operators.graph import connected_components, find_roots
from salesmart.operators.joins import SALT_COLUMN, lookup, salt_hot_keys, update_from
from salesmart.operators.ordering import SLICE_COLUMN, Ordering
from salesmart.operators.rows import repeat_rows
from salesmart.reports.baskets import products_ordered_together
from tests.support import (
    assert_same_rows,
    brute_force_connected_components,
    collect_sorted_rows,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(
    spark, configure, capsys, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "k", expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = lookup(
        skewed_df, spark.range(10).groupBy(col("id").alias("k")).count(), "k", how
    )
    totals_df = joined_df.groupBy("k").agg(F.sum("id"), F.count(joined_df.columns[-1]))
    totals_df.collect()
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_salts_only_hot_keys_and_preserves_join_results(frame):
    keys = ["hot"] * 400 + ["warm"] * 25 + ["cold", "unknown", None]
    df = frame("id int, k string", *enumerate(keys))
    lookup_df = frame("k string, v int", ("hot", 1), ("warm", 2), ("cold", 3))
    salted_df, replicated_df = salt_hot_keys(
        df, lookup_df, ["k"], spread_by="id", rows_per_salt=10
    )

    assert collect_sorted_rows(replicated_df.groupBy("k").count()) == [
        ("cold", 1),
        ("hot", 8),
        ("warm", 3),
    ]
    assert max(Counter(collect_sorted_rows(salted_df, "k", SALT_COLUMN)).values()) < 80
    joined_df = lookup(salted_df, replicated_df, ["k", SALT_COLUMN]).drop(SALT_COLUMN)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lookup(df, lookup_df, "k")
    )


def test_update_from(frame):
    target_df = frame("a int, k string, b int", (1, "x", 1), (2, "y", 2), (3, None, 3))
    source_df = frame(
        "k string, a int, b int", ("x", None, 9), (None, 7, 7), ("z", 8, 8)
    )
    assert collect_sorted_rows(
        update_from(target_df, source_df, "k", matched_as="hit")
    ) == [
        (2, "y", 2, False),
        (3, None, 3, False),
        (None, "x", 9, True),
    ]
    assert collect_sorted_rows(
        update_from(target_df, source_df, "k", overwrite_nulls=False)
    )[0] == (1, "x", 9)


def test_rows_are_repeated_across_chunks(frame):
    df = frame("k string, n bigint", ("none", 0), ("one", 1), ("exact", 6), ("more", 7))
    assert collect_sorted_rows(repeat_rows(df, "n", "copy", chunk_size=3)) == sorted(
        (k, i + 1) for k, n in df.collect() for i in range(n)
    )


def test_running_sums_and_previous_values_cross_slice_boundaries(frame):
    rng = random.Random(2)
    rows = [
        (rng.choice("hhhhhhabcz"), i, rng.choice([None] * 60 + [i])) for i in range(600)
    ]
    ordering = Ordering(["k"], ["at"])
    sliced_df = ordering.slice(frame("k string, at int, v int", *rows), slices=20)
    assert sliced_df.where("k = 'h'").select(SLICE_COLUMN).distinct().count() > 8

    expected = []
    for key in "abchz":
        group = [row for row in rows if row[0] == key]
        sums = accumulate(i for _, i, _ in group)
        prev_values = accumulate(
            [None] + [v for *_, v in group], lambda acc, x: acc if x is None else x
        )
        expected += [
            (key, i, total, prev)
            for (_, i, _), total, prev in zip(group, sums, prev_values)
        ]
    result_df = ordering.previous(
        ordering.running_sums(sliced_df, {"total": col("at")}), "v", "last"
    )
    assert_same_rows(result_df.select("k", "at", "total", "last").collect(), expected)


@pytest.mark.parametrize("piece_size", [1, 40, 10_000])
def test_connected_components(frame, piece_size):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(-100, 50)] + [(999, i) for i in range(500, 560)]
    edges += [(rng.randint(100, 200), rng.randint(201, 300)) for _ in range(90)]
    components_df = connected_components(
        frame("a bigint, b bigint", *edges, (7000, 7000)), piece_size
    )
    assert collect_sorted_rows(components_df) == collect_sorted_rows(
        frame("a bigint, b bigint", *brute_force_connected_components(edges).items())
    )


@pytest.mark.parametrize("piece_size", [25, 10_000])
def test_find_roots_resolves_long_parent_chains(frame, piece_size):
    rng = random.Random(4)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40 + 1), 400)
    expected, parent_pointers = {}, []
    for i, node in enumerate(nodes):
        parent = None if i in (0, 300, 399) else nodes[max(i - rng.randint(1, 2), 0)]
        root, depth = expected.get(parent, (node, -1))
        expected[node] = (root, depth + 1)
        parent_pointers.append((node, parent))
    roots_df = find_roots(
        frame("node bigint, parent bigint", *parent_pointers), piece_size
    )
    assert_same_rows(
        roots_df.collect(),
        [(node, *root_and_depth) for node, root_and_depth in expected.items()],
    )


@pytest.mark.parametrize("small_order", [1, 4, 64])
def test_product_pairs_are_exact_for_any_order_size_threshold(frame, small_order):
    rng = random.Random(5)
    products = [f"p{i}" for i in range(24)]
    sizes = [rng.choice([1, 2, 3, 3, 5]) for _ in range(120)] + [24, 20, 18, 12, 12, 12]
    orders = [sorted(rng.sample(products, size)) for size in sizes]
    orders += [["x", "y", *products[:9]]] * 5
    items = [(f"o{i}", product) for i, order in enumerate(orders) for product in order]
    null_and_duplicate_items = [
        (None, "p1"),
        ("o1", None),
        ("lonely", None),
        *items[:50],
    ]

    product_counts = Counter(product for _, product in items)
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            product_counts[a],
            product_counts[b],
            count * len(orders) / product_counts[a] / product_counts[b],
        )
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    lines_df = frame(
        "sales_order_number string, product_key string",
        *items,
        *null_and_duplicate_items,
    )
    assert_same_rows(
        products_ordered_together(lines_df, 5, small_order).collect(), expected
    )


def test_order_with_every_product_does_not_cause_pair_explosion(spark):
    small_orders_df = spark.range(300_000).selectExpr(
        "string(id DIV 2)", "string(id % 60000)"
    )
    large_order_df = spark.range(60_000).selectExpr("'giant'", "string(id)")
    lines_df = small_orders_df.union(large_order_df).toDF(
        "sales_order_number", "product_key"
    )
    counts_df = products_ordered_together(lines_df).groupBy("shared_orders").count()
    assert counts_df.collect() == [(6, 30_000)]
