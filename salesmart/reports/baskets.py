"""Market basket analysis: exact product co-occurrence counts without self-joining large orders.

Uses prefix filtering. Two products that share ``n`` orders still share at least one after each
excludes its ``n - 1`` largest orders, since neither excludes the smallest shared order. Candidate
pairs are therefore generated from the remaining items only, and excluded orders are looked up just
for pairs that can still reach ``n``. An outlier order, such as one with a third of all lines,
generates no candidates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from salesmart.operators.joins import lookup
from salesmart.runtime import materialize, get_shuffle_partitions

# Orders up to this size are never excluded: counting their pairs is cheaper than looking them up.
MAX_SMALL_ORDER_SIZE = 64


def _filter_frequent_items(
    items: DataFrame, min_orders: int, max_small_order_size: int
) -> DataFrame:
    """Keep the items whose product appears in at least ``min_orders`` orders.

    Adds ``product_orders``, ``order_size`` and ``aside`` (the product's excluded orders).
    """
    support_counts = items.groupBy("product").agg(count("*").alias("product_orders"))
    order_sizes = items.groupBy("order").agg(count("*").alias("order_size"))
    frequent_products = support_counts.where(col("product_orders") >= min_orders)
    frequent_items = lookup(
        lookup(items, frequent_products, "product", "inner"),
        order_sizes,
        "order",
        "inner",
    )
    size_window = Window.partitionBy("product").orderBy(desc("order_size"), "order")
    excluded_orders = (
        frequent_items.where(col("order_size") > max_small_order_size)
        .withColumn("place", row_number().over(size_window))
        .where(col("place") < min_orders)
        .groupBy("product")
        .agg(collect_list("order").alias("aside"))
    )
    empty_array = array().cast("array<string>")
    return lookup(frequent_items, excluded_orders, "product").withColumn(
        "aside", coalesce("aside", empty_array)
    )


def _generate_candidate_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Generate candidate product pairs from the orders that are not excluded.

    ``counted`` is the number of shared orders found so far and ``open`` is an upper bound on the
    rest. Each order is self-joined in blocks, so a large order is spread across many tasks.
    """
    prefix_items = items.where(~array_contains("aside", col("order")))
    num_blocks = ceil(col("order_size") / block_size)
    left = prefix_items.select(
        "order",
        col("product").alias("product_a"),
        size("aside").alias("aside_a"),
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
    )
    right = prefix_items.select(
        "order",
        col("product").alias("product_b"),
        size("aside").alias("aside_b"),
        pmod(xxhash64("product"), num_blocks).alias("block"),
    )
    return (
        left.repartition(get_shuffle_partitions(items), "order", "block")
        .join(right, ["order", "block"])
        .where(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(
            count("*").alias("counted"),
            F.max(least("aside_a", "aside_b")).alias("open"),
        )
    )


def products_ordered_together(
    lines: DataFrame,
    min_orders: int = 5,
    max_small_order_size: int = MAX_SMALL_ORDER_SIZE,
) -> DataFrame:
    """Return the product pairs that share at least ``min_orders`` orders, with their lift."""
    items = lines.selectExpr(
        "sales_order_number AS order", "product_key AS product"
    ).dropna()
    items = materialize(items.distinct(), "order-items")
    frequent_items = materialize(
        _filter_frequent_items(items, min_orders, max_small_order_size),
        "frequent-items",
    )

    pairs = _generate_candidate_pairs(frequent_items, max_small_order_size)
    pairs = pairs.where(col("counted") + col("open") >= min_orders)
    products = frequent_items.select("product", "product_orders", "aside").distinct()
    for side in "ab":
        side_products = products.toDF(
            f"product_{side}", f"orders_{side}", f"aside_{side}"
        )
        pairs = lookup(pairs, side_products, f"product_{side}", "inner")

    # An order excluded for one product counts as shared if it also contains the other product.
    other_product = when(array_contains("aside_a", col("order")), col("product_b"))
    probes = pairs.withColumn("order", explode_outer(array_union("aside_a", "aside_b")))
    probes = probes.withColumn("product", other_product.otherwise(col("product_a")))
    large_order_items = frequent_items.select("order", "product", "order_size").where(
        f"order_size > {max_small_order_size}"
    )

    total_orders = items.agg(countDistinct("order").cast("double")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return (
        lookup(probes, large_order_items, ["order", "product"])
        .groupBy("product_a", "product_b")
        .agg(
            (F.max("counted") + count("order_size")).alias("shared_orders"),
            F.max("orders_a").alias("orders_a"),
            F.max("orders_b").alias("orders_b"),
        )
        .where(col("shared_orders") >= min_orders)
        .withColumn("lift", col("shared_orders") * total_orders / lift_denominator)
    )
