"""Recommend products to resellers based on their peers' purchases.

Peer groups are found by label propagation on the reseller-product graph. Every step is a join or
aggregation over purchases, which avoids a reseller-reseller or reseller-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    max_by,
    row_number,
    struct,
)

from salesmart.operators.joins import flag_key_in, lookup, with_key_in
from salesmart.operators.ordering import Ordering
from salesmart.operators.rows import repeat_rows
from salesmart.runtime import materialize

RESELLER, PRODUCT = "reseller_key", "product_key"
PROPAGATION_PASSES = 2
# Minimum number of buyers in a peer group for a product to enter that group's ranking.
MIN_PEER_BUYERS = 3


def _count_buyers_by_group(history: DataFrame, peer_groups: DataFrame) -> DataFrame:
    labeled_history = lookup(history, peer_groups, RESELLER)
    return labeled_history.groupBy("peers", PRODUCT).agg(count("*").alias("buyers"))


def assign_peer_groups(
    history: DataFrame, popularity: DataFrame, num_passes: int
) -> DataFrame:
    """Return each reseller's peer group (``peers``) and distinct product count (``bought``).

    Resellers are initially labeled with their most purchased product. Each pass assigns every
    product to the group whose buyer count most exceeds the expected count, then assigns every
    reseller to the group that accounts for the most of its order lines.
    """
    top_product = max_by(PRODUCT, struct("lines", "all_buyers", PRODUCT))
    peer_groups = (
        lookup(history, popularity, PRODUCT)
        .groupBy(RESELLER)
        .agg(top_product.alias("peers"), count("*").alias("bought"))
    )
    peer_groups = materialize(peer_groups, "peer-groups")
    for _ in range(num_passes):
        group_sizes = peer_groups.groupBy("peers").agg(F.sum("bought").alias("size"))
        expected_buyers = (
            col("size") / peer_groups.agg(F.sum("bought")).scalar() * col("all_buyers")
        )
        product_groups = (
            lookup(
                lookup(
                    _count_buyers_by_group(history, peer_groups), group_sizes, "peers"
                ),
                popularity,
                PRODUCT,
            )
            .withColumn("excess", col("buyers") - expected_buyers)
            .groupBy(PRODUCT)
            .agg(max_by("peers", struct("excess", "peers")).alias("peers"))
        )
        peer_groups = (
            lookup(history, product_groups, PRODUCT)
            .groupBy(RESELLER, "peers")
            .agg(F.sum("lines").alias("lines"), count("*").alias("bought"))
            .groupBy(RESELLER)
            .agg(
                max_by("peers", struct("lines", "peers")).alias("peers"),
                F.sum("bought").alias("bought"),
            )
        )
        peer_groups = materialize(peer_groups, "peer-groups")
    return peer_groups


def suggest_products(
    history: DataFrame, products: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the ``top_k`` highest-ranked products that each reseller has not yet bought.

    ``history`` should be materialized and hold the ``lines`` count per reseller and product.
    Products popular in the peer group rank first, followed by globally popular ones. For a reseller
    that has bought n products, only the top n + ``top_k`` of each ranking can be suggested, so
    limiting the candidates to those does not change the result.
    """
    buyer_counts = history.groupBy(PRODUCT).agg(count("*").alias("all_buyers"))
    popularity = (
        products.select(PRODUCT)
        .distinct()
        .join(buyer_counts, PRODUCT, "left")
        .fillna(0)
    )
    popularity = materialize(popularity, "popularity")
    peer_groups = assign_peer_groups(history, popularity, PROPAGATION_PASSES)

    global_tier = {"tier": lit(2), "peers": lit("")}
    peer_counts = _count_buyers_by_group(history, peer_groups).where(
        col("buyers") >= MIN_PEER_BUYERS
    )
    candidates = lookup(peer_counts, popularity, PRODUCT).withColumn("tier", lit(1))
    candidates = candidates.unionByName(
        popularity.withColumns({**global_tier, "buyers": col("all_buyers")})
    )
    ordering = Ordering(
        ["tier", "peers"], [desc("buyers"), desc("all_buyers"), PRODUCT]
    )
    ranked = ordering.running_sums(ordering.slice(candidates), {"rank": lit(1)})

    reseller_tiers = peer_groups.withColumn("tier", lit(1)).unionByName(
        peer_groups.withColumns(global_tier)
    )
    candidate_ranks = repeat_rows(
        reseller_tiers.withColumn("bought", col("bought") + top_k), "bought", "rank"
    )
    rank_window = Window.partitionBy(RESELLER).orderBy("place")
    return (
        lookup(candidate_ranks, ranked, ["tier", "peers", "rank"], "inner")
        .groupBy(RESELLER, PRODUCT)
        .agg(F.min(struct("tier", "rank")).alias("place"))
        .join(history, [RESELLER, PRODUCT], "left_anti")
        .select(
            RESELLER, row_number().over(rank_window).alias("suggestion_no"), PRODUCT
        )
        .where(col("suggestion_no") <= top_k)
    )


def recommend_products(
    sales_lines: DataFrame,
    products: DataFrame,
    resellers: DataFrame,
    cutoff: date,
    top_k: int = 5,
) -> DataFrame:
    """Recommend products from purchases before the cutoff and flag those ``bought_later``."""
    purchases = (
        sales_lines.withColumn("early", col("order_date") < cutoff)
        .groupBy(RESELLER, PRODUCT)
        .agg(count_if("early").alias("lines"), bool_or(~col("early")).alias("later"))
        .transform(with_key_in, products, PRODUCT)
        .transform(with_key_in, resellers, RESELLER)
    )
    purchases = materialize(purchases, "purchases")
    history = purchases.where(col("lines") > 0).drop("later")
    suggestions = suggest_products(history, products, top_k)
    return flag_key_in(
        suggestions, purchases.where("later"), [RESELLER, PRODUCT], "bought_later"
    )
