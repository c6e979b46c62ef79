"""Impute missing sales line costs so that margins can still be calculated."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    exp,
    greatest,
    least,
    lit,
    log,
    trunc,
    when,
)

from salesmart.functions.columns import sum_columns, to_money
from salesmart.operators.joins import lookup
from salesmart.operators.products import get_banded_products
from salesmart.runtime import materialize

# Model factors in fitting order, each with a pseudo-count that shrinks its effects towards zero,
# as if that many additional lines with no effect had been observed.
FACTORS = {"subcategory": 0.0, "quarter": 2.0, "product_key": 1.0}


def _sum_effects(factors) -> Column:
    return sum_columns(coalesce(f"{factor}_effect", lit(0.0)) for factor in factors)


def _fit_effects(training_lines: DataFrame, max_ratio: float) -> dict[str, DataFrame]:
    """Return a table of log effects per factor, each fitted on the residuals of earlier factors."""
    ratio = col("cost_amount").cast("double") / col("plain_estimate")
    log_ratio = log(greatest(least(ratio, lit(max_ratio)), lit(1 / max_ratio)))

    def exact_sum(value: Column) -> Column:
        # Decimal addition is order-independent, so the estimates are reproducible across runs.
        return F.sum(value.cast("decimal(24,9)")).cast("double")

    group_stats = (
        training_lines.where(col("plain_estimate") != 0)
        .groupBy(*FACTORS)
        .agg(count("*").alias("lines"), exact_sum(log_ratio).alias("log_ratios"))
    )
    group_stats = materialize(group_stats, "cost-ratios")
    effects_by_factor = {}
    for factor, pseudo_count in FACTORS.items():
        residual_sum = exact_sum(
            col("log_ratios") - col("lines") * _sum_effects(effects_by_factor)
        )
        effect = (residual_sum / (F.sum("lines") + pseudo_count)).alias(
            f"{factor}_effect"
        )
        effects_by_factor[factor] = materialize(
            group_stats.groupBy(factor).agg(effect), "cost-effects"
        )
        group_stats = lookup(group_stats, effects_by_factor[factor], factor)
    return effects_by_factor


def estimate_costs(
    lines: DataFrame, products: DataFrame, cutoff: date, max_ratio: float = 10.0
) -> DataFrame:
    """Compute ``estimated_cost`` for lines with no cost and holdout lines on or after the cutoff.

    The estimate is quantity times standard cost, multiplied by fitted factors for subcategory,
    quarter and product. Later quarters use the price level of the last quarter before the cutoff.
    In training, the ratio of actual to standard cost is clipped to ``[1 / max_ratio, max_ratio]``.
    """
    products_with_cost = get_banded_products(products, "subcategory").where(
        col("cost_value").isNotNull()
    )
    last_training_date = date_sub(lit(cutoff), 1)
    features = lookup(
        lines, products_with_cost.fillna("", "subcategory"), "product_key", "inner"
    ).select(
        "sales_order_number",
        "product_key",
        "order_date",
        "quantity",
        "cost_amount",
        to_money(col("quantity") * col("cost_value")).alias("plain_estimate"),
        "subcategory",
        trunc(least("order_date", last_training_date), "quarter").alias("quarter"),
    )
    features = materialize(features, "costed-lines").dropna(
        subset=["order_date", "quantity"]
    )
    is_training = col("cost_amount").isNotNull() & (col("order_date") < cutoff)

    scoring_lines = features.where(~is_training)
    for factor, effects in _fit_effects(features.where(is_training), max_ratio).items():
        scoring_lines = lookup(scoring_lines, effects, factor)
    return scoring_lines.select(
        "sales_order_number",
        "product_key",
        "order_date",
        "quantity",
        when(col("cost_amount").isNull(), "missing")
        .otherwise("holdout")
        .alias("line_role"),
        "cost_amount",
        "plain_estimate",
        (col("plain_estimate") * exp(_sum_effects(FACTORS))).alias("estimated_cost"),
    )
