"""Reports on products and cost bands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    col,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    lit,
    row_number,
    trunc,
    when,
    year,
)

from salesmart.functions.bands import BAND_LABELS
from salesmart.functions.columns import (
    count_or_zero,
    sum_money_wide,
    to_money,
    to_money_or_zero,
    sum_money,
)
from salesmart.operators.joins import with_key_in
from salesmart.operators.products import get_banded_products, add_band_labels
from salesmart.runtime import materialize


def cost_band_margin_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales, cost and margin by item class, price family and band, with a grand total."""
    hierarchy = BAND_LABELS[::-1]
    measures = {
        "total_sales": "sales_amount",
        "total_cost": "cost_amount",
        "total_margin": "margin",
    }
    product_totals = lines.groupBy("product_key").agg(
        count("*").alias("line_count"),
        *(F.sum(name).alias(name) for name in ("quantity", *measures.values())),
    )
    banded = add_band_labels(
        product_totals.join(get_banded_products(products), "product_key", "left")
    )
    depth = len(hierarchy) - bit_count(grouping_id())
    return (
        banded.fillna("Unbanded", hierarchy)
        .rollup(*hierarchy)
        .agg(
            get(lit(["total", *hierarchy]), depth).alias("rollup_level"),
            F.sum("line_count").alias("line_count"),
            count_or_zero(F.sum("quantity")).alias("total_quantity"),
            *(sum_money_wide(source).alias(name) for name, source in measures.items()),
        )
        .select("rollup_level", *hierarchy, "line_count", "total_quantity", *measures)
    )


def top_products_per_band(
    lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by margin per band and year, ignoring lines with a null margin."""
    rank_window = Window.partitionBy("sales_year", "cost_break_id").orderBy(
        desc("total_margin"), "product_key"
    )
    sales_with_margin = when(col("margin").isNotNull(), col("sales_amount"))
    return (
        lines.groupBy(year("order_date").alias("sales_year"), "product_key")
        .agg(
            to_money(F.sum(sales_with_margin)).alias("total_sales"),
            to_money(F.sum("margin")).alias("total_margin"),
        )
        .join(get_banded_products(products, "product_name"), "product_key")
        .dropna(subset=["sales_year", "cost_break_id", "total_margin"])
        .select(
            "sales_year",
            "cost_break_id",
            row_number().over(rank_window).alias("margin_position"),
            "product_key",
            "product_name",
            "total_sales",
            "total_margin",
        )
        .where(col("margin_position") <= top_n)
    )


def standard_cost_variance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare booked cost with expected cost for each product that has a standard cost."""
    has_quantity_and_cost = col("quantity").isNotNull() & col("cost_amount").isNotNull()
    booked_costs = lines.groupBy("product_key").agg(
        count_if(has_quantity_and_cost).alias("line_count"),
        F.sum(when(has_quantity_and_cost, col("quantity"))).alias("total_quantity"),
        F.sum(when(has_quantity_and_cost, col("cost_amount"))).alias("booked_cost"),
    )
    return (
        get_banded_products(products)
        .where(col("cost_value").isNotNull())
        .join(booked_costs, "product_key", "left")
        .select(
            "product_key",
            "cost_break_id",
            count_or_zero("line_count").alias("line_count"),
            count_or_zero("total_quantity").alias("total_quantity"),
            to_money_or_zero("booked_cost").alias("booked_cost"),
            to_money_or_zero(col("total_quantity") * col("cost_value")).alias(
                "expected_cost"
            ),
        )
        .withColumn(
            "cost_variance", to_money(col("booked_cost") - col("expected_cost"))
        )
    )


def product_year_over_year(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare monthly product sales year over year, including months with only prior-year sales."""
    group_keys = ["product_key", "sales_month"]
    monthly_sales = lines.groupBy(
        "product_key", trunc("order_date", "month").alias("sales_month")
    ).agg(F.sum("sales_amount").alias("sales"))
    monthly_sales = materialize(
        with_key_in(monthly_sales, products, "product_key"), "product-months"
    )
    shifted_sales = monthly_sales.select(
        "product_key",
        add_months("sales_month", 12).alias("sales_month"),
        col("sales").alias("prior"),
    )
    sales = col("total_sales")
    prior_sales = col("prior_year_sales")
    return (
        monthly_sales.unionByName(shifted_sales, allowMissingColumns=True)
        .where(col("sales_month") <= monthly_sales.agg(F.max("sales_month")).scalar())
        .groupBy(*group_keys)
        .agg(
            sum_money("sales").alias("total_sales"),
            sum_money("prior").alias("prior_year_sales"),
        )
        .withColumn(
            "growth",
            when(prior_sales > 0, (sales - prior_sales).cast("double") / prior_sales),
        )
    )
