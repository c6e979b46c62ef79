"""Territory, product and reseller reporting jobs over all raw sales lines."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.sales import read_typed_lines, build_order_summary
from salesmart.reports import baskets, estimates, products, resellers, territories
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse


def daily_territory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per territory, with rolling and year-to-date totals."""
    inputs = Inputs(spark, data_dir)
    return territories.daily_territory_sales(
        read_typed_lines(inputs), inputs["territories"]
    )


def period_sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each territory's sales period over period and year over year."""
    return territories.period_sales_comparison(
        read_typed_lines(Inputs(spark, data_dir))
    )


def territory_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly sales at every level of the territory hierarchy."""
    inputs = Inputs(spark, data_dir)
    return territories.territory_sales_rollup(
        read_typed_lines(inputs), inputs["territories"]
    )


def cost_band_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, cost and margin at every level of the cost band hierarchy."""
    inputs = Inputs(spark, data_dir)
    return products.cost_band_margin_rollup(
        read_typed_lines(inputs), inputs["products"]
    )


def top_products_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by margin for each cost band and year."""
    inputs = Inputs(spark, data_dir)
    return products.top_products_per_band(read_typed_lines(inputs), inputs["products"])


def standard_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost booked on sales lines with each product's standard cost."""
    inputs = Inputs(spark, data_dir)
    return products.standard_cost_variance(read_typed_lines(inputs), inputs["products"])


def product_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly sales with the same month a year earlier."""
    inputs = Inputs(spark, data_dir)
    return products.product_year_over_year(read_typed_lines(inputs), inputs["products"])


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least five orders."""
    return baskets.products_ordered_together(Inputs(spark, data_dir)["reseller_sales"])


def reseller_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank resellers by sales and compute their cumulative share for Pareto analysis."""
    inputs = Inputs(spark, data_dir)
    return resellers.reseller_pareto(read_typed_lines(inputs), inputs["resellers"])


def reseller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, reactivations and sales for each monthly cohort of new resellers."""
    inputs = Inputs(spark, data_dir)
    return resellers.reseller_cohort_retention(
        read_typed_lines(inputs), inputs["resellers"]
    )


def city_sales_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and margin by reseller location, with coordinates for mapping."""
    inputs = Inputs(spark, data_dir)
    return resellers.city_sales_map(
        read_typed_lines(inputs), inputs["resellers"], inputs["gazetteer"]
    )


def approx_active_resellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per territory and month, then estimate active resellers for all periods."""
    inputs = Inputs(spark, data_dir)
    sketches = estimates.build_reseller_sketches(
        read_typed_lines(inputs), inputs["territories"]
    )
    return estimates.estimate_active_resellers(
        Warehouse(spark, output_dir)["ResellerSketches"].replace(sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of order value for each month."""
    return estimates.order_value_quantiles(build_order_summary(Inputs(spark, data_dir)))
