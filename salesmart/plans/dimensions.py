"""Jobs that build the calendar and the cost band dimensions."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.bands import BAND_LABELS
from salesmart.operators import calendar, products
from salesmart.operators.cleaning import parse_verbose_date
from salesmart.plans.stages import write_cost_bands
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last day of the years that the sales span."""
    # There are few distinct date strings per day, so deduplicate to parse each one only once.
    date_strings = (
        Inputs(spark, data_dir)["reseller_sales"].select("order_date").distinct()
    )
    return calendar.date_bounds(
        parse_verbose_date(date_strings, "order_date"), "order_date"
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per day for the years that the sales span."""
    return calendar.date_spine(date_bounds(spark, data_dir))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add weekday, week, month and quarter attributes to the date spine."""
    return calendar.calendar_attributes(date_spine(spark, data_dir))


def calendar_prior_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add prior week, month and quarter labels to the date spine."""
    return calendar.calendar_prior_periods(date_spine(spark, data_dir))


def calendar_corresponding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year-ago week, month and quarter labels to the date spine."""
    return calendar.calendar_corresponding_periods(date_spine(spark, data_dir))


def master_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily calendar with current, prior and year-ago period labels."""
    return calendar.add_calendar_columns(date_spine(spark, data_dir))


def assign_cost_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cost band to every raw product row."""
    return products.assign_cost_break(Inputs(spark, data_dir)["products"])


def product_cost_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cost bands and banded products, and return each product's cost and band labels."""
    deduplicated = Inputs(spark, data_dir)["products"].distinct()
    stored_products = write_cost_bands(Warehouse(spark, output_dir), deduplicated)
    return products.add_band_labels(products.add_cost_and_band(stored_products)).select(
        "product_key",
        "product_name",
        "standard_cost",
        "cost_value",
        "cost_break_id",
        *BAND_LABELS
    )


def cost_break_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost band hierarchy with the product count and cost range of each band."""
    return products.summarize_band_occupancy(Inputs(spark, data_dir)["products"])
