"""Jobs that profile the raw data and run each cleaning step on the relevant table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmart.functions.parsing import bare_cost, whole_number
from salesmart.model import GEO_COLUMNS
from salesmart.operators import cleaning
from salesmart.operators.rows import union_by_name
from salesmart.operators.sales import VALIDATED_COLUMN_PARSERS
from salesmart.operators.targets import RESULT_TYPES, TARGET_PARSERS
from salesmart.reports.estimates import profile_columns
from salesmart.sources.inputs import Inputs

# Parsers for the date and numeric columns that the model uses from each raw table.
PARSERS_BY_TABLE = {
    "reseller_sales": VALIDATED_COLUMN_PARSERS,
    "sales_targets": TARGET_PARSERS,
    "products": {"standard_cost": bare_cost},
    "salespeople": {"employee_key": whole_number},
}


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sales column: nulls, missing-value tokens, lengths and distinct counts."""
    return profile_columns(Inputs(spark, data_dir)["reseller_sales"])


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw value that would fail a strict conversion to a date or a number."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        cleaning.find_conversion_failures(inputs[table_name], parsers).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, parsers in PARSERS_BY_TABLE.items()
    )


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens in the products table with nulls, and count them per row."""
    return cleaning.normalize_missing(
        Inputs(spark, data_dir)["products"], count_as="nulled_cells"
    )


def land_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the change log's metadata columns to strings, as in a raw landing table."""
    change_log = Inputs(spark, data_dir)["change_log"]
    return cleaning.land_as_text(change_log.drop("new_sale", "new_product"))


def parse_verbose_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the target months as dates."""
    return cleaning.parse_verbose_date(
        Inputs(spark, data_dir)["sales_targets"], "target_month"
    )


def clean_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the target amounts as money."""
    return cleaning.clean_currency(
        Inputs(spark, data_dir)["sales_targets"], "target_amount"
    )


def extract_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the products' standard costs, ignoring everything but digits and decimal points."""
    return cleaning.extract_numeric(
        Inputs(spark, data_dir)["products"], "standard_cost"
    )


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the date, integer and amount columns of the sales lines to their target types."""
    return cleaning.retype_columns(
        Inputs(spark, data_dir)["reseller_sales"], VALIDATED_COLUMN_PARSERS
    )


def add_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the three result columns to the targets as typed nulls."""
    return cleaning.add_missing_columns(
        Inputs(spark, data_dir)["sales_targets"], RESULT_TYPES
    )


def filter_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resellers with a null latitude, longitude or city shape."""
    return cleaning.filter_incomplete(
        Inputs(spark, data_dir)["resellers"], list(GEO_COLUMNS)
    )
