"""Jobs that build the sales fact table and its line-level and order-level derived tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import orders, sales
from salesmart.operators.cleaning import clean_currency
from salesmart.plans.stages import write_sales_fact
from salesmart.reports.star import sales_star
from salesmart.sources.catalog import publish_tables, resolve_schema_name
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse


def read_typed_lines(inputs: Inputs) -> DataFrame:
    """Read all raw sales lines and parse them leniently into typed columns."""
    return sales.parse_sales(inputs["reseller_sales"])


def build_order_summary(inputs: Inputs) -> DataFrame:
    """Aggregate all raw sales lines to one row per order."""
    return orders.summarize_orders(read_typed_lines(inputs))


def _validate_input_lines(inputs: Inputs) -> DataFrame:
    return sales.validate_lines(inputs["reseller_sales"], inputs.masters())


def organize_sales_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write and publish the typed, keyed fact table and its order summary and quarantine tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    raw_lines = inputs["reseller_sales"]
    fact = write_sales_fact(warehouse, raw_lines, inputs.masters(), strict=strict)
    table_names = ["Sales", "SalesOrders", "SalesQuarantine"]
    publish_tables(warehouse, schema or resolve_schema_name(output_dir), table_names)
    return fact


def sales_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw lines that fail validation to quarantine, each with its rejection reason."""
    rejected_lines = sales.get_rejected_lines(
        _validate_input_lines(Inputs(spark, data_dir))
    )
    return Warehouse(spark, output_dir)["SalesQuarantine"].replace(rejected_lines)


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the fact table with the raw lines by month and validation outcome."""
    return sales.reconcile_lines(_validate_input_lines(Inputs(spark, data_dir)))


def sales_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary of all raw lines, one row per order."""
    return Warehouse(spark, output_dir)["SalesOrders"].replace(
        build_order_summary(Inputs(spark, data_dir))
    )


def margin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose order-level margin differs from the sum of their line margins."""
    return orders.reconcile_margins(read_typed_lines(Inputs(spark, data_dir)))


def sales_star_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all lines denormalized with calendar and master attributes, partitioned by quarter."""
    inputs = Inputs(spark, data_dir)
    star = sales_star(read_typed_lines(inputs), inputs.masters())
    table = Warehouse(spark, output_dir)["SalesStar"]
    # Each write task sorts by quarter, so rebalance to size tasks by the wide rows, not the input.
    rebalanced = star.hint("rebalance", "order_date")
    return table.replace(rebalanced, partition_by=["quarter_name"]).select(
        *star.columns
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the composite key to every raw sales line."""
    return sales.add_composite_key(Inputs(spark, data_dir)["reseller_sales"])


def line_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin of every raw sales line."""
    amount_columns = ["sales_amount", "cost_amount"]
    lines = Inputs(spark, data_dir)["reseller_sales"].select(
        orders.ORDER_KEY, "product_key", *amount_columns
    )
    return sales.line_margin(clean_currency(lines, *amount_columns))
