"""Jobs that measure salespeople against their targets."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import cleaning, joins, targets
from salesmart.operators.targets import ATTAINMENT_COLUMNS, TARGET_KEY
from salesmart.plans.sales import read_typed_lines, build_order_summary
from salesmart.reports import people
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse


def read_typed_targets(inputs: Inputs) -> DataFrame:
    """Read all raw targets and parse them leniently into typed columns."""
    return targets.parse_targets(inputs["sales_targets"])


def build_target_attainment(inputs: Inputs) -> DataFrame:
    """Compute attainment for every raw target from all raw sales lines."""
    attainment = targets.compute_target_attainment(
        read_typed_targets(inputs), build_order_summary(inputs), inputs["salespeople"]
    )
    return attainment.select(*ATTAINMENT_COLUMNS)


def target_attainment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each monthly target with its actual sales, margin and ``exceeds_target`` flag."""
    return Warehouse(spark, output_dir)["Targets"].replace(
        build_target_attainment(Inputs(spark, data_dir))
    )


def join_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the employee id of the salesperson it is attributed to."""
    inputs = Inputs(spark, data_dir)
    return targets.join_salesperson(build_order_summary(inputs), inputs["salespeople"])


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales and margin per employee id and month, with or without a target."""
    inputs = Inputs(spark, data_dir)
    return targets.aggregate_monthly_sales(
        build_order_summary(inputs), inputs["salespeople"]
    )


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update targets with their matching monthly totals; unmatched targets keep null totals."""
    base_targets = cleaning.add_missing_columns(
        read_typed_targets(Inputs(spark, data_dir)), targets.RESULT_TYPES
    )
    totals = monthly_sales(spark, data_dir).withColumnRenamed(
        "sales_month", "target_month"
    )
    return joins.update_from(base_targets, totals.drop("order_count"), TARGET_KEY).drop(
        "exceeds_target"
    )


def flag_exceeds_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each target was exceeded; the flag is null for targets without orders."""
    typed_targets = read_typed_targets(Inputs(spark, data_dir))
    return targets.flag_exceeds_target(
        targets.join_monthly_sales(typed_targets, monthly_sales(spark, data_dir))
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default targets without orders to zero counts and totals and a false ``exceeds_target``."""
    defaults = {"order_count": 0, **targets.NO_SALES_DEFAULTS}
    return cleaning.fill_defaults(flag_exceeds_target(spark, data_dir), defaults)


def unattributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the orders not attributed to any target by month and reason."""
    inputs = Inputs(spark, data_dir)
    return people.unattributed_sales(
        build_order_summary(inputs), inputs["salespeople"], read_typed_targets(inputs)
    )


def disputed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets whose results differ between order-level and line-level sales attribution."""
    inputs = Inputs(spark, data_dir)
    return people.disputed_targets(
        read_typed_targets(inputs), read_typed_lines(inputs), inputs["salespeople"]
    )


def year_to_date_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date sales against target, and streaks of consecutive months above target."""
    return people.year_to_date_attainment(
        build_target_attainment(Inputs(spark, data_dir))
    )


def salesperson_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten salespeople by sales in each quarter."""
    return people.leaderboard(monthly_sales(spark, data_dir))


def territory_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target with total sales in the salesperson's assigned territories."""
    inputs = Inputs(spark, data_dir)
    return people.territory_target_attainment(
        read_typed_targets(inputs),
        read_typed_lines(inputs),
        inputs["salespeople"],
        inputs["salesperson_territories"],
    )


def out_of_territory_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales that salespeople made outside their assigned territories."""
    inputs = Inputs(spark, data_dir)
    return people.out_of_territory_sales(
        read_typed_lines(inputs),
        inputs["salespeople"],
        inputs["territories"],
        inputs["salesperson_territories"],
    )
