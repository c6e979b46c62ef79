"""Aggregate monthly sales and margin per salesperson and compute target attainment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trunc, when

from salesmart.functions.columns import MONEY_TYPE, to_money, to_money_or_zero
from salesmart.functions.parsing import amount, long_date, whole_number
from salesmart.operators.cleaning import fill_defaults, retype_columns
from salesmart.operators.joins import lookup

TARGET_PARSERS = {"target_month": long_date, "target_amount": amount}
TARGET_KEY = ["employee_id", "target_month"]
# Default values of the three result columns for a target with no matching orders.
NO_SALES_DEFAULTS = {"total_sales": 0, "total_margin": 0, "exceeds_target": False}
RESULT_TYPES = {
    "total_sales": MONEY_TYPE,
    "total_margin": MONEY_TYPE,
    "exceeds_target": "boolean",
}
ATTAINMENT_COLUMNS = [*TARGET_KEY, "target_amount", *NO_SALES_DEFAULTS]


def parse_targets(raw: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each raw target's month as a date and its amount as money."""
    return retype_columns(raw, TARGET_PARSERS, strict=strict)


def get_employee_id_lookup(salespeople: DataFrame) -> DataFrame:
    """Return a lookup table from ``employee_key``, parsed as an integer, to ``employee_id``."""
    employee_ids = salespeople.select("employee_key", "employee_id").distinct()
    return employee_ids.withColumn("employee_key", whole_number("employee_key"))


def join_salesperson(orders: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Add ``employee_id`` by joining on the numeric ``employee_key``, dropping unmatched rows."""
    return lookup(orders, get_employee_id_lookup(salespeople), "employee_key", "inner")


def combine_months(parts: DataFrame, person: str = "employee_id") -> DataFrame:
    """Sum order counts, sales and margin by the ``person`` column and ``sales_month``."""
    return parts.groupBy(person, "sales_month").agg(
        F.sum("order_count").alias("order_count"),
        to_money(F.sum("total_sales")).alias("total_sales"),
        to_money(F.sum("total_margin")).alias("total_margin"),
    )


def aggregate_sales_by_key_and_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders by employee key and month; null keys and months form their own groups.

    Each row counts as one order unless the input has an ``order_count`` column.
    """
    if "order_count" not in orders.columns:
        orders = orders.withColumn("order_count", lit(1))
    with_month = orders.withColumn("sales_month", trunc("order_date", "month"))
    return combine_months(with_month, "employee_key")


def aggregate_monthly_sales(orders: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Aggregate orders, sales and margin by employee ID and month, merging keys that share an ID.

    Orders are pre-aggregated by key to avoid join skew: the join sees only a few rows per
    salesperson, regardless of their order volume.
    """
    return combine_months(
        join_salesperson(aggregate_sales_by_key_and_month(orders), salespeople)
    )


def join_monthly_sales(targets: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Join each target to its month's ``order_count`` and totals, null if it has no orders."""
    months_with_orders = monthly_sales.where(col("order_count") > 0)
    totals = months_with_orders.withColumnRenamed("sales_month", "target_month")
    return lookup(targets.drop(*NO_SALES_DEFAULTS), totals, TARGET_KEY)


def flag_exceeds_target(targets_with_sales: DataFrame) -> DataFrame:
    """Add ``exceeds_target``, true if sales (null as 0) are strictly above a non-null target.

    The flag is null for targets without orders, so having no sales does not count as exceeding a
    negative target.
    """
    is_above_target = coalesce(
        to_money_or_zero("total_sales") > col("target_amount"), lit(False)
    )
    return targets_with_sales.withColumn(
        "exceeds_target", when(col("order_count").isNotNull(), is_above_target)
    )


def score_targets(targets: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Set or overwrite the three result columns of typed targets from monthly totals."""
    flagged = flag_exceeds_target(join_monthly_sales(targets, monthly_sales))
    return fill_defaults(flagged, NO_SALES_DEFAULTS).drop("order_count")


def compute_target_attainment(
    targets: DataFrame, orders: DataFrame, salespeople: DataFrame
) -> DataFrame:
    """Add ``total_sales``, ``total_margin`` and ``exceeds_target`` to every typed target.

    Duplicate targets each get the full totals, a target dated mid-month matches nothing, and sales
    in a month without a target are excluded.
    """
    return score_targets(targets, aggregate_monthly_sales(orders, salespeople))


def rescore_targets(
    stored_targets: DataFrame, orders: DataFrame, salespeople: DataFrame
) -> DataFrame:
    """Recompute attainment, adding the previous sales and ``exceeds_target``, and ``changed``."""
    results = struct(*NO_SALES_DEFAULTS)
    previous = col("_previous")
    return (
        compute_target_attainment(
            stored_targets.withColumn("_previous", results), orders, salespeople
        )
        .withColumns(
            {
                "previous_total_sales": previous.total_sales,
                "previous_exceeds_target": previous.exceeds_target,
                "changed": ~previous.eqNullSafe(results),
            }
        )
        .drop("_previous")
    )
