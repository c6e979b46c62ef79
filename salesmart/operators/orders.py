"""The order summary: one row per order number, aggregated from typed sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from salesmart.functions.columns import to_money
from salesmart.functions.parsing import whole_number
from salesmart.operators.sieve import drop_keys, pick_keys

ORDER_KEY = "sales_order_number"
ORDER_VALUE_COLUMNS = [
    "order_date",
    "ordered_products",
    "employee_key",
    "ordered_quantity",
    "total_price",
    "total_sales",
    "total_cost",
    "total_margin",
]


def combine_orders(parts: DataFrame) -> DataFrame:
    """Merge partial order summaries, such as those from separate batches, into one row per order."""
    return (
        parts.groupBy(ORDER_KEY)
        .agg(
            F.min("order_date").alias("order_date"),
            F.sum("ordered_products").alias("ordered_products"),
            F.min("employee_key").alias("employee_key"),
            F.sum("ordered_quantity").alias("ordered_quantity"),
            to_money(F.sum("total_price")).alias("total_price"),
            to_money(F.sum("total_sales")).alias("total_sales"),
            to_money(F.sum("total_cost")).alias("total_cost"),
        )
        .withColumn("total_margin", to_money(col("total_sales") - col("total_cost")))
    )


def summarize_orders(lines: DataFrame) -> DataFrame:
    """Aggregate sales lines by order number, ignoring lines without one.

    Each order uses its earliest date and numerically smallest employee key, which may come from
    different lines. ``total_price`` is not weighted by quantity, and ``total_margin`` is total
    sales minus total cost, not the sum of line margins.
    """
    line_summaries = lines.where(col(ORDER_KEY).isNotNull()).select(
        ORDER_KEY,
        "order_date",
        col("product_key").isNotNull().cast("int").alias("ordered_products"),
        whole_number("employee_key").alias("employee_key"),
        col("quantity").alias("ordered_quantity"),
        col("unit_price").alias("total_price"),
        col("sales_amount").alias("total_sales"),
        col("cost_amount").alias("total_cost"),
    )
    return combine_orders(line_summaries)


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders that differ between two summaries, with new values and ``change_kind``."""
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before.select(ORDER_KEY, struct(*ORDER_VALUE_COLUMNS).alias("old"))
        .join(
            after.select(ORDER_KEY, struct(*ORDER_VALUE_COLUMNS).alias("new")),
            ORDER_KEY,
            "full",
        )
        .where(~old.eqNullSafe(new))
        .select(
            ORDER_KEY,
            "new.*",
            change_kind.alias("change_kind"),
            old.total_sales.alias("previous_total_sales"),
        )
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``diff_orders`` to an order summary."""
    upserts = changes.where(col("change_kind") != "delete").select(
        ORDER_KEY, *ORDER_VALUE_COLUMNS
    )
    return orders.join(changes.select(ORDER_KEY), ORDER_KEY, "left_anti").unionByName(
        upserts
    )


def apply_order_additions(orders: DataFrame, additions: DataFrame) -> DataFrame:
    """Merge a summary of new lines into ``orders``. Orders without new lines are unchanged."""
    affected_orders = pick_keys(orders, additions, ORDER_KEY).unionByName(additions)
    return drop_keys(orders, additions, ORDER_KEY).unionByName(
        combine_orders(affected_orders)
    )


def reconcile_margins(lines: DataFrame) -> DataFrame:
    """Return orders whose margin differs from their summed line margins, with null-amount counts."""
    order_margin = col("order_margin")
    line_margin = col("line_margin")
    return (
        lines.where(col(ORDER_KEY).isNotNull())
        .groupBy(ORDER_KEY)
        .agg(
            to_money(F.sum("sales_amount") - F.sum("cost_amount")).alias(
                "order_margin"
            ),
            to_money(F.sum("margin")).alias("line_margin"),
            count_if(col("sales_amount").isNull()).alias("lines_without_sales"),
            count_if(col("cost_amount").isNull()).alias("lines_without_cost"),
        )
        .where(~order_margin.eqNullSafe(line_margin))
        .select(
            ORDER_KEY,
            order_margin,
            line_margin,
            to_money(order_margin - line_margin).alias("margin_gap"),
            "lines_without_sales",
            "lines_without_cost",
        )
    )
