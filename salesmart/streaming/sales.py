"""Streaming jobs for sales lines, where the lines of one order may arrive in different batches."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from salesmart.operators.cleaning import add_missing_columns, fill_defaults
from salesmart.operators.joins import lookup, with_key_in
from salesmart.operators.orders import ORDER_KEY, combine_orders, summarize_orders
from salesmart.operators.sales import parse_sales
from salesmart.operators.targets import (
    ATTAINMENT_COLUMNS,
    NO_SALES_DEFAULTS,
    RESULT_TYPES,
    TARGET_KEY,
    combine_months,
    aggregate_monthly_sales,
    score_targets,
)
from salesmart.runtime import run_concurrently, materialize
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.running import for_each_batch
from salesmart.streaming.tables import MergedTable


def get_orders_table(warehouse: Warehouse, name: str = "SalesOrders") -> MergedTable:
    """Return the order summary table maintained by ``maintain_orders``."""
    return MergedTable(warehouse.live[name], [ORDER_KEY], combine_orders)


def maintain_orders(raw_lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update the order summary. Minimums and sums are mergeable, so batches read no stored rows."""
    orders_table = get_orders_table(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        orders_table.merge(summarize_orders(parse_sales(batch_df)), label)

    return for_each_batch(raw_lines, warehouse, "orders", process_batch)


def _get_latest_revisions(targets: DataFrame) -> DataFrame:
    latest_df = targets.groupBy(*TARGET_KEY).agg(F.max("revision").alias("revision"))
    return lookup(targets, latest_df, [*TARGET_KEY, "revision"], "left_semi")


def _get_targets_table(warehouse: Warehouse) -> MergedTable:
    return MergedTable(warehouse.live["Targets"], TARGET_KEY, _get_latest_revisions)


def read_current_attainment(warehouse: Warehouse) -> DataFrame:
    """Read the latest state of the targets maintained by ``maintain_attainment``."""
    return _get_targets_table(warehouse).read().drop("revision")


def write_current_attainment(warehouse: Warehouse) -> DataFrame:
    """Write the result of ``read_current_attainment`` to the ``Targets`` table and return it."""
    attainment_df = read_current_attainment(warehouse).select(*ATTAINMENT_COLUMNS)
    return _get_targets_table(warehouse).fold_into(warehouse["Targets"], attainment_df)


def _build_order_retractions(orders_df: DataFrame) -> DataFrame:
    """Return retraction rows that negate the sales, margin and count of the given orders."""
    negated_amounts = {name: -col(name) for name in ("total_sales", "total_margin")}
    return orders_df.withColumns({**negated_amounts, "order_count": lit(-1)})


def maintain_attainment(
    raw_lines: DataFrame,
    warehouse: Warehouse,
    targets: DataFrame,
    salespeople: DataFrame,
) -> DataStreamWriter:
    """Incrementally update the sales, margin and attainment status of typed targets.

    A late line can reassign a whole order to another salesperson or month. Each batch therefore
    retracts the previous credit of the affected orders, credits them again, and rescores only the
    targets whose month was affected. The credit is committed before the orders, since a replay
    could not recompute it once they have changed. The static tables are materialized once, so
    batches never read or parse their sources.
    """
    targets = materialize(targets, "targets")
    salespeople = materialize(
        salespeople.select("employee_key", "employee_id"), "salespeople"
    )
    orders_table = get_orders_table(warehouse, "CreditedOrders")
    credit_table = MergedTable(
        warehouse.live["MonthlyCredit"], ["employee_id", "sales_month"], combine_months
    )
    targets_table = _get_targets_table(warehouse)
    unscored_df = fill_defaults(
        add_missing_columns(targets.drop(*NO_SALES_DEFAULTS), RESULT_TYPES),
        NO_SALES_DEFAULTS,
    )
    targets_table.table.create_if_absent(unscored_df.withColumn("revision", lit(0)))

    def compute_credit_delta(batch_orders_df: DataFrame) -> DataFrame:
        if not orders_table.table.exists():
            return aggregate_monthly_sales(batch_orders_df, salespeople)
        previous_df = materialize(
            orders_table.read_keys(batch_orders_df), "touched-orders"
        )
        updated_df = combine_orders(
            previous_df.unionByName(batch_orders_df)
        ).withColumn("order_count", lit(1))
        return aggregate_monthly_sales(
            updated_df.unionByName(_build_order_retractions(previous_df)), salespeople
        )

    def rescore_targets(label: str) -> None:
        monthly_sales_df = credit_table.read_keys(credit_table.table.written_as(label))
        delta_df = credit_table.table.written_as(label).withColumnRenamed(
            "sales_month", "target_month"
        )
        scored_df = score_targets(
            with_key_in(targets, delta_df, TARGET_KEY), monthly_sales_df
        )
        targets_table.merge(
            scored_df.withColumn(
                "revision", lit(targets_table.table.commits()[-1].number)
            ),
            label,
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_orders_df = materialize(
            summarize_orders(parse_sales(batch_df)), "arrived-orders"
        )
        credit_table.merge(compute_credit_delta(batch_orders_df), label)
        run_concurrently(
            warehouse.spark,
            functools.partial(orders_table.merge, batch_orders_df, label),
            functools.partial(rescore_targets, label),
        )

    return for_each_batch(raw_lines, warehouse, "attainment", process_batch)
