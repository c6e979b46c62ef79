"""Jobs that apply the change log, refresh downstream tables, and track history and lineage."""

import functools

from pyspark.sql import DataFrame, SparkSession

from salesmart.model import PRODUCT_MASTER
from salesmart.operators import changes, history
from salesmart.operators.enforcement import PARENT_KEYS
from salesmart.operators.orders import apply_order_changes
from salesmart.operators.products import assign_cost_break
from salesmart.operators.targets import (
    ATTAINMENT_COLUMNS,
    rescore_targets,
    compute_target_attainment,
)
from salesmart.plans import stages, upkeep
from salesmart.plans.sales import read_typed_lines, build_order_summary
from salesmart.plans.targets import read_typed_targets
from salesmart.runtime import run_concurrently, materialize
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Table, Warehouse


def upsert_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales lines after all inserts, updates and deletes, with recomputed keys."""
    inputs = Inputs(spark, data_dir)
    merged = changes.upsert_sales(read_typed_lines(inputs), inputs["change_log"])
    return Warehouse(spark, output_dir)["Sales"].replace(merged)


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the products after all inserts, updates and deletes, with recomputed cost bands."""
    inputs = Inputs(spark, data_dir)
    current = assign_cost_break(inputs["products"].distinct())
    merged = changes.upsert_products(current, inputs["change_log"])
    return Warehouse(spark, output_dir)["Product"].replace(merged)


def _write_model(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the master tables, the sales fact table and its order summary."""
    masters = {master: table.distinct() for master, table in inputs.masters().items()}
    masters[PRODUCT_MASTER] = assign_cost_break(masters[PRODUCT_MASTER])
    write_tasks = (
        functools.partial(warehouse[m.name].replace, table)
        for m, table in masters.items()
    )
    run_concurrently(inputs.spark, *write_tasks)
    stages.write_sales_fact(
        warehouse, inputs["reseller_sales"], upkeep.read_master_tables(warehouse)
    )


def apply_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the full change log with key constraints enforced, and return the updated fact table.

    Unlike ``upsert_sales``, this rejects changes that would violate a key constraint and cascades
    deletes. If any model table is missing, the model is first built from the input tables.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not all(warehouse[name].exists() for name in ("Sales", *PARENT_KEYS)):
        _write_model(inputs, warehouse)
    upkeep.apply_changes(warehouse, inputs["change_log"])
    return warehouse["Sales"].read()


def _refresh_orders(inputs: Inputs, summary_table: Table) -> DataFrame:
    stored_orders = summary_table.read()
    order_changes = changes.compute_order_changes_from_log(
        stored_orders, read_typed_lines(inputs), inputs["change_log"]
    )
    order_changes = materialize(order_changes, "changed-orders")
    if not order_changes.isEmpty():
        summary_table.replace(apply_order_changes(stored_orders, order_changes))
    return order_changes


def refresh_sales_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored order summary from the change log and return the changed orders."""
    inputs = Inputs(spark, data_dir)
    summary_table = Warehouse(spark, output_dir)["SalesOrders"]
    summary_table.create_if_absent(build_order_summary(inputs))
    return _refresh_orders(inputs, summary_table)


def refresh_target_attainment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored target totals from the change log and flag the targets that changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    summary_table = warehouse["SalesOrders"]
    targets_table = warehouse["Targets"]
    salespeople = inputs["salespeople"]
    attainment = compute_target_attainment(
        read_typed_targets(inputs),
        summary_table.create_if_absent(build_order_summary(inputs)),
        salespeople,
    )
    stored_targets, _ = run_concurrently(
        spark,
        lambda: targets_table.create_if_absent(attainment.select(*ATTAINMENT_COLUMNS)),
        lambda: _refresh_orders(inputs, summary_table),
    )
    rescored = materialize(
        rescore_targets(stored_targets, summary_table.read(), salespeople),
        "rescored-targets",
    )
    targets_table.replace(rescored.select(*stored_targets.columns))
    return rescored


def product_band_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's cost band."""
    inputs = Inputs(spark, data_dir)
    versions = history.product_band_history(inputs["products"], inputs["change_log"])
    return Warehouse(spark, output_dir)["ProductBandHistory"].replace(versions)


def sales_changes_band_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product's cost band as of each sales insert or update."""
    inputs = Inputs(spark, data_dir)
    return history.bands_as_of_sales_changes(inputs["products"], inputs["change_log"])


def sales_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sales insert or update back through earlier changes to its original key."""
    return history.sales_key_lineage(Inputs(spark, data_dir)["change_log"])
