"""Streaming jobs that incrementally update warehouse tables from an input table.

Each job processes all available data, then stops and returns the stored result. A rerun on the same
warehouse resumes from its checkpoint. Pass ``stream`` to use another source instead of the table.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.orders import ORDER_KEY
from salesmart.operators.products import assign_cost_break
from salesmart.plans.sales import read_typed_lines
from salesmart.plans.targets import read_typed_targets
from salesmart.runtime import scratch_scope
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import arrivals, changes, sales
from salesmart.streaming.running import run_available_now, read_table_stream


def derive_on_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Derive sales line keys and product cost bands for the change stream's inserts and updates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        changes.derive_on_stream(
            stream or read_table_stream(inputs, "change_log"), warehouse
        )
    )
    derived_changes = changes.read_derived_changes(warehouse)
    return derived_changes.select(
        "change_id", "entity", "change_kind", "row_key", "cost_break_id"
    )


def stream_upsert_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Upsert sales lines from the change stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream = stream or read_table_stream(inputs, "change_log")
    run_available_now(
        changes.follow_changes(stream, warehouse, "Sales", read_typed_lines(inputs))
    )
    return changes.write_current_rows(warehouse, "Sales")


def stream_upsert_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Upsert products and their cost bands from the change stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream = stream or read_table_stream(inputs, "change_log")
    products = assign_cost_break(inputs["products"].distinct())
    run_available_now(changes.follow_changes(stream, warehouse, "Product", products))
    return changes.write_current_rows(warehouse, "Product")


def stream_foreign_key_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Validate the five foreign keys of incoming sales lines and return the violations."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream = stream or read_table_stream(inputs, "change_log")
    parent_tables = {master.key: df for master, df in inputs.masters().items()}
    parent_tables[ORDER_KEY] = inputs["reseller_sales"]
    with scratch_scope(spark):
        run_available_now(changes.check_foreign_keys(stream, warehouse, parent_tables))
    return warehouse[changes.VIOLATIONS].read()


def stream_change_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Count distinct changes and redeliveries per hour, entity and change kind."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        changes.monitor_activity(
            stream or read_table_stream(inputs, "change_log"), warehouse
        )
    )
    return changes.get_activity_table(warehouse).fold_into(warehouse["ChangeActivity"])


def stream_sales_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update the order summary from a stream of sales lines."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        sales.maintain_orders(
            stream or read_table_stream(inputs, "reseller_sales"), warehouse
        )
    )
    return sales.get_orders_table(warehouse).fold_into(warehouse["SalesOrders"])


def stream_target_attainment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update each target's sales, margin and ``exceeds_target`` as lines arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream = stream or read_table_stream(inputs, "reseller_sales")
    targets = read_typed_targets(inputs)
    salespeople = inputs["salespeople"]
    with scratch_scope(spark):
        run_available_now(
            sales.maintain_attainment(stream, warehouse, targets, salespeople)
        )
    return sales.write_current_attainment(warehouse)


def stream_geocode_resellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stream: DataFrame | None = None,
) -> DataFrame:
    """Geocode incoming resellers and return their coordinates."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    stream = stream or read_table_stream(inputs, "resellers")
    with scratch_scope(spark):
        run_available_now(
            arrivals.geocode_reseller_stream(stream, warehouse, inputs["gazetteer"])
        )
    geocoded_resellers = warehouse[arrivals.LOCATED_RESELLERS_TABLE].read()
    return geocoded_resellers.select(
        "reseller_key", "latitude", "longitude", "coordinate_source"
    )
