"""Jobs that validate primary and foreign keys and apply cascading or restricted deletes."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from salesmart.functions.columns import sum_money
from salesmart.functions.parsing import amount
from salesmart.model import MASTER_TABLES
from salesmart.operators import integrity
from salesmart.operators.changes import get_delete_requests
from salesmart.operators.joins import lookup, with_key_in, without_key_in
from salesmart.operators.orders import ORDER_KEY, summarize_orders
from salesmart.operators.products import get_banded_products, build_cost_break_dimension
from salesmart.operators.rows import union_by_name
from salesmart.operators.sales import line_key, parse_sales
from salesmart.runtime import run_concurrently, materialize
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse


def _get_parent_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {master.key: df for master, df in inputs.masters().items()}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that violate the primary key constraints."""
    inputs = Inputs(spark, data_dir)

    def fingerprint_rows(key_name: str, df: DataFrame, key: Column | str) -> DataFrame:
        keyed_df = df.select(lit(key_name), key, *integrity.row_fingerprint(df))
        return keyed_df.toDF("key_name", "key_value", *keyed_df.columns[2:])

    lines = inputs["reseller_sales"]
    key_dfs = [
        fingerprint_rows(master.name, df, master.key)
        for master, df in inputs.masters().items()
    ]
    key_dfs.append(fingerprint_rows("Sales", lines, line_key(ORDER_KEY, "product_key")))
    key_dfs.append(
        fingerprint_rows("SalesOrders", lines.where(col(ORDER_KEY).isNull()), ORDER_KEY)
    )
    violation = when(col("key_value").isNull(), "null_key").otherwise("repeated")
    return (
        integrity.count_distinct_rows_per_key(
            union_by_name(key_dfs), ["key_name", "key_value"]
        )
        .where("key_value IS NULL OR row_count > 1")
        .select(
            "key_name",
            "key_value",
            violation.alias("violation"),
            "row_count",
            "distinct_rows",
        )
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the sales lines, with line count and total sales per key."""
    inputs = Inputs(spark, data_dir)
    lines = inputs["reseller_sales"].withColumn("sales_amount", amount("sales_amount"))
    total_sales = sum_money("sales_amount").alias("total_sales")
    orphans = integrity.find_foreign_key_violations(
        lines, _get_parent_tables(inputs), total_sales
    )
    return orphans.withColumnRenamed("row_count", "line_count")


def repairable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned keys that match a master key after trimming spaces and leading zeros."""
    orphans = foreign_key_violations(spark, data_dir)
    return integrity.suggest_key_repairs(
        orphans, _get_parent_tables(Inputs(spark, data_dir))
    )


def cascade_delete_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the cascading delete, reporting the line count and total sales per valid request."""
    inputs = Inputs(spark, data_dir)
    changes = inputs["change_log"]
    parents_to_delete = {
        master.key: with_key_in(
            df, get_delete_requests(changes, master.name, master.key), master.key
        )
        for master, df in inputs.masters().items()
    }
    parents_to_delete[ORDER_KEY] = get_delete_requests(
        changes, "SalesOrders", ORDER_KEY
    )
    lines = inputs["reseller_sales"].withColumn("sales_amount", amount("sales_amount"))
    usage = integrity.aggregate_key_usage(
        lines, parents_to_delete, sum_money("sales_amount").alias("total_sales")
    )
    # Use an inner join because the optimizer would push a semi join below the aggregate.
    affected = lookup(
        usage,
        integrity.union_parent_keys(parents_to_delete).distinct(),
        integrity.KEY_PAIR_COLUMNS,
        "inner",
    )
    return affected.withColumnRenamed("row_count", "line_count")


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log's deletes to master tables and orders, cascading to sales lines."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    changes = inputs["change_log"]
    # Orders are derived from their lines, so there is no parent table to check requests against.
    order_deletes = get_delete_requests(changes, "SalesOrders", ORDER_KEY)
    remaining = integrity.cascade_delete(
        without_key_in(inputs["reseller_sales"], order_deletes, ORDER_KEY),
        _get_parent_tables(inputs),
        {
            master.key: get_delete_requests(changes, master.name, master.key)
            for master in MASTER_TABLES
        },
    )

    def write_lines_and_orders() -> DataFrame:
        lines = warehouse["SurvivingSales"].replace(remaining.child)
        warehouse["SalesOrders"].replace(summarize_orders(parse_sales(lines)))
        return lines

    master_writers = (
        functools.partial(warehouse[m.name].replace, remaining.parents[m.key])
        for m in MASTER_TABLES
    )
    return run_concurrently(spark, write_lines_and_orders, *master_writers)[0]


def restrict_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log's cost band deletes, rejecting bands still referenced by products."""
    inputs = Inputs(spark, data_dir)
    key = "requested_key"
    band_id_str = col("cost_break_id").cast("string")
    bands = build_cost_break_dimension(spark).withColumn(key, band_id_str)
    decisions = integrity.restrict_delete(
        bands,
        get_banded_products(inputs["products"]).withColumn(key, band_id_str),
        get_delete_requests(inputs["change_log"], "CostBreaks", key),
        key,
    )
    decisions = materialize(decisions, "decisions")
    remaining = without_key_in(bands, decisions.where(col("outcome") == "deleted"), key)
    Warehouse(spark, output_dir)["CostBreaks"].replace(remaining.drop(key))
    return decisions.withColumnRenamed("child_count", "product_count")
