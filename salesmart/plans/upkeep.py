"""Incremental warehouse maintenance: append sales deliveries and apply the change log.

Both operations record new input in a ledger first and label every write with that ledger entry.
This makes them idempotent and lets the next call resume an interrupted one.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesmart.model import MASTER_TABLES, PRODUCT_MASTER, SALES_COLUMNS, MasterTable
from salesmart.operators import sales
from salesmart.operators.changes import (
    VERSION,
    get_delete_requests,
    last_effects,
    sales_effects,
    upsert_products,
)
from salesmart.operators.enforcement import (
    BANDS,
    PARENT_KEYS,
    TABLE_KEYS,
    flag_cascade_deletes,
    validate_changes,
)
from salesmart.operators.joins import flag_key_in, without_key_in
from salesmart.operators.orders import (
    ORDER_KEY,
    apply_order_additions,
    summarize_orders,
)
from salesmart.operators.products import build_cost_break_dimension
from salesmart.operators.rows import union_by_name
from salesmart.operators.sieve import drop_keys, pick_keys, split_by_keys
from salesmart.plans.stages import CHANGE_LEDGER, DELIVERY_LEDGER
from salesmart.runtime import run_concurrently, materialize
from salesmart.sources import landing
from salesmart.sources.delimited import DelimitedFiles
from salesmart.sources.folders import FileInfo
from salesmart.sources.inputs import create_literal_table
from salesmart.sources.warehouse import Warehouse


def read_master_tables(warehouse: Warehouse) -> dict[MasterTable, DataFrame]:
    """Read the current version of the four master tables that sales lines reference."""
    return {master: warehouse[master.name].read() for master in MASTER_TABLES}


def append_deliveries(
    warehouse: Warehouse,
    root: str,
    masters: Mapping[MasterTable, DataFrame],
    delimiter: str,
) -> DataFrame:
    """Append new lines from the sales deliveries under ``root`` to the ``Sales`` table.

    Returns the appended lines with their source ``folder``. Deliveries are validated independently
    in a single pass; if several contain the same key, the earliest folder takes precedence. Invalid
    lines and lines with existing keys go to ``DeliveryQuarantine``, over-long lines go to the
    defects log, and the order summary is updated. The fact table is written last, atomically.
    """
    spark = warehouse.spark
    fact_table = warehouse["Sales"]
    ledger = warehouse[DELIVERY_LEDGER]
    listing = landing.delivered_files(spark, root, landing.SALES_FILE_NAME)
    new_files = create_literal_table(
        spark, listing, "path string, size bigint, modified bigint"
    )
    if ledger.exists():
        new_files = new_files.join(ledger.read(), new_files.columns, "left_anti")
    if not new_files.isEmpty():
        ledger.append(new_files.coalesce(1), f"deliveries.{len(ledger.commits()) + 1}")

    appended = [
        fact_table.read().limit(0).withColumn("folder", lit(None).cast("string"))
    ]
    committed_labels = {commit.label for commit in fact_table.commits()}
    for entry in ledger.current_commits():
        if entry.kind == "whole" or entry.label in committed_labels:
            continue
        files = [FileInfo(*row) for row in ledger.read([entry]).collect()]
        scanned_files, _ = landing.scan_files(spark, files, delimiter)
        appended.append(
            _append_scanned_files(warehouse, scanned_files, masters, entry.label)
        )
    return union_by_name(appended, allow_missing=True)


def _append_scanned_files(
    warehouse: Warehouse,
    files: DelimitedFiles,
    masters: Mapping[MasterTable, DataFrame],
    label: str,
) -> DataFrame:
    existing_lines = warehouse["Sales"].read()
    orders_table = warehouse["SalesOrders"]
    raw_lines = materialize(files.rows(SALES_COLUMNS, "folder"), "delivered-lines")
    validated = sales.validate_lines(raw_lines, masters, within=["folder"])
    validated = materialize(
        sales.reject_existing_keys(validated, existing_lines, "folder"),
        "screened-lines",
    )
    new_lines = sales.get_accepted_lines(validated)

    writes = [
        lambda: landing.log_defects(warehouse[landing.DEFECTS_TABLE], files, label),
        lambda: warehouse["DeliveryQuarantine"].append(
            sales.get_rejected_lines(validated), label
        ),
    ]
    if orders_table.exists():
        summary = apply_order_additions(
            orders_table.read(), summarize_orders(new_lines)
        )
        writes.append(lambda: orders_table.replace(summary, label))
    run_concurrently(warehouse.spark, *writes)
    aligned_lines = union_by_name(
        [existing_lines.limit(0), new_lines.drop("folder")], allow_missing=True
    )
    warehouse["Sales"].append(aligned_lines, label)
    return new_lines


def apply_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply new changes to the master, fact and order tables, enforcing key constraints.

    A change that would violate a key constraint, or overwrite a newer change from an earlier call,
    is rejected and leaves the existing row unchanged. Lines removed by a cascading delete are
    archived in ``CascadedSales``. Returns every change seen so far, with the ``reason`` from
    ``validate_changes`` for those that were rejected.
    """
    ledger = warehouse[CHANGE_LEDGER]
    new_changes = changes.distinct()
    if ledger.exists():
        # New changes are validated against the tables, so all earlier ones must be applied first.
        _apply_latest_ledger_entry(warehouse)
        new_changes = new_changes.join(ledger.read(), "change_id", "left_anti")
    new_changes = materialize(new_changes, "new-changes")
    if not ledger.exists() or not new_changes.isEmpty():
        warehouse[BANDS].create_if_absent(build_cost_break_dimension(warehouse.spark))
        tables = {name: warehouse[name].read() for name in TABLE_KEYS}
        applied = ledger.read().where("reason IS NULL") if ledger.exists() else None
        validated = validate_changes(new_changes, tables, applied)
        ledger.append(validated, f"changes.{len(ledger.commits()) + 1}")
        _apply_latest_ledger_entry(warehouse)
    return ledger.read()


def _apply_latest_ledger_entry(warehouse: Warehouse) -> None:
    """Apply the latest ledger entry to every affected table that has not committed it yet."""
    ledger = warehouse[CHANGE_LEDGER]
    entry = ledger.commits()[-1]
    if entry.kind == "whole":
        return
    accepted = ledger.read([entry]).where(col("reason").isNull())

    def update_parent_table(name: str) -> None:
        df = warehouse[name].read()
        if name == PRODUCT_MASTER.name:
            df = upsert_products(df, accepted).drop(VERSION)
        else:
            keyed = df.withColumn("_key", col(TABLE_KEYS[name]).cast("string"))
            df = without_key_in(
                keyed, get_delete_requests(accepted, name, "_key"), "_key"
            )
        warehouse[name].replace(df.drop("_key"), entry.label)

    changed_tables = {
        entity for (entity,) in accepted.select("entity").distinct().collect()
    }
    writes = [
        functools.partial(update_parent_table, name)
        for name in changed_tables - {"Sales", "SalesOrders"}
    ]
    if changed_tables and not warehouse["Sales"].has(entry.label):
        writes.append(lambda: _write_lines_and_orders(warehouse, accepted, entry.label))
    run_concurrently(warehouse.spark, *writes)


def _write_lines_and_orders(
    warehouse: Warehouse, accepted: DataFrame, label: str
) -> None:
    """Compute the upserted and deleted lines once, and re-aggregate only the affected orders.

    The fact table is written last, because those lines cannot be identified once it has changed.
    """
    key = "sales_order_key"
    existing_lines = warehouse["Sales"].read()
    orders_table = warehouse["SalesOrders"]
    effects = materialize(last_effects(sales_effects(accepted), key), "effects")
    upserts = effects.where("NOT deleted").withColumnRenamed("deleted", "replaced")
    deleted_parent_keys = (
        get_delete_requests(accepted, *parent).drop("change_id")
        for parent in PARENT_KEYS.items()
    )
    candidate_lines, _ = split_by_keys(
        existing_lines, effects.select(key), *deleted_parent_keys
    )
    lines = union_by_name(
        [flag_key_in(candidate_lines, effects, key, "replaced"), upserts],
        allow_missing=True,
    )
    changed_lines = flag_cascade_deletes(lines, accepted).where(
        f"replaced OR removed_with IS NOT NULL OR {VERSION} IS NOT NULL"
    )
    changed_lines = materialize(changed_lines, "moved-lines")
    latest_lines = changed_lines.where("NOT replaced").drop("replaced", VERSION)
    upserted_lines = latest_lines.where("removed_with IS NULL").drop("removed_with")

    unchanged_lines = drop_keys(existing_lines, changed_lines, key)
    updated_orders = summarize_orders(
        pick_keys(unchanged_lines, changed_lines, ORDER_KEY).unionByName(upserted_lines)
    )
    warehouse["CascadedSales"].append(
        latest_lines.where("removed_with IS NOT NULL"), label
    )
    orders_table.replace(
        drop_keys(orders_table.read(), changed_lines, ORDER_KEY).unionByName(
            updated_orders
        ),
        label,
    )
    warehouse["Sales"].replace(unchanged_lines.unionByName(upserted_lines), label)
