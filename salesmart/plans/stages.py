"""Stages that write modelled warehouse tables, shared by individual jobs and the full pipeline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from salesmart.model import MasterTable
from salesmart.operators import integrity, sales
from salesmart.operators.orders import ORDER_KEY, summarize_orders
from salesmart.operators.products import assign_cost_break, build_cost_break_dimension
from salesmart.operators.rows import union_by_name
from salesmart.runtime import run_concurrently
from salesmart.sources.warehouse import Warehouse

# Control tables that track which deliveries and changes have been loaded into the fact table.
DELIVERY_LEDGER = "LoadedDeliveries"
CHANGE_LEDGER = "ScreenedChanges"


def find_master_key_violations(
    masters: Mapping[MasterTable, DataFrame], *, allow_copies: bool
) -> DataFrame:
    """Return null and duplicate master keys by ``table``; ``allow_copies`` ignores identical rows."""
    keys = union_by_name(
        (df.distinct() if allow_copies else df).select(
            lit(master.name).alias("table"), col(master.key).alias("key")
        )
        for master, df in masters.items()
    )
    return integrity.find_primary_key_violations(keys, ["table", "key"])


def check_master_keys(
    masters: Mapping[MasterTable, DataFrame], *, allow_copies: bool
) -> None:
    """Raise if ``find_master_key_violations`` returns any rows."""
    violations = find_master_key_violations(masters, allow_copies=allow_copies)
    integrity.require_no_violations(
        violations, "A master table has no valid primary key"
    )


def write_sales_fact(
    warehouse: Warehouse,
    raw_lines: DataFrame,
    masters: Mapping[MasterTable, DataFrame],
    *,
    strict: bool = False,
    label: str | None = None,
) -> DataFrame:
    """Write ``Sales``, ``SalesQuarantine`` and ``SalesOrders`` from raw lines; return ``Sales``.

    With ``strict``, raise before writing anything if a line or master row violates a constraint.
    """
    validated_lines, _ = run_concurrently(
        warehouse.spark,
        lambda: sales.validate_lines(raw_lines, masters),
        lambda: check_master_keys(masters, allow_copies=not strict),
    )
    if strict:
        invalid_lines = validated_lines.where(
            col("reason").isNotNull() | (col("copies") > 1)
        )
        integrity.require_no_violations(
            invalid_lines, "Sales lines break the fact table's constraints"
        )

    # Truncate the ledgers: a full rebuild discards all previously loaded deliveries and changes.
    for ledger in (warehouse[DELIVERY_LEDGER], warehouse[CHANGE_LEDGER]):
        if ledger.exists():
            ledger.replace(ledger.read().limit(0), label)

    def write_fact_and_orders() -> DataFrame:
        fact = warehouse["Sales"].replace(
            sales.get_accepted_lines(validated_lines), label
        )
        orders = warehouse["SalesOrders"].replace(summarize_orders(fact), label)
        orphan_keys = (
            fact.groupBy(ORDER_KEY).count().join(orders, ORDER_KEY, "left_anti")
        )
        integrity.require_no_violations(orphan_keys, "Sales lines have no order")
        return fact

    fact, _ = run_concurrently(
        warehouse.spark,
        write_fact_and_orders,
        lambda: warehouse["SalesQuarantine"].replace(
            sales.get_rejected_lines(validated_lines), label
        ),
    )
    return fact


def write_cost_bands(
    warehouse: Warehouse, products: DataFrame, label: str | None = None
) -> DataFrame:
    """Write ``CostBreaks`` and ``Product``, check the foreign key, and return banded products."""
    banded_products, cost_bands = run_concurrently(
        warehouse.spark,
        lambda: warehouse["Product"].replace(assign_cost_break(products), label),
        lambda: warehouse["CostBreaks"].replace(
            build_cost_break_dimension(warehouse.spark), label
        ),
    )
    violations = integrity.find_foreign_key_violations(
        banded_products, {"cost_break_id": cost_bands}
    )
    integrity.require_no_violations(
        violations, "Products are in a band that does not exist"
    )
    return banded_products
