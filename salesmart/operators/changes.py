"""Apply a change log (CDC) to sales lines and products.

A change has up to two effects: it deletes the row under its old key, and it upserts a row under
that row's own key. Only the latest effect per key matters, so a log of any length and order reduces
to one aggregation. Keys and cost bands are recomputed on every write; supplied values are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, max_by, posexplode, struct, when

from salesmart.model import PRODUCT_COLUMNS, SALES_COLUMNS
from salesmart.operators.cleaning import add_missing_columns
from salesmart.operators.joins import lookup
from salesmart.operators.orders import ORDER_KEY, diff_orders, summarize_orders
from salesmart.operators.products import assign_cost_break
from salesmart.operators.sales import line_key, parse_sales
from salesmart.runtime import materialize

VERSION = "last_change_id"


def _is_entity_write(entity: str, payload_column: str) -> Column:
    is_write = col("change_kind").isin("insert", "update")
    return (col("entity") == entity) & is_write & col(payload_column).isNotNull()


def _new_sale_key() -> Column:
    return line_key("new_sale.sales_order_number", "new_sale.product_key")


def get_sales_writes(changes: DataFrame) -> DataFrame:
    """Return the sales line inserts and updates, each with its derived ``sales_order_key``."""
    return changes.where(_is_entity_write("Sales", "new_sale")).withColumn(
        "sales_order_key", _new_sale_key()
    )


def get_delete_requests(changes: DataFrame, entity: str, key: str) -> DataFrame:
    """Return an entity's deletes as ``change_id`` and the deleted key, aliased to ``key``."""
    deletes = changes.where(
        (col("entity") == entity) & (col("change_kind") == "delete")
    )
    return deletes.select("change_id", col("old_key").alias(key))


def derive_write_keys(changes: DataFrame) -> DataFrame:
    """Return sales line and product writes with their derived ``row_key`` and ``cost_break_id``.

    The values supplied in the payload structs are overwritten too. The transformation is stateless,
    so it works on both streaming and batch DataFrames.
    """
    is_sale = _is_entity_write("Sales", "new_sale")
    is_product = _is_entity_write("Product", "new_product")
    sale = col("new_sale")
    product = col("new_product")
    keyed_df = changes.where(is_sale | is_product).withColumns(
        {
            "row_key": when(is_sale, _new_sale_key()).otherwise(product.product_key),
            "standard_cost": when(is_product, product.standard_cost),
        }
    )
    corrected_payloads = {
        "new_sale": sale.withField("sales_order_key", _new_sale_key()),
        "new_product": product.withField(
            "cost_break_id", col("cost_break_id").cast("string")
        ),
    }
    return (
        assign_cost_break(keyed_df)
        .withColumns(corrected_payloads)
        .drop("standard_cost")
    )


def _explode_key_changes(
    changes: DataFrame, entity: str, payload_column: str, new_key: Column
) -> DataFrame:
    """Return one row per change and affected key. ``_row`` holds the payload, or null for deletes."""
    change_kind = col("change_kind")
    old_key = col("old_key")
    is_write = _is_entity_write(entity, payload_column) & new_key.isNotNull()
    deletes_old_key = (change_kind == "delete") | (
        (change_kind == "update") & is_write & (old_key != new_key)
    )
    affected_keys = posexplode(
        array(when(deletes_old_key, old_key), when(is_write, new_key))
    )
    return (
        changes.where(col("entity") == entity)
        .select(
            col("change_id").alias(VERSION),
            "changed_at",
            payload_column,
            affected_keys.alias("_at", "_key"),
        )
        .where(col("_key").isNotNull())
        .withColumns(
            {
                "deleted": col("_at") == 0,
                "_row": when(col("_at") == 1, col(payload_column)),
            }
        )
    )


def sales_effects(changes: DataFrame) -> DataFrame:
    """Return sales upserts and deletes as typed lines with ``last_change_id`` and ``deleted``."""
    effects = _explode_key_changes(changes, "Sales", "new_sale", _new_sale_key())
    lines = effects.select(
        *(f"_row.{name}" for name in SALES_COLUMNS), VERSION, "deleted", "_key"
    )
    return parse_sales(lines).select(
        col("_key").alias("sales_order_key"),
        *SALES_COLUMNS,
        "margin",
        VERSION,
        "deleted",
    )


def product_effects(changes: DataFrame, *extra: str) -> DataFrame:
    """Return product upserts and deletes with their cost band, ``last_change_id`` and ``deleted``."""
    effects = _explode_key_changes(
        changes, "Product", "new_product", col("new_product.product_key")
    )
    products = effects.withColumns(
        {name: col("_row")[name] for name in PRODUCT_COLUMNS}
    )
    return assign_cost_break(products.withColumn("product_key", col("_key"))).select(
        *PRODUCT_COLUMNS, "cost_break_id", VERSION, "deleted", *extra
    )


def last_effects(effects: DataFrame, key: str) -> DataFrame:
    """Return the effect with the highest change id for each key, regardless of arrival order."""
    value_columns = [name for name in effects.columns if name != key]
    latest = max_by(struct(*value_columns), VERSION).alias("_last")
    return effects.groupBy(key).agg(latest).select(key, "_last.*")


def _merge_latest_changes(
    target_df: DataFrame, latest_effects: DataFrame, key: str
) -> DataFrame:
    versioned_df = add_missing_columns(target_df, {VERSION: "bigint"})
    unchanged_df = lookup(versioned_df, latest_effects.select(key), key, "left_anti")
    upserts_df = latest_effects.where(~col("deleted")).drop("deleted")
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)


def upsert_sales(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log to typed sales lines, setting ``last_change_id`` on upserted rows."""
    key = "sales_order_key"
    return _merge_latest_changes(lines, last_effects(sales_effects(changes), key), key)


def upsert_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log to cost-banded products, setting ``last_change_id`` on upserted rows."""
    key = "product_key"
    return _merge_latest_changes(
        products, last_effects(product_effects(changes), key), key
    )


def compute_order_changes_from_log(
    orders: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the log's changes to the stored ``orders`` summary, in the format of ``diff_orders``.

    Only the orders affected by the log are re-aggregated.
    """
    key = "sales_order_key"
    latest_effects = materialize(last_effects(sales_effects(changes), key), "effects")
    old_order_keys = lookup(lines, latest_effects, key, "left_semi").select(ORDER_KEY)
    affected_orders = materialize(
        old_order_keys.union(latest_effects.select(ORDER_KEY)).distinct(),
        "touched-orders",
    )
    updated_lines = _merge_latest_changes(
        lookup(lines, affected_orders, ORDER_KEY, "left_semi"), latest_effects, key
    )
    return diff_orders(
        orders.join(affected_orders, ORDER_KEY, "left_semi"),
        summarize_orders(updated_lines),
    )
