"""DuckDB reference queries for the jobs in ``streams``. Most must match their batch equivalents."""

from salesmart.plans.changes_sql import SALES_WRITES, UPSERT_PRODUCTS, UPSERT_SALES
from salesmart.plans.common_sql import add_cost_and_band_sql
from salesmart.plans.geo_sql import LOCATED_RESELLERS
from salesmart.plans.sales_sql import SALES_ORDERS
from salesmart.plans.targets_sql import TARGET_ATTAINMENT

DERIVE_ON_STREAM = f"""
WITH writes AS (FROM change_log WHERE change_kind IN ('insert', 'update'))
SELECT change_id, entity, change_kind,
    concat(new_sale.sales_order_number, '.', new_sale.product_key) AS row_key,
    NULL::INT AS cost_break_id
FROM writes WHERE entity = 'Sales' AND new_sale IS NOT NULL
UNION ALL
SELECT change_id, entity, change_kind, new_product.product_key, cost_break_id
FROM ({add_cost_and_band_sql("(SELECT *, new_product.standard_cost FROM writes)")})
WHERE entity = 'Product' AND new_product IS NOT NULL"""

STREAM_UPSERT_SALES = UPSERT_SALES
STREAM_UPSERT_PRODUCTS = UPSERT_PRODUCTS
STREAM_SALES_ORDERS = SALES_ORDERS
STREAM_TARGET_ATTAINMENT = TARGET_ATTAINMENT

STREAM_FOREIGN_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT change_id, '{key}' AS key_column, new_sale.{key} AS key_value
    FROM {SALES_WRITES} ANTI JOIN {table} AS parent ON parent.{key} = new_sale.{key}
    WHERE key_value IS NOT NULL"""
    for table, key in (
        ("products", "product_key"),
        ("resellers", "reseller_key"),
        ("salespeople", "employee_key"),
        ("territories", "sales_territory_key"),
        ("reseller_sales", "sales_order_number"),
    )
)

STREAM_CHANGE_ACTIVITY = """
SELECT date_trunc('hour', changed_at) AS hour_start, entity, change_kind,
    count(DISTINCT change_id) AS change_count, count(*) - count(DISTINCT change_id) AS resent_count,
    max(change_id) AS last_change_id
FROM change_log GROUP BY ALL"""

STREAM_GEOCODE_RESELLERS = LOCATED_RESELLERS
