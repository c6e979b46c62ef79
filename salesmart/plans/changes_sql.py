"""DuckDB reference queries for the jobs in ``changes``."""

from salesmart.plans.common_sql import (
    BANDED_PRODUCTS,
    ORDERS,
    add_cost_and_band_sql,
    summarize_orders_sql,
    parse_sales_sql,
)
from salesmart.plans.targets_sql import attainment_sql

SALES_WRITES = """(
    SELECT DISTINCT *, concat(new_sale.sales_order_number, '.', new_sale.product_key) AS new_key
    FROM change_log
    WHERE entity = 'Sales' AND change_kind IN ('insert', 'update') AND new_sale IS NOT NULL)"""

_PRODUCT_WRITES = """(
    SELECT DISTINCT *, new_product.product_key AS new_key
    FROM change_log
    WHERE entity = 'Product' AND change_kind IN ('insert', 'update') AND new_key IS NOT NULL)"""


def _affected_keys_sql(entity: str, writes: str) -> str:
    return f"""(
    SELECT new_key AS key, change_id, changed_at FROM {writes}
    UNION SELECT old_key, change_id, changed_at FROM {writes} WHERE change_kind = 'update'
    UNION SELECT old_key, change_id, changed_at FROM change_log
        WHERE entity = '{entity}' AND change_kind = 'delete')"""


def _upsert_sql(raw_sales: str, writes: str) -> str:
    merged = f"""(
    WITH touches AS {_affected_keys_sql("Sales", writes)}
    SELECT *, NULL::BIGINT AS last_change_id
    FROM {raw_sales} ANTI JOIN touches ON key = concat(sales_order_number, '.', product_key)
    UNION ALL BY NAME
    SELECT new_sale.* EXCLUDE sales_order_key, change_id AS last_change_id FROM {writes} w
    WHERE NOT EXISTS (FROM touches t WHERE key = new_key AND t.change_id > w.change_id))"""
    return f"SELECT * EXCLUDE last_change_id, last_change_id FROM ({parse_sales_sql(merged)})"


UPSERT_SALES = _upsert_sql("reseller_sales", SALES_WRITES)

_FINAL_PRODUCTS = f"""(
    WITH touches AS {_affected_keys_sql("Product", _PRODUCT_WRITES)}
    SELECT DISTINCT *, NULL::BIGINT AS last_change_id
    FROM products ANTI JOIN touches ON key = product_key
    UNION ALL BY NAME
    SELECT new_product.* EXCLUDE cost_break_id, change_id AS last_change_id FROM {_PRODUCT_WRITES} w
    WHERE NOT EXISTS (FROM touches t WHERE key = new_key AND t.change_id > w.change_id))"""

UPSERT_PRODUCTS = f"""
SELECT * EXCLUDE (cost_value, last_change_id), last_change_id FROM ({add_cost_and_band_sql(_FINAL_PRODUCTS)})"""

_FINAL_ORDERS = f"({summarize_orders_sql(f'({UPSERT_SALES})')})"

REFRESH_SALES_ORDERS = f"""
WITH earlier AS {ORDERS}, later AS {_FINAL_ORDERS}
SELECT sales_order_number, later.* EXCLUDE sales_order_number,
    CASE WHEN earlier.ordered_products IS NULL THEN 'insert'
        WHEN later.ordered_products IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
    earlier.total_sales AS previous_total_sales
FROM earlier FULL JOIN later USING (sales_order_number)
WHERE sales_order_number NOT IN (
    SELECT sales_order_number FROM (FROM earlier INTERSECT FROM later))"""

REFRESH_TARGET_ATTAINMENT = f"""
SELECT later.*, earlier.total_sales AS previous_total_sales,
    earlier.exceeds_target AS previous_exceeds_target, earlier IS DISTINCT FROM later AS changed
FROM ({attainment_sql(_FINAL_ORDERS)}) later
JOIN (SELECT DISTINCT * FROM ({attainment_sql(ORDERS)})) earlier
    ON later.employee_id IS NOT DISTINCT FROM earlier.employee_id
    AND later.target_month IS NOT DISTINCT FROM earlier.target_month
    AND later.target_amount IS NOT DISTINCT FROM earlier.target_amount"""

_WRITTEN_BANDS = add_cost_and_band_sql(
    f"(SELECT new_key AS key, change_id, new_product.standard_cost FROM {_PRODUCT_WRITES})"
)

_PRODUCT_STATES = f"""(
    SELECT product_key, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at,
        true AS present, cost_break_id
    FROM {BANDED_PRODUCTS}
    UNION ALL
    SELECT key, change_id, changed_at, w.key IS NOT NULL, cost_break_id
    FROM {_affected_keys_sql("Product", _PRODUCT_WRITES)}
    LEFT JOIN ({_WRITTEN_BANDS}) w USING (key, change_id)
    WHERE key IS NOT NULL)"""

PRODUCT_BAND_HISTORY = f"""
WITH turns AS (
    SELECT * FROM {_PRODUCT_STATES}
    WINDOW history AS (PARTITION BY product_key ORDER BY change_id NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER history
        OR cost_break_id IS DISTINCT FROM lag(cost_break_id) OVER history
)
SELECT product_key, (sum(present::INT) OVER history)::INT AS version_no, cost_break_id,
    change_id AS from_change_id, lead(change_id) OVER history AS to_change_id,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM turns
WINDOW history AS (PARTITION BY product_key ORDER BY change_id NULLS FIRST)
QUALIFY present"""

SALES_CHANGES_BAND_AS_OF = f"""
SELECT line.change_id, line.product_key, earlier.present IS TRUE AS product_known,
    earlier.cost_break_id AS band_then, latest.cost_break_id AS band_now
FROM (SELECT change_id, new_sale.product_key FROM {SALES_WRITES}) line
LEFT JOIN ({UPSERT_PRODUCTS}) latest ON latest.product_key = line.product_key
LEFT JOIN {_PRODUCT_STATES} earlier ON earlier.product_key = line.product_key
    AND coalesce(earlier.change_id, -9223372036854775807) < line.change_id
QUALIFY row_number() OVER (
    PARTITION BY line.change_id ORDER BY earlier.change_id DESC NULLS LAST) = 1"""

SALES_KEY_LINEAGE = f"""
WITH RECURSIVE writes AS {SALES_WRITES}, linked AS (
    SELECT change_id, change_kind, old_key, new_key, (
        SELECT max(p.change_id) FROM writes p
        WHERE w.change_kind = 'update' AND p.new_key = w.old_key AND p.change_id < w.change_id
    ) AS predecessor
    FROM writes w
), traced AS (
    SELECT change_id, new_key AS sales_order_key, change_id AS root_change_id,
        0::BIGINT AS hop_count, if(change_kind = 'update', old_key, new_key) AS original_key
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT linked.change_id, new_key, root_change_id, hop_count + 1, original_key
    FROM linked JOIN traced ON predecessor = traced.change_id
)
SELECT * FROM traced"""
