"""Reference DuckDB SQL for the expected output of the ``integrity`` jobs."""

from salesmart.plans.common_sql import BANDED_PRODUCTS, SALES_LINES, total

_MASTER_TABLES = (
    ("Product", "products", "product_key"),
    ("Reseller", "resellers", "reseller_key"),
    ("Salesperson", "salespeople", "employee_key"),
    ("Region", "territories", "sales_territory_key"),
)

_DUPLICATE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS key_name, {key} AS key_value, 'repeated' AS violation,
        count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
    FROM {table} AS whole GROUP BY 2 HAVING count(*) > 1"""
    for name, table, key in (
        *_MASTER_TABLES,
        ("Sales", "reseller_sales", "concat(sales_order_number, '.', product_key)"),
    )
)

PRIMARY_KEY_VIOLATIONS = f"""{_DUPLICATE_KEYS}
UNION ALL
SELECT 'SalesOrders', NULL, 'null_key', count(*), count(DISTINCT whole)
FROM reseller_sales AS whole WHERE sales_order_number IS NULL HAVING count(*) > 0"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS line_count,
        {total("sales_amount")} AS total_sales
    FROM {SALES_LINES} ANTI JOIN {table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY 2"""
    for _, table, key in _MASTER_TABLES
)

REPAIRABLE_KEYS = " UNION ALL ".join(
    f"""
    SELECT orphan.*, min({key}) AS meant_key
    FROM ({FOREIGN_KEY_VIOLATIONS}) orphan
    JOIN {table} ON ltrim(trim({key}, ' '), '0') = ltrim(trim(key_value, ' '), '0')
    WHERE key_column = '{key}' AND trim({key}, ' ') <> '' AND trim(key_value, ' ') <> ''
    GROUP BY ALL HAVING count(DISTINCT {key}) = 1""" for _, table, key in _MASTER_TABLES
)

_PARENT_TABLES = (
    *_MASTER_TABLES,
    ("SalesOrders", "reseller_sales", "sales_order_number"),
)

CASCADE_DELETE_IMPACT = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS line_count,
        {total("sales_amount")} AS total_sales
    FROM {SALES_LINES} SEMI JOIN {table} USING ({key})
    SEMI JOIN change_log ON entity = '{name}' AND change_kind = 'delete' AND old_key = {key}
    GROUP BY 2""" for name, table, key in _PARENT_TABLES)

_NO_DELETED_PARENT = " AND ".join(
    f"""NOT EXISTS (
        FROM change_log JOIN {table} AS parent ON old_key = parent.{key}
        WHERE entity = '{name}' AND change_kind = 'delete' AND old_key = line.{key})"""
    for name, table, key in _PARENT_TABLES
)

CASCADE_DELETE = f"SELECT * FROM reseller_sales AS line WHERE {_NO_DELETED_PARENT}"

RESTRICT_DELETE = f"""
SELECT old_key AS requested_key, count(DISTINCT product_key) AS product_count,
    CASE WHEN NOT regexp_full_match(old_key, '[1-8]') THEN 'not_found'
        WHEN product_count > 0 THEN 'refused' ELSE 'deleted' END AS outcome
FROM change_log LEFT JOIN {BANDED_PRODUCTS} ON old_key = cost_break_id::VARCHAR
WHERE entity = 'CostBreaks' AND change_kind = 'delete' AND old_key IS NOT NULL
GROUP BY old_key"""
