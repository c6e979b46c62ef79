"""Reference DuckDB SQL for the expected output of the ``exports`` jobs."""

from salesmart.plans.common_sql import SALES_LINES

# Ordered column names for each published table.
_COLUMNS_BY_TABLE = {
    "reseller_sales": (
        "sales_order_number order_date product_key reseller_key employee_key sales_territory_key "
        "quantity unit_price sales_amount cost_amount"
    ),
    "products": (
        "product_key product_name standard_cost color subcategory category "
        "background_color_format font_color_format"
    ),
    "territories": "sales_territory_key region_name country territory_group",
    "resellers": (
        "reseller_key reseller_name business_type city state_province country_region "
        "latitude longitude city_shape"
    ),
    "salespeople": "employee_key employee_id salesperson_name title upn",
    "salesperson_territories": "employee_key sales_territory_key",
    "sales_targets": "employee_id target_amount target_month",
    "defects": "id table_name line_number contents error_message",
}


def _column_stats_sql(table: str, position: int, column: str) -> str:
    length_expr = "0" if column in ("latitude", "longitude") else f"length(t.{column})"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
        count(*) AS row_count, count(t.{column}) AS filled_count,
        count(*) FILTER (coalesce(t.{column}::VARCHAR, '') = '') AS empty_cells,
        coalesce(sum({length_expr}), 0) AS text_chars
    FROM {table} t"""


_COLUMN_STATS = f"""(
    WITH defects (id, table_name, line_number, contents, error_message) AS (
        SELECT '', '', '', '', '' WHERE false)
    {" UNION ALL ".join(
        _column_stats_sql(table, position, column)
        for table, columns in _COLUMNS_BY_TABLE.items()
        for position, column in enumerate(columns.split(), start=1)
    )})"""

EXPORT_PARQUET = f"SELECT * FROM {SALES_LINES}"

EXPORT_JSON = "SELECT *, 9 AS field_count FROM resellers"

EXPORT_CSV = "SELECT CASE WHEN COLUMNS(*) <> '' THEN COLUMNS(*) END FROM products"

PUBLISH_SCHEMA = f"SELECT * EXCLUDE (empty_cells, text_chars) FROM {_COLUMN_STATS}"

SCAN_TABLE = "SELECT * FROM sales_targets"

EXPORT_SCHEMA = f"""
SELECT table_name, unnest(['parquet', 'json', 'csv']) AS file_format, row_count,
    count(*)::INT AS column_count, sum(empty_cells)::BIGINT AS empty_cells,
    sum(text_chars)::BIGINT AS text_chars
FROM {_COLUMN_STATS} GROUP BY table_name, row_count"""

DATABASE_TABLE_COPY = """
SELECT employee_id, target_amount, target_month, 2 * count(*) AS copies
FROM sales_targets GROUP BY ALL"""
