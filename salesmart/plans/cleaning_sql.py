"""DuckDB reference queries for the jobs in ``cleaning``."""

from salesmart.plans.common_sql import (
    MISSING_TOKENS,
    amount,
    bare_cost,
    long_date,
    whole_number,
)

_CHECKED_COLUMNS = (
    ("reseller_sales", "order_date", long_date),
    ("reseller_sales", "quantity", whole_number),
    ("reseller_sales", "employee_key", whole_number),
    ("reseller_sales", "unit_price", amount),
    ("reseller_sales", "sales_amount", amount),
    ("reseller_sales", "cost_amount", amount),
    ("sales_targets", "target_month", long_date),
    ("sales_targets", "target_amount", amount),
    ("products", "standard_cost", bare_cost),
    ("salespeople", "employee_key", whole_number),
)

CONVERSION_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS raw_value,
        count(*) AS row_count
    FROM {table} WHERE {name} IS NOT NULL AND {parser(name)} IS NULL GROUP BY {name}"""
    for table, name, parser in _CHECKED_COLUMNS
)

NORMALIZE_MISSING = f"""
SELECT CASE WHEN COLUMNS(*) NOT IN {MISSING_TOKENS} THEN COLUMNS(*) END,
    len(list_filter([*COLUMNS(*)], lambda cell: cell IN {MISSING_TOKENS}))::INT AS nulled_cells
FROM products"""

LAND_AS_TEXT = """
SELECT change_id::VARCHAR AS change_id, changed_at::VARCHAR AS changed_at,
    entity, change_kind, old_key
FROM change_log"""

PARSE_VERBOSE_DATE = f"""
SELECT * REPLACE ({long_date("target_month")} AS target_month) FROM sales_targets"""

CLEAN_CURRENCY = f"""
SELECT * REPLACE ({amount("target_amount")} AS target_amount) FROM sales_targets"""

EXTRACT_NUMERIC = f"""
SELECT * REPLACE ({bare_cost("standard_cost")} AS standard_cost) FROM products"""

RETYPE_COLUMNS = f"""
SELECT * REPLACE (
    {", ".join(f"{parser(name)} AS {name}" for table, name, parser in _CHECKED_COLUMNS[:6])})
FROM reseller_sales"""

ADD_MISSING_COLUMNS = """
SELECT *, NULL::DECIMAL(19, 4) AS total_sales, NULL::DECIMAL(19, 4) AS total_margin,
    NULL::BOOLEAN AS exceeds_target
FROM sales_targets"""

FILTER_INCOMPLETE = """
SELECT * FROM resellers WHERE latitude IS NULL OR longitude IS NULL OR city_shape IS NULL"""
