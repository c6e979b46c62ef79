"""DuckDB reference queries for the jobs in ``sales``."""

from salesmart.plans.common_sql import (
    BANDED_PRODUCTS,
    SALES_LINES,
    amount,
    long_date,
    cast_money,
    month_of,
    summarize_orders_sql,
    total,
    parse_sales_sql,
    whole_number,
)
from salesmart.plans.dimensions_sql import BANDS, MASTER_CALENDAR

UNPARSEABLE_CONDITION = " OR ".join(
    f"({column} IS NOT NULL AND {parse(column)} IS NULL)"
    for column, parse in (
        ("order_date", long_date),
        ("quantity", whole_number),
        ("employee_key", whole_number),
        ("unit_price", amount),
        ("sales_amount", amount),
        ("cost_amount", amount),
    )
)


def validated_lines_sql(raw_table: str, delivery_expr: str = "0") -> str:
    """Return SQL that adds a rejection ``reason`` to each raw line, null if the line is valid."""
    return f"""
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY line) > 1 THEN 'repeated_row'
        WHEN sales_order_number IS NULL THEN 'missing_order_number'
        WHEN {UNPARSEABLE_CONDITION} THEN 'unreadable_value'
        WHEN count(DISTINCT line) OVER (
            PARTITION BY {delivery_expr}, concat(sales_order_number, '.', product_key)) > 1
            THEN 'duplicate_key'
        WHEN product_key NOT IN (SELECT product_key FROM products)
            OR reseller_key NOT IN (SELECT reseller_key FROM resellers)
            OR employee_key NOT IN (SELECT employee_key FROM salespeople)
            OR sales_territory_key NOT IN (SELECT sales_territory_key FROM territories)
            THEN 'unknown_parent'
        END AS reason
    FROM {raw_table} AS line"""


def accepted_lines_sql(raw_table: str, delivery_expr: str = "0") -> str:
    """Return SQL for the typed lines that pass the checks in ``validated_lines_sql``."""
    return parse_sales_sql(
        f"(SELECT * EXCLUDE reason FROM ({validated_lines_sql(raw_table, delivery_expr)}) WHERE reason IS NULL)"
    )


ORGANIZE_SALES_FACT = accepted_lines_sql("reseller_sales")

SALES_QUARANTINE = (
    f"SELECT * FROM ({validated_lines_sql('reseller_sales')}) WHERE reason IS NOT NULL"
)

SALES_RECONCILIATION = f"""
SELECT {month_of("order_date")} AS sales_month, coalesce(reason, 'accepted') AS outcome,
    count(*) AS line_count, {total("sales_amount")} AS total_sales
FROM ({parse_sales_sql(f"({validated_lines_sql('reseller_sales')})")}) GROUP BY 1, 2"""

SALES_ORDERS = summarize_orders_sql(SALES_LINES)

MARGIN_RECONCILIATION = f"""
SELECT sales_order_number,
    {cast_money("sum(sales_amount) - sum(cost_amount)")} AS order_margin,
    {cast_money("sum(margin)")} AS line_margin,
    {cast_money("order_margin - line_margin")} AS margin_gap,
    count(*) - count(sales_amount) AS lines_without_sales,
    count(*) - count(cost_amount) AS lines_without_cost
FROM {SALES_LINES} WHERE sales_order_number IS NOT NULL
GROUP BY sales_order_number HAVING order_margin IS DISTINCT FROM line_margin"""

SALES_STAR_TABLE = f"""
SELECT sales_order_key, order_date, quantity, sales_amount, margin,
    week_name, month_name, quarter_name, cost_break_id, item_class, product_name, category,
    reseller_name, city, salesperson_name, region_name, territory_group
FROM {SALES_LINES}
LEFT JOIN ({MASTER_CALENDAR}) ON calendar_date = order_date
LEFT JOIN {BANDED_PRODUCTS} USING (product_key)
LEFT JOIN {BANDS} USING (cost_break_id)
LEFT JOIN (SELECT DISTINCT * FROM resellers) USING (reseller_key)
LEFT JOIN (SELECT DISTINCT * FROM salespeople) USING (employee_key)
LEFT JOIN (SELECT DISTINCT * FROM territories) USING (sales_territory_key)"""

COMPOSITE_KEY = """
SELECT concat(sales_order_number, '.', product_key) AS sales_order_key, * FROM reseller_sales"""

LINE_MARGIN = f"""
SELECT sales_order_number, product_key, sales_amount, cost_amount, margin FROM {SALES_LINES}"""
