"""DuckDB SQL fragments shared by the reference queries.

The queries read the input tables through views of the same name. They favour readability over
performance and share no code with the jobs they verify.
"""

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

MISSING_TOKENS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def amount(text: str) -> str:
    """Return SQL that parses a currency string as a decimal amount."""
    stripped = f"trim(translate({text}, '$,', ''), ' ')"
    return rf"""CASE WHEN regexp_full_match({stripped}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST({stripped} AS DECIMAL(18, 4))::DECIMAL(19, 4) END"""


def bare_cost(text: str) -> str:
    """Return SQL that parses an amount, ignoring everything but digits and decimal points."""
    return amount(f"regexp_replace({text}, '[^0-9.]', '', 'g')")


def whole_number(text: str) -> str:
    """Return SQL that parses a string as an integer."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST({text} AS INT) END"""


def long_date(text: str) -> str:
    """Return SQL that parses a date string with a full month name."""
    return f"""CASE WHEN regexp_full_match({text},
            '([A-Za-z]+, )?(?i:{_MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}')
        THEN try_strptime(regexp_replace({text}, '^[A-Za-z]+, ', ''), '%B %d, %Y')::DATE END"""


def cast_money(value: str) -> str:
    """Return SQL that casts a value to the money type."""
    return f"CAST({value} AS DECIMAL(19, 4))"


def total(value: str) -> str:
    """Return SQL that sums money values, defaulting to 0 if there are none."""
    return cast_money(f"coalesce(sum({value}), 0)")


def grand_total(value: str) -> str:
    """Return SQL like ``total``, with a wider decimal type for full-table sums."""
    return f"CAST(coalesce(sum({value}), 0) AS DECIMAL(38, 4))"


def month_of(date: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def cost_band(cost: str) -> str:
    """Return SQL that maps a cost to its band ID."""
    return f"""CASE WHEN {cost} <= 25 THEN 1 WHEN {cost} <= 50 THEN 2 WHEN {cost} <= 100 THEN 3
        WHEN {cost} <= 300 THEN 4 WHEN {cost} <= 500 THEN 5 WHEN {cost} <= 750 THEN 6
        WHEN {cost} <= 1000 THEN 7 WHEN {cost} > 1000 THEN 8 END"""


def parse_sales_sql(raw_sales: str) -> str:
    """Return SQL that parses raw sales into typed lines with a composite key and margin."""
    return f"""
    SELECT *, {cast_money("sales_amount - cost_amount")} AS margin
    FROM (
        SELECT concat(sales_order_number, '.', product_key) AS sales_order_key, * REPLACE (
            {long_date("order_date")} AS order_date,
            {whole_number("quantity")} AS quantity,
            {amount("unit_price")} AS unit_price,
            {amount("sales_amount")} AS sales_amount,
            {amount("cost_amount")} AS cost_amount)
        FROM {raw_sales})"""


def summarize_orders_sql(lines: str) -> str:
    """Return SQL that aggregates typed sales lines into one row per order."""
    return f"""
    SELECT sales_order_number, min(order_date) AS order_date,
        count(product_key) AS ordered_products,
        min({whole_number("employee_key")}) AS employee_key,
        sum(quantity)::BIGINT AS ordered_quantity,
        {cast_money("sum(unit_price)")} AS total_price,
        {cast_money("sum(sales_amount)")} AS total_sales,
        {cast_money("sum(cost_amount)")} AS total_cost,
        {cast_money("sum(sales_amount) - sum(cost_amount)")} AS total_margin
    FROM {lines} WHERE sales_order_number IS NOT NULL GROUP BY sales_order_number"""


def add_cost_and_band_sql(products: str) -> str:
    """Return SQL that adds ``cost_value`` and ``cost_break_id`` to a products table."""
    return f"""
    SELECT *, {cost_band("cost_value")} AS cost_break_id
    FROM (SELECT *, {bare_cost("standard_cost")} AS cost_value FROM {products})"""


SALES_LINES = f"({parse_sales_sql('reseller_sales')})"
ORDERS = f"({summarize_orders_sql(SALES_LINES)})"
BANDED_PRODUCTS = f"({add_cost_and_band_sql('(SELECT DISTINCT * FROM products)')})"
TARGETS = f"""(
    SELECT employee_id, {amount("target_amount")} AS target_amount,
        {long_date("target_month")} AS target_month
    FROM sales_targets)"""
SALESPEOPLE = f"""(
    SELECT {whole_number("employee_key")} AS employee_key, employee_id
    FROM (SELECT DISTINCT * FROM salespeople))"""
