"""DuckDB reference queries for the jobs in ``targets``."""

from salesmart.plans.common_sql import (
    SALES_LINES,
    ORDERS,
    SALESPEOPLE,
    TARGETS,
    cast_money,
    month_of,
    total,
    whole_number,
)


def monthly_sales_sql(orders_table: str) -> str:
    """Return SQL that aggregates an orders table by employee id and month."""
    return f"""
    SELECT employee_id, {month_of("order_date")} AS sales_month, count(*) AS order_count,
        {cast_money("sum(total_sales)")} AS total_sales,
        {cast_money("sum(total_sales - total_cost)")} AS total_margin
    FROM {orders_table} JOIN {SALESPEOPLE} USING (employee_key) GROUP BY 1, 2"""


def _matched_targets_sql(orders_table: str) -> str:
    return f"""(
    SELECT t.*, order_count, total_sales, total_margin,
        CASE WHEN order_count > 0 THEN (coalesce(total_sales, 0) > target_amount) IS TRUE END
            AS exceeds_target
    FROM {TARGETS} t
    LEFT JOIN ({monthly_sales_sql(orders_table)}) m
        ON t.employee_id = m.employee_id AND target_month = sales_month)"""


def attainment_sql(orders_table: str) -> str:
    """Return SQL that computes attainment for all targets from an orders table."""
    return f"""
    SELECT employee_id, target_month, target_amount, coalesce(total_sales, 0) AS total_sales,
        coalesce(total_margin, 0) AS total_margin, exceeds_target IS TRUE AS exceeds_target
    FROM {_matched_targets_sql(orders_table)}"""


TARGET_ATTAINMENT = attainment_sql(ORDERS)

JOIN_SALESPERSON = f"SELECT * FROM {ORDERS} JOIN {SALESPEOPLE} USING (employee_key)"

MONTHLY_SALES = monthly_sales_sql(ORDERS)

UPDATE_FROM = f"SELECT * EXCLUDE (order_count, exceeds_target) FROM {_matched_targets_sql(ORDERS)}"

FLAG_EXCEEDS_TARGET = f"SELECT * FROM {_matched_targets_sql(ORDERS)}"

FILL_DEFAULTS = f"""
SELECT * REPLACE (
    coalesce(order_count, 0) AS order_count, coalesce(total_sales, 0) AS total_sales,
    coalesce(total_margin, 0) AS total_margin, exceeds_target IS TRUE AS exceeds_target)
FROM {_matched_targets_sql(ORDERS)}"""

UNATTRIBUTED_SALES = f"""
SELECT sales_month, status, count(*) AS order_count, {total("total_sales")} AS total_sales
FROM (
    SELECT {month_of("order_date")} AS sales_month, total_sales, CASE
        WHEN order_date IS NULL THEN 'no_date'
        WHEN employee_key IS NULL THEN 'no_employee'
        WHEN NOT EXISTS (FROM {SALESPEOPLE} p WHERE p.employee_key = o.employee_key)
            THEN 'unknown_employee'
        WHEN NOT EXISTS (
            FROM {SALESPEOPLE} p JOIN {TARGETS} USING (employee_id)
            WHERE p.employee_key = o.employee_key AND target_month = {month_of("o.order_date")})
            THEN 'no_target'
        ELSE 'attributed' END AS status
    FROM {ORDERS} o)
GROUP BY ALL"""

_LINES_AS_ORDERS = f"""(
    SELECT order_date, {whole_number("employee_key")} AS employee_key,
        sales_amount AS total_sales, cost_amount AS total_cost
    FROM {SALES_LINES} WHERE sales_order_number IS NOT NULL)"""

DISPUTED_TARGETS = f"""
SELECT whole.* EXCLUDE total_margin, own.total_sales AS own_sales,
    own.exceeds_target AS own_exceeds_target
FROM ({TARGET_ATTAINMENT}) whole
JOIN (SELECT DISTINCT * FROM ({attainment_sql(_LINES_AS_ORDERS)})) own
    ON whole.employee_id = own.employee_id AND whole.target_month = own.target_month
    AND whole.target_amount IS NOT DISTINCT FROM own.target_amount
WHERE whole.total_sales <> own.total_sales OR whole.exceeds_target <> own.exceeds_target"""

YEAR_TO_DATE_ATTAINMENT = f"""
WITH counted AS (
    SELECT * FROM ({TARGET_ATTAINMENT})
    WHERE employee_id IS NOT NULL AND target_amount IS NOT NULL AND day(target_month) = 1
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, target_month ORDER BY target_amount DESC) = 1
), runs AS (
    SELECT *, year(target_month) * 12 + month(target_month)
        - row_number() OVER (PARTITION BY employee_id, exceeds_target ORDER BY target_month) AS run
    FROM counted
)
SELECT employee_id, target_month, target_amount, total_sales,
    {cast_money("sum(target_amount) OVER this_year")} AS ytd_target,
    {cast_money("sum(total_sales) OVER this_year")} AS ytd_sales,
    ytd_sales > ytd_target AS ytd_exceeds,
    if(exceeds_target, row_number() OVER this_run, 0)::INT AS streak_months
FROM runs
WINDOW this_year AS (PARTITION BY employee_id, year(target_month) ORDER BY target_month),
    this_run AS (PARTITION BY employee_id, exceeds_target, run ORDER BY target_month)"""

SALESPERSON_LEADERBOARD = f"""
SELECT quarter_name, employee_id,
    (rank() OVER (PARTITION BY quarter_name ORDER BY total_sales DESC))::INT AS sales_rank,
    order_count, total_sales, total_margin
FROM (
    SELECT printf('Q%d-%d', quarter(sales_month), year(sales_month)) AS quarter_name, employee_id,
        sum(order_count)::BIGINT AS order_count, {total("total_sales")} AS total_sales,
        {total("total_margin")} AS total_margin
    FROM ({MONTHLY_SALES}) WHERE employee_id IS NOT NULL AND sales_month IS NOT NULL GROUP BY 1, 2)
QUALIFY sales_rank <= 10"""

TERRITORY_TARGET_ATTAINMENT = f"""
WITH covered AS (
    SELECT DISTINCT employee_id, sales_territory_key
    FROM salespeople JOIN salesperson_territories USING (employee_key)
    WHERE sales_territory_key IS NOT NULL
), sold AS (
    SELECT employee_id, {month_of("order_date")} AS target_month, count(*) AS lines,
        {total("sales_amount")} AS sales
    FROM {SALES_LINES} JOIN covered USING (sales_territory_key) GROUP BY 1, 2
)
SELECT employee_id, target_month, target_amount,
    (SELECT count(*) FROM covered c WHERE c.employee_id = t.employee_id) AS territory_count,
    coalesce(lines, 0) AS line_count, coalesce(sales, 0) AS territory_sales,
    (sales > target_amount) IS TRUE AS exceeds_target
FROM {TARGETS} t LEFT JOIN sold USING (employee_id, target_month)"""

OUT_OF_TERRITORY_SALES = f"""
SELECT employee_key, sales_territory_key, count(*) AS line_count,
    {total("sales_amount")} AS total_sales,
    min(order_date) AS first_date, max(order_date) AS last_date
FROM {SALES_LINES}
SEMI JOIN salespeople USING (employee_key)
SEMI JOIN territories USING (sales_territory_key)
ANTI JOIN salesperson_territories USING (employee_key, sales_territory_key)
GROUP BY 1, 2"""
