"""DuckDB reference queries for the jobs in ``dimensions``."""

from salesmart.plans.common_sql import (
    BANDED_PRODUCTS,
    SALES_LINES,
    add_cost_and_band_sql,
)

BANDS = """(
    SELECT id::INT AS cost_break_id,
        if(id = 8, 'over 1000', bounds[id] || ' to ' || bounds[id + 1]) AS cost_break,
        CASE WHEN id <= 3 THEN 'Less than 100' WHEN id <= 5 THEN '100 to 500' ELSE 'Over 500' END
            AS price_family,
        CASE WHEN id <= 5 THEN 'Regular' ELSE 'Premium' END AS item_class
    FROM (SELECT unnest(range(1, 9)) AS id, [0, 25, 50, 100, 300, 500, 750, 1000] AS bounds))"""

DATE_BOUNDS = f"""
SELECT make_date(min(year(order_date)), 1, 1) AS start_date,
    make_date(max(year(order_date)), 12, 31) AS end_date
FROM {SALES_LINES}"""

_DAYS = f"""(
    SELECT start_date + unnest(range(end_date - start_date + 1))::INT AS d FROM ({DATE_BOUNDS}))"""

_CURRENT_PERIOD_COLUMNS = """
    dayofyear(d)::INT AS day_number, strftime(d, '%a') AS day_of_week, isodow(d) > 5 AS weekend,
    week(d)::INT AS week_number, printf('Week %d-%d', week(d), year(d)) AS week_name,
    month(d)::INT AS month_number, strftime(d, '%b-%Y') AS month_name,
    printf('Q%d', quarter(d)) AS quarter_label,
    printf('Q%d-%d', quarter(d), year(d)) AS quarter_name"""

_PRIOR_PERIOD_COLUMNS = """
    if(week(d) = 1, printf('Week 52-%d', year(d) - 1), printf('Week %d-%d', week(d) - 1, year(d)))
        AS prior_week,
    strftime(d - day(d)::INT, '%b-%Y') AS prior_month,
    if(quarter(d) = 1, printf('Q4-%d', year(d) - 1), printf('Q%d-%d', quarter(d) - 1, year(d)))
        AS prior_quarter"""

_YEAR_AGO_COLUMNS = """
    printf('Week %d-%d', week(d), year(d) - 1) AS corresponding_week,
    printf('%s-%d', strftime(d, '%b'), year(d) - 1) AS corresponding_month,
    printf('Q%d-%d', quarter(d), year(d) - 1) AS corresponding_quarter"""

DATE_SPINE = f"SELECT d AS calendar_date FROM {_DAYS}"
CALENDAR_ATTRIBUTES = (
    f"SELECT d AS calendar_date, {_CURRENT_PERIOD_COLUMNS} FROM {_DAYS}"
)
CALENDAR_PRIOR_PERIODS = (
    f"SELECT d AS calendar_date, {_PRIOR_PERIOD_COLUMNS} FROM {_DAYS}"
)
CALENDAR_CORRESPONDING_PERIODS = (
    f"SELECT d AS calendar_date, {_YEAR_AGO_COLUMNS} FROM {_DAYS}"
)
MASTER_CALENDAR = f"SELECT d AS calendar_date, {_CURRENT_PERIOD_COLUMNS}, {_PRIOR_PERIOD_COLUMNS}, {_YEAR_AGO_COLUMNS} FROM {_DAYS}"

ASSIGN_COST_BREAK = (
    f"SELECT * EXCLUDE cost_value FROM ({add_cost_and_band_sql('products')})"
)

PRODUCT_COST_BANDS = f"""
SELECT product_key, product_name, standard_cost, cost_value, cost_break_id,
    cost_break, price_family, item_class
FROM {BANDED_PRODUCTS} LEFT JOIN {BANDS} USING (cost_break_id)"""

COST_BREAK_DIMENSION = f"""
SELECT cost_break_id, cost_break, price_family, item_class, count(product_key) AS product_count,
    min(cost_value) AS lowest_cost, max(cost_value) AS highest_cost
FROM {BANDS} LEFT JOIN {BANDED_PRODUCTS} USING (cost_break_id) GROUP BY ALL"""
