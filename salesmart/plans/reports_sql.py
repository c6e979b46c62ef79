"""DuckDB reference queries for the exact (non-approximate) jobs in ``reports``."""

from salesmart.plans.common_sql import (
    BANDED_PRODUCTS,
    SALES_LINES,
    grand_total,
    cast_money,
    month_of,
    total,
)
from salesmart.plans.dimensions_sql import MASTER_CALENDAR, PRODUCT_COST_BANDS
from salesmart.plans.geo_sql import GEOCODE_LOCATIONS

DAILY_TERRITORY_SALES = f"""
SELECT *,
    {cast_money("sum(day_sales) OVER (territory ORDER BY calendar_date ROWS 27 PRECEDING)")}
        AS sales_28_days,
    {cast_money("sum(day_sales) OVER this_year")} AS ytd_sales
FROM (
    SELECT t.sales_territory_key, calendar_date, weekend, count(order_date) AS line_count,
        {total("sales_amount")} AS day_sales
    FROM (SELECT DISTINCT sales_territory_key FROM territories) t
    JOIN ({MASTER_CALENDAR}) ON true
    LEFT JOIN {SALES_LINES} l
        ON l.sales_territory_key = t.sales_territory_key AND order_date = calendar_date
    GROUP BY ALL)
WINDOW territory AS (PARTITION BY sales_territory_key),
    this_year AS (PARTITION BY sales_territory_key, year(calendar_date) ORDER BY calendar_date)"""

_PERIOD_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT sales_territory_key, '{grain}' AS grain, {grain}_name AS period_name,
        {total("sales_amount")} AS total_sales, prior_{grain} AS prior_name,
        corresponding_{grain} AS corresponding_name
    FROM dated GROUP BY ALL""" for grain in ("week", "month", "quarter"))

PERIOD_SALES_COMPARISON = f"""
WITH dated AS (
    SELECT * FROM {SALES_LINES} JOIN ({MASTER_CALENDAR}) ON order_date = calendar_date
    WHERE sales_territory_key IS NOT NULL
), totals AS ({_PERIOD_TOTALS_SQL})
SELECT t.sales_territory_key, t.grain, t.period_name, t.total_sales,
    t.prior_name, p.total_sales AS prior_sales,
    t.corresponding_name, c.total_sales AS corresponding_sales
FROM totals t
LEFT JOIN totals p ON p.sales_territory_key = t.sales_territory_key AND p.period_name = t.prior_name
LEFT JOIN totals c
    ON c.sales_territory_key = t.sales_territory_key AND c.period_name = t.corresponding_name"""

TERRITORY_SALES_ROLLUP = f"""
SELECT printf('Q%d-%d', quarter(order_date), year(order_date)) AS quarter_name,
    CASE grouping(territory_group, country, sales_territory_key)
        WHEN 0 THEN 'territory' WHEN 1 THEN 'country' WHEN 3 THEN 'group' ELSE 'total'
    END AS rollup_level,
    territory_group, country, sales_territory_key, {total("sales_amount")} AS total_sales,
    count(DISTINCT sales_order_number) AS order_count,
    count(DISTINCT reseller_key) AS reseller_count
FROM {SALES_LINES} JOIN (SELECT DISTINCT * FROM territories) USING (sales_territory_key)
WHERE order_date IS NOT NULL
GROUP BY quarter_name, ROLLUP (territory_group, country, sales_territory_key)"""

COST_BAND_MARGIN_ROLLUP = f"""
SELECT CASE grouping(item_class, price_family, cost_break)
        WHEN 0 THEN 'cost_break' WHEN 1 THEN 'price_family' WHEN 3 THEN 'item_class' ELSE 'total'
    END AS rollup_level,
    item_class, price_family, cost_break, count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    {grand_total("sales_amount")} AS total_sales,
    {grand_total("cost_amount")} AS total_cost, {grand_total("margin")} AS total_margin
FROM (
    SELECT l.*, coalesce(item_class, 'Unbanded') AS item_class,
        coalesce(price_family, 'Unbanded') AS price_family,
        coalesce(cost_break, 'Unbanded') AS cost_break
    FROM {SALES_LINES} l LEFT JOIN ({PRODUCT_COST_BANDS}) USING (product_key))
GROUP BY ROLLUP (item_class, price_family, cost_break) HAVING count(*) > 0"""

TOP_PRODUCTS_PER_BAND = f"""
SELECT sales_year, cost_break_id,
    (row_number() OVER (
        PARTITION BY sales_year, cost_break_id ORDER BY total_margin DESC, product_key))::INT
        AS margin_position,
    product_key, product_name, total_sales, total_margin
FROM (
    SELECT year(order_date)::INT AS sales_year, cost_break_id, product_key, product_name,
        {total("sales_amount")} AS total_sales, {total("margin")} AS total_margin
    FROM {SALES_LINES} JOIN {BANDED_PRODUCTS} USING (product_key)
    WHERE order_date IS NOT NULL AND margin IS NOT NULL AND cost_break_id IS NOT NULL GROUP BY ALL)
QUALIFY margin_position <= 5"""

STANDARD_COST_VARIANCE = f"""
SELECT product_key, cost_break_id, count(quantity) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, {total("cost_amount")} AS booked_cost,
    {total("quantity * cost_value")} AS expected_cost,
    {total("cost_amount - quantity * cost_value")} AS cost_variance
FROM {BANDED_PRODUCTS}
LEFT JOIN (FROM {SALES_LINES} WHERE quantity IS NOT NULL AND cost_amount IS NOT NULL) USING (product_key)
WHERE cost_value IS NOT NULL GROUP BY 1, 2"""

PRODUCT_YEAR_OVER_YEAR = f"""
WITH months AS (
    SELECT product_key, {month_of("order_date")} AS sales_month, {total("sales_amount")} AS sales
    FROM {SALES_LINES} SEMI JOIN products USING (product_key) WHERE order_date IS NOT NULL GROUP BY 1, 2
), year_later AS (
    SELECT product_key, (sales_month + INTERVAL 1 YEAR)::DATE AS sales_month, sales AS earlier
    FROM months
)
SELECT product_key, sales_month, coalesce(sales, 0) AS total_sales,
    coalesce(earlier, 0) AS prior_year_sales,
    CASE WHEN earlier > 0 THEN (total_sales - earlier)::DOUBLE / earlier::DOUBLE END AS growth
FROM months FULL JOIN year_later USING (product_key, sales_month)
WHERE sales_month <= (SELECT max(sales_month) FROM months)"""

PRODUCTS_ORDERED_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT sales_order_number, product_key FROM reseller_sales)
    WHERE sales_order_number IS NOT NULL AND product_key IS NOT NULL
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS shared_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT sales_order_number) FROM items)
        / (a.orders * b.orders) AS lift
FROM items a JOIN items b USING (sales_order_number) WHERE a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders HAVING count(*) >= 5"""

RESELLER_PARETO = f"""
SELECT reseller_key, total_sales, row_number() OVER ranking AS sales_position,
    {cast_money("sum(total_sales) OVER ranking")} AS running_sales,
    running_sales::DOUBLE / (sum(total_sales) OVER ())::DOUBLE AS running_share
FROM (
    SELECT reseller_key, {total("sales_amount")} AS total_sales
    FROM {SALES_LINES} SEMI JOIN resellers USING (reseller_key) GROUP BY 1 HAVING total_sales > 0)
WINDOW ranking AS (ORDER BY total_sales DESC, reseller_key)"""

RESELLER_COHORT_RETENTION = f"""
WITH active AS (
    SELECT reseller_key, {month_of("order_date")} AS month, sum(sales_amount) AS sales
    FROM {SALES_LINES} SEMI JOIN resellers USING (reseller_key) WHERE order_date IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT *, unnest(range(1 + date_diff('month', cohort_month, (SELECT max(month) FROM active))))
        AS since
    FROM (SELECT reseller_key, min(month) AS cohort_month FROM active GROUP BY ALL)
)
SELECT cohort_month, since::INT AS months_since, count(*) AS cohort_size,
    count(now.month) AS active_resellers,
    count(now.month) FILTER (since > 0 AND earlier.month IS NULL) AS returned_resellers,
    count(now.month) / count(*) AS retention, {grand_total("now.sales")} AS total_sales
FROM followed f
LEFT JOIN active now
    ON now.reseller_key = f.reseller_key AND date_diff('month', cohort_month, now.month) = since
LEFT JOIN active earlier ON earlier.reseller_key = f.reseller_key
    AND date_diff('month', cohort_month, earlier.month) = since - 1
GROUP BY cohort_month, since"""

CITY_SALES_MAP = f"""
SELECT city, state_province, country_region, g.latitude, g.longitude,
    count(DISTINCT reseller_key) AS reseller_count, count(sales_order_key) AS line_count,
    count(DISTINCT sales_order_number) AS order_count,
    {total("sales_amount")} AS total_sales, {total("margin")} AS total_margin
FROM ({GEOCODE_LOCATIONS}) g
JOIN (SELECT DISTINCT * FROM resellers) USING (city, state_province, country_region)
LEFT JOIN {SALES_LINES} USING (reseller_key)
GROUP BY ALL"""
