"""Territory sales reports by master calendar period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    get,
    grouping_id,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
    year,
)

from salesmart.functions import periods
from salesmart.functions.columns import (
    count_or_zero,
    to_money,
    to_money_or_zero,
    sum_money,
)
from salesmart.operators.calendar import DATE_COLUMN, date_bounds, date_spine
from salesmart.operators.joins import lookup
from salesmart.runtime import materialize

TERRITORY_KEY = "sales_territory_key"

# Hierarchy columns from the top down, and rollup level names indexed by grouping depth.
_HIERARCHY = ["territory_group", "country", TERRITORY_KEY]
_LEVELS = ["total", "group", "country", "territory"]

# Maps each grain to the functions that label a date's period and its prior period.
_GRAINS = {
    "week": (periods.week_name, periods.prior_week),
    "month": (periods.month_name, periods.prior_month),
    "quarter": (periods.quarter_name, periods.prior_quarter),
}


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(TERRITORY_KEY, col("order_date").alias(DATE_COLUMN)).agg(
        count("*").alias("line_count"), F.sum("sales_amount").alias("day_sales")
    )


def daily_territory_sales(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Return sales per territory and calendar day, with rolling 28-day and year-to-date totals."""
    daily_sales = materialize(_aggregate_daily_sales(lines), "daily-sales")
    bounds = (
        date_bounds(daily_sales, DATE_COLUMN)
        .select(struct("start_date", "end_date"))
        .scalar()
    )
    date_ranges = (
        territories.select(TERRITORY_KEY).distinct().withColumn("bounds", bounds)
    )
    daily_window = Window.partitionBy(TERRITORY_KEY).orderBy(DATE_COLUMN)
    ytd_window = Window.partitionBy(TERRITORY_KEY, year(DATE_COLUMN)).orderBy(
        DATE_COLUMN
    )
    return (
        date_spine(date_ranges.select(TERRITORY_KEY, "bounds.*"))
        .join(daily_sales, [TERRITORY_KEY, DATE_COLUMN], "left")
        .select(
            TERRITORY_KEY,
            DATE_COLUMN,
            periods.is_weekend(DATE_COLUMN).alias("weekend"),
            count_or_zero("line_count").alias("line_count"),
            to_money_or_zero("day_sales").alias("day_sales"),
        )
        .withColumn(
            "sales_28_days",
            to_money(F.sum("day_sales").over(daily_window.rowsBetween(-27, 0))),
        )
        .withColumn("ytd_sales", to_money(F.sum("day_sales").over(ytd_window)))
    )


def period_sales_comparison(lines: DataFrame) -> DataFrame:
    """Compare weekly, monthly and quarterly sales with the prior period and a year earlier."""
    period_labels = [
        struct(
            lit(grain).alias("grain"),
            name_fn(DATE_COLUMN).alias("period_name"),
            prior_fn(DATE_COLUMN).alias("prior_name"),
            name_fn(DATE_COLUMN, years_back=1).alias("corresponding_name"),
        )
        for grain, (name_fn, prior_fn) in _GRAINS.items()
    ]
    totals = (
        _aggregate_daily_sales(lines)
        .select(TERRITORY_KEY, "day_sales", inline(array(*period_labels)))
        .groupBy(
            TERRITORY_KEY, "grain", "period_name", "prior_name", "corresponding_name"
        )
        .agg(sum_money("day_sales").alias("total_sales"))
    )
    totals = materialize(totals, "period-sales").dropna(
        subset=[TERRITORY_KEY, "period_name"]
    )

    comparison = totals
    for prefix in ("prior", "corresponding"):
        join_keys = [TERRITORY_KEY, "grain", f"{prefix}_name"]
        sales = totals.select(TERRITORY_KEY, "grain", "period_name", "total_sales")
        comparison = comparison.join(
            sales.toDF(*join_keys, f"{prefix}_sales"), join_keys, "left"
        )
    return comparison.select(
        TERRITORY_KEY,
        "grain",
        "period_name",
        "total_sales",
        "prior_name",
        "prior_sales",
        "corresponding_name",
        "corresponding_sales",
    )


def _count_first_occurrences(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Count order and reseller ``ids`` per quarter, territory and ``new_from``.

    ``new_from`` is the shallowest hierarchy depth at which an ID has not already been counted for
    another territory. This turns distinct counts into sums and avoids duplicating lines for every
    rollup level. Each window partition has at most one row per territory.
    """
    unpivot_expr = "stack(2, 'order', sales_order_number, sales_amount, 'reseller', reseller_key, NULL)"
    ids = (
        lines.withColumn("quarter", trunc("order_date", "quarter"))
        .selectExpr("quarter", TERRITORY_KEY, f"{unpivot_expr} AS (kind, id, sales)")
        .groupBy("quarter", TERRITORY_KEY, "kind", "id")
        .agg(F.sum("sales").alias("sales"))
    )
    id_window = Window.partitionBy("quarter", "kind", "id").orderBy(*_HIERARCHY)
    previous_territory = col("before")
    first_occurrence_depth = when(previous_territory.isNull(), 0)
    for depth, name in enumerate(_HIERARCHY, start=1):
        first_occurrence_depth = first_occurrence_depth.when(
            ~previous_territory[name].eqNullSafe(col(name)), depth
        )
    return (
        lookup(ids, territories.select(*_HIERARCHY).distinct(), TERRITORY_KEY, "inner")
        .withColumn("before", lag(struct(*_HIERARCHY)).over(id_window))
        .groupBy(
            "quarter", *_HIERARCHY, "kind", first_occurrence_depth.alias("new_from")
        )
        .agg(count("id").alias("ids"), F.sum("sales").alias("sales"))
    )


def territory_sales_rollup(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Roll up quarterly sales, orders and active resellers to every level of the hierarchy."""
    depths = range(len(_LEVELS))
    depth = len(_HIERARCHY) - bit_count(grouping_id())

    def count_distinct_ids(kind: str) -> Column:
        id_count = when(col("kind") == kind, col("ids"))
        counts_by_depth = (
            F.sum(when(col("new_from") <= level, id_count)) for level in depths
        )
        return count_or_zero(get(array(*counts_by_depth), depth))

    grouping_sets = [["quarter", *_HIERARCHY[:level]] for level in depths]
    return (
        _count_first_occurrences(lines, territories)
        .groupingSets(grouping_sets, "quarter", *_HIERARCHY)
        .agg(
            get(lit(_LEVELS), depth).alias("rollup_level"),
            sum_money("sales").alias("total_sales"),
            count_distinct_ids("order").alias("order_count"),
            count_distinct_ids("reseller").alias("reseller_count"),
        )
        .where(col("quarter").isNotNull())
        .select(
            periods.quarter_name("quarter").alias("quarter_name"),
            "rollup_level",
            *_HIERARCHY,
            "total_sales",
            "order_count",
            "reseller_count",
        )
    )
