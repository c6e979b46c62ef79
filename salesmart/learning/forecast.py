"""Forecast monthly sales per territory as a basis for setting targets.

The forecast is top-down. A single territory's monthly sales are too noisy to estimate seasonality,
so seasonality and growth are fitted on all territories combined and allocated by historical share.
The forecast estimates the median, so a target based on it is exceeded as often as it is missed.
"""

import json
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    map_from_entries,
    months_between,
    posexplode,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from salesmart.functions.columns import to_money_or_zero, sum_money
from salesmart.operators.joins import with_key_in
from salesmart.runtime import materialize

TERRITORY_KEY = "sales_territory_key"
_FIT_ITERATIONS = 50


def seasonal_forecast(history: dict[int, float], horizon: int) -> list[float]:
    """Forecast totals for month offsets 0 to ``horizon`` - 1 from those at negative offsets.

    Each month with positive sales is modelled as a yearly level times a seasonal factor. Growth is
    the ratio of consecutive levels. Years are weighted by sales, so a few mistyped dates have
    little effect, however far in the past they are.
    """
    observations = sorted(
        (month, total) for month, total in history.items() if total > 0
    )
    if not observations:
        return [0.0] * horizon
    months, totals = map(np.array, zip(*observations))
    years, year_idx = np.unique(months // 12, return_inverse=True)
    seasons, season_idx = np.unique(months % 12, return_inverse=True)
    year_totals = np.bincount(year_idx, totals)
    factors = np.ones(12)
    for _ in range(_FIT_ITERATIONS):
        levels = year_totals / np.bincount(year_idx, factors[months % 12])
        factors[seasons] = np.bincount(season_idx, totals) / np.bincount(
            season_idx, levels[year_idx]
        )

    weights = np.minimum(year_totals[:-1], year_totals[1:]) * (np.diff(years) == 1)
    normalizer = max(weights.sum(), year_totals.max())
    growth = np.exp(weights @ np.diff(np.log(levels)) / normalizer)
    future_months = np.arange(horizon)
    return (
        levels[-1] * growth ** (future_months // 12 + 1) * factors[future_months % 12]
    ).tolist()


def _compute_territory_stats(
    history: DataFrame, monthly_totals: dict[int, float]
) -> DataFrame:
    """Compute each territory's ``share`` of total sales, ``last_year`` sales and ``noise``.

    ``noise`` is the variance of monthly sales around the expected share, per unit of sales.
    """
    sales_by_month = map_from_entries(collect_list(struct("month", "sales")))
    stats = history.groupBy(TERRITORY_KEY).agg(
        sales_by_month.alias("by_month"),
        greatest(F.sum("sales"), lit(0)).alias("sales"),
        F.sum(when(col("month") >= -12, col("sales"))).alias("last_year"),
    )
    share = try_divide(col("sales").cast("double"), stats.agg(F.sum("sales")).scalar())

    def add_squared_residual(acc: Column, month_total: Column) -> Column:
        actual = coalesce(
            try_element_at("by_month", month_total[0].cast("int")), lit(0)
        )
        return acc + (actual - col("share") * month_total[1]) ** 2

    totals_array = from_json(
        lit(json.dumps(sorted(monthly_totals.items()))), "array<array<double>>"
    )
    noise = try_divide(aggregate(totals_array, lit(0.0), add_squared_residual), "sales")
    return (
        stats.withColumn("share", share)
        .withColumn("noise", noise)
        .drop("by_month", "sales")
    )


def forecast_sales(
    sales_lines: DataFrame, territories: DataFrame, cutoff: date, horizon: int = 6
) -> DataFrame:
    """Return actual, baseline and forecast sales per territory and month, starting at the cutoff.

    The baseline is the monthly mean over the 12 months before the cutoff month.
    """
    first_month = trunc(lit(cutoff), "month")
    month, sales = col("month"), col("sales")
    month_offset = months_between(trunc("order_date", "month"), first_month).cast("int")
    monthly_sales = sales_lines.groupBy(TERRITORY_KEY, month_offset.alias("month")).agg(
        sum_money("sales_amount").alias("sales")
    )
    monthly_sales = materialize(
        with_key_in(monthly_sales, territories, TERRITORY_KEY), "territory-months"
    )
    history = monthly_sales.where(month < 0)

    # Safe to collect: there is only one row per calendar month of history.
    monthly_totals = dict(
        history.groupBy("month").agg(F.sum("sales").cast("double")).collect()
    )
    forecast_totals = posexplode(lit(seasonal_forecast(monthly_totals, horizon))).alias(
        "month", "total"
    )
    # A few large orders skew the mean above the median. Correct for this with the approximate
    # median-to-mean ratio of a gamma distribution.
    mean = col("share") * col("total")
    median = mean * try_divide(mean, mean + col("noise") / 3)
    return (
        territories.select(TERRITORY_KEY)
        .distinct()
        .join(_compute_territory_stats(history, monthly_totals), TERRITORY_KEY, "left")
        .select("*", forecast_totals)
        .join(monthly_sales, [TERRITORY_KEY, "month"], "left")
        .select(
            TERRITORY_KEY,
            add_months(first_month, month).alias("sales_month"),
            to_money_or_zero(sales).alias("actual_sales"),
            (to_money_or_zero("last_year").cast("double") / 12).alias("baseline_sales"),
            coalesce(median, lit(0.0)).alias("forecast_sales"),
        )
    )
