"""Column profiles, approximate distinct counts and quantiles from bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from salesmart.functions.columns import column
from salesmart.functions.parsing import is_missing
from salesmart.operators.joins import with_key_in

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _hll_sketch(name: str) -> Column:
    # Hash the value first, because the sketch ignores empty strings.
    hashed_value = when(column(name).isNotNull(), xxhash64(column(name)))
    return hll_sketch_agg(hashed_value, SKETCH_PRECISION)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: nulls, missing-value tokens, max length and distinct values."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(column(name).isNull()).alias("null_count"),
            count_if(is_missing(name)).alias("token_count"),
            F.max(length(column(name))).alias("max_length"),
            hll_sketch_estimate(_hll_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def build_reseller_sketches(lines: DataFrame, territories: DataFrame) -> DataFrame:
    """Return the line count and an HLL sketch of resellers per known territory and month."""
    return (
        with_key_in(lines, territories, "sales_territory_key")
        .where(col("reseller_key").isNotNull())
        .groupBy(
            "sales_territory_key", trunc("order_date", "month").alias("sales_month")
        )
        .agg(
            count("order_date").alias("line_count"),
            _hll_sketch("reseller_key").alias("resellers"),
        )
        .where(col("line_count") > 0)
    )


def estimate_active_resellers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into distinct reseller estimates per territory and period.

    Periods are months, quarters and years.
    """
    grains = [
        struct(
            lit(grain).alias("grain"), trunc("sales_month", grain).alias("period_start")
        )
        for grain in ("month", "quarter", "year")
    ]
    return (
        sketches.select("*", inline(array(*grains)))
        .groupBy("sales_territory_key", "grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("resellers")).alias("approx_resellers"),
        )
    )


def order_value_quantiles(
    orders: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Return the order count and approximate order value quantiles for each month."""
    order_values = orders.dropna(subset=["order_date", "total_sales"]).select(
        trunc("order_date", "month").alias("sales_month"), "total_sales"
    )
    # The sketch stores doubles, so map each estimate back to the exact amount it represents.
    sales_as_double = col("total_sales").cast("double")
    estimates = order_values.groupBy("sales_month").agg(
        percentile_approx(
            sales_as_double, list(quantiles.values()), QUANTILE_ACCURACY
        ).alias("estimates")
    )
    exact_amounts = (
        F.min(
            when(sales_as_double == col("estimates")[index], col("total_sales"))
        ).alias(name)
        for index, name in enumerate(quantiles)
    )
    # Safe to broadcast: one row per month, and four-digit years span at most 120,000 months.
    joined = order_values.join(broadcast(estimates), "sales_month")
    return joined.groupBy("sales_month").agg(
        count("*").alias("order_count"), *exact_amounts
    )
