"""Reseller reports: Pareto analysis, cohort retention and sales by location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    desc,
    explode,
    first,
    lag,
    lit,
    months_between,
    sequence,
    trunc,
)

from salesmart.functions.columns import (
    count_or_zero,
    sum_money_wide,
    to_money,
    to_money_or_zero,
)
from salesmart.geo.geocoding import geocode_locations
from salesmart.geo.places import count_resellers_by_place
from salesmart.model import PLACE_COLUMNS
from salesmart.operators.joins import lookup, with_key_in
from salesmart.operators.ordering import Ordering
from salesmart.runtime import materialize


def reseller_pareto(lines: DataFrame, resellers: DataFrame) -> DataFrame:
    """Rank resellers with positive sales, highest first, with their running total and share."""
    totals = (
        lines.groupBy("reseller_key")
        .agg(to_money(F.sum("sales_amount")).alias("total_sales"))
        .where(col("total_sales") > 0)
        .transform(with_key_in, resellers, "reseller_key")
    )
    ranking = Ordering([], [desc("total_sales"), "reseller_key"])
    sliced = ranking.slice(totals)
    sum_exprs = {"sales_position": lit(1), "running_sales": col("total_sales")}
    grand_total = sliced.agg(F.sum("total_sales").cast("double")).scalar()
    return ranking.running_sums(sliced, sum_exprs).select(
        "reseller_key",
        "total_sales",
        "sales_position",
        to_money("running_sales").alias("running_sales"),
        (col("running_sales") / grand_total).alias("running_share"),
    )


def reseller_cohort_retention(lines: DataFrame, resellers: DataFrame) -> DataFrame:
    """Compute monthly retention for reseller cohorts, defined by month of first purchase.

    A reseller is active in any month with a purchase, and counts as returned if that purchase
    follows at least one inactive month.
    """
    month = col("month")
    cohort_month = col("cohort_month")
    months_since = col("months_since")
    monthly_sales = (
        lines.groupBy("reseller_key", trunc("order_date", "month").alias("month"))
        .agg(sum_money_wide("sales_amount").alias("sales"))
        .transform(with_key_in, resellers, "reseller_key")
    )
    monthly_sales = materialize(monthly_sales, "reseller-months").where(
        month.isNotNull()
    )
    reseller_window = Window.partitionBy("reseller_key").orderBy("month")
    activity = (
        monthly_sales.withColumn("cohort_month", first("month").over(reseller_window))
        .withColumn(
            "returned", months_between(month, lag("month").over(reseller_window)) > 1
        )
        .groupBy(
            cohort_month,
            months_between(month, cohort_month).cast("int").alias("months_since"),
        )
        .agg(
            count("*").alias("active"),
            count_if("returned").alias("returned"),
            F.sum("sales").alias("sales"),
        )
    )
    cohort_age = months_between(
        monthly_sales.agg(F.max("month")).scalar(), cohort_month
    ).cast("int")
    month_spine = (
        activity.where(months_since == 0)
        .select(cohort_month, col("active").alias("size"), cohort_age.alias("age"))
        .withColumn("months_since", explode(sequence(lit(0), "age")))
    )
    return (
        month_spine.unionByName(activity, allowMissingColumns=True)
        .groupBy(cohort_month, months_since)
        .agg(
            F.max("size").alias("cohort_size"),
            count_or_zero(F.sum("active")).alias("active_resellers"),
            count_or_zero(F.sum("returned")).alias("returned_resellers"),
            (count_or_zero(F.sum("active")) / F.max("size")).alias("retention"),
            sum_money_wide("sales").alias("total_sales"),
        )
    )


def city_sales_map(
    lines: DataFrame, resellers: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return coordinates, reseller, line and order counts, sales and margin per reseller city."""
    order_totals = lines.groupBy("reseller_key", "sales_order_number").agg(
        count("*").alias("line_count"),
        F.sum("sales_amount").alias("sales"),
        F.sum("margin").alias("margin"),
    )
    addresses = resellers.select("reseller_key", *PLACE_COLUMNS).dropna().distinct()
    place_totals = (
        lookup(order_totals, addresses, "reseller_key", "inner")
        .groupBy(*PLACE_COLUMNS)
        .agg(
            F.sum("line_count").alias("line_count"),
            countDistinct("sales_order_number").alias("order_count"),
            F.sum("sales").alias("sales"),
            F.sum("margin").alias("margin"),
        )
    )
    return (
        geocode_locations(count_resellers_by_place(resellers), gazetteer)
        .join(place_totals, PLACE_COLUMNS, "left")
        .select(
            *PLACE_COLUMNS,
            "latitude",
            "longitude",
            "reseller_count",
            count_or_zero("line_count").alias("line_count"),
            count_or_zero("order_count").alias("order_count"),
            to_money_or_zero("sales").alias("total_sales"),
            to_money_or_zero("margin").alias("total_margin"),
        )
    )
