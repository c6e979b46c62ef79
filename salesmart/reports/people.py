"""Salesperson reports: target attainment, rankings and territory coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    lag,
    lit,
    month,
    rank,
    struct,
    trunc,
    when,
    year,
)

from salesmart.functions.columns import (
    count_or_zero,
    to_money,
    to_money_or_zero,
    sum_money,
)
from salesmart.functions.periods import quarter_name
from salesmart.operators.joins import flag_key_in, lookup, with_key_in, without_key_in
from salesmart.operators.orders import ORDER_KEY, combine_orders, summarize_orders
from salesmart.operators.targets import (
    TARGET_KEY,
    get_employee_id_lookup,
    aggregate_sales_by_key_and_month,
    compute_target_attainment,
)
from salesmart.runtime import materialize


def unattributed_sales(
    orders: DataFrame, salespeople: DataFrame, targets: DataFrame
) -> DataFrame:
    """Aggregate orders and sales by month and attribution status.

    The status is ``attributed``, or the reason the sales do not count towards any target.
    """
    monthly_sales = aggregate_sales_by_key_and_month(orders)
    employee_ids = get_employee_id_lookup(salespeople)
    target_months = lookup(
        employee_ids, targets.select(*TARGET_KEY).distinct(), "employee_id", "inner"
    )
    target_months = target_months.withColumnRenamed("target_month", "sales_month")
    status = (
        when(col("sales_month").isNull(), "no_date")
        .when(col("employee_key").isNull(), "no_employee")
        .when(~col("known"), "unknown_employee")
        .when(~col("targeted"), "no_target")
        .otherwise("attributed")
    )
    return (
        monthly_sales.transform(flag_key_in, employee_ids, "employee_key", "known")
        .transform(
            flag_key_in, target_months, ["employee_key", "sales_month"], "targeted"
        )
        .groupBy("sales_month", status.alias("status"))
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_money("total_sales").alias("total_sales"),
        )
    )


def disputed_targets(
    targets: DataFrame, lines: DataFrame, salespeople: DataFrame
) -> DataFrame:
    """Return the targets whose results differ between order-level and line-level attribution.

    Standard attainment credits a whole order to its lowest employee key and earliest date.
    ``own_sales`` and ``own_exceeds_target`` instead credit each line to its own employee and date.
    """
    split_key = struct(
        ORDER_KEY, "employee_key", trunc("order_date", "month").alias("month")
    )
    order_lines = lines.where(col(ORDER_KEY).isNotNull())
    order_splits = materialize(
        summarize_orders(order_lines.withColumn(ORDER_KEY, split_key)), "order-shares"
    )
    orders = combine_orders(
        order_splits.withColumn(ORDER_KEY, col(ORDER_KEY)[ORDER_KEY])
    )

    renames = {"total_sales": "own_sales", "exceeds_target": "own_exceeds_target"}
    line_attainment = compute_target_attainment(
        targets, order_splits, salespeople
    ).withColumnsRenamed(renames)
    return (
        compute_target_attainment(line_attainment, orders, salespeople)
        .where("total_sales != own_sales OR exceeds_target != own_exceeds_target")
        .select(*TARGET_KEY, "target_amount", *renames, *renames.values())
    )


def highest_monthly_targets(attainment: DataFrame) -> DataFrame:
    """Return the highest target per employee and month, with its sales and ``exceeds_target``.

    Only targets dated on the first of the month are included.
    """
    return (
        attainment.dropna(subset=["employee_id", "target_amount"])
        .where(dayofmonth("target_month") == 1)
        .groupBy(*TARGET_KEY)
        .agg(
            F.max("target_amount").alias("target_amount"),
            F.max("total_sales").alias("total_sales"),
            bool_and("exceeds_target").alias("exceeds_target"),
        )
    )


def year_to_date_attainment(attainment: DataFrame) -> DataFrame:
    """Compute year-to-date targets and sales, and the streak of consecutive months above target.

    The window functions process only one row per employee and month.
    """
    month_index = year("target_month") * 12 + month("target_month")
    employee_window = Window.partitionBy("employee_id").orderBy("target_month")
    ytd_window = Window.partitionBy("employee_id", year("target_month")).orderBy(
        "target_month"
    )
    continues_streak = (
        lag(when(col("exceeds_target"), month_index)).over(employee_window)
        == month_index - 1
    )
    streak = when(
        col("exceeds_target"),
        month_index - F.max("run_start").over(employee_window) + 1,
    )
    return (
        highest_monthly_targets(attainment)
        .withColumn("run_start", when(continues_streak, None).otherwise(month_index))
        .withColumn("streak_months", streak.otherwise(0))
        .withColumn("ytd_target", to_money(F.sum("target_amount").over(ytd_window)))
        .withColumn("ytd_sales", to_money(F.sum("total_sales").over(ytd_window)))
        .select(
            *TARGET_KEY,
            "target_amount",
            "total_sales",
            "ytd_target",
            "ytd_sales",
            (col("ytd_sales") > col("ytd_target")).alias("ytd_exceeds"),
            "streak_months",
        )
    )


def leaderboard(monthly_sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top salespeople by sales for each quarter. Ties share a rank and are all kept.

    Spark applies the rank limit within each partition before shuffling by quarter.
    """
    rank_window = Window.partitionBy("quarter_name").orderBy(desc("total_sales"))
    return (
        monthly_sales.dropna(subset=["employee_id", "sales_month"])
        .groupBy(quarter_name("sales_month").alias("quarter_name"), "employee_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            sum_money("total_sales").alias("total_sales"),
            sum_money("total_margin").alias("total_margin"),
        )
        .withColumn("sales_rank", rank().over(rank_window))
        .where(col("sales_rank") <= top_n)
        .select(
            "quarter_name",
            "employee_id",
            "sales_rank",
            "order_count",
            "total_sales",
            "total_margin",
        )
    )


def territory_target_attainment(
    targets: DataFrame, lines: DataFrame, salespeople: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compare each target with that month's total sales in the employee's assigned territories."""
    territory_key = "sales_territory_key"
    employee_ids = salespeople.select("employee_key", "employee_id").distinct()
    employee_territories = (
        lookup(assignments, employee_ids, "employee_key", "inner")
        .select("employee_id", territory_key)
        .dropna()
        .distinct()
    )
    territory_sales = lines.groupBy(
        territory_key, trunc("order_date", "month").alias("target_month")
    ).agg(count("*").alias("line_count"), F.sum("sales_amount").alias("sales"))
    attributed_sales = (
        lookup(employee_territories, territory_sales, territory_key, "inner")
        .groupBy(*TARGET_KEY)
        .agg(F.sum("line_count").alias("line_count"), sum_money("sales").alias("sales"))
    )
    territory_counts = employee_territories.groupBy("employee_id").agg(
        count("*").alias("territory_count")
    )
    return lookup(
        lookup(targets, territory_counts, "employee_id"), attributed_sales, TARGET_KEY
    ).select(
        *TARGET_KEY,
        "target_amount",
        count_or_zero("territory_count").alias("territory_count"),
        count_or_zero("line_count").alias("line_count"),
        to_money_or_zero("sales").alias("territory_sales"),
        coalesce(col("sales") > col("target_amount"), lit(False)).alias(
            "exceeds_target"
        ),
    )


def out_of_territory_sales(
    lines: DataFrame,
    salespeople: DataFrame,
    territories: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Aggregate sales by known salespeople in known territories that are not assigned to them."""
    assignment_keys = ["employee_key", "sales_territory_key"]
    return (
        lines.groupBy(*assignment_keys)
        .agg(
            count("*").alias("line_count"),
            sum_money("sales_amount").alias("total_sales"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .transform(without_key_in, assignments, assignment_keys)
        .transform(with_key_in, salespeople, "employee_key")
        .transform(with_key_in, territories, "sales_territory_key")
    )
