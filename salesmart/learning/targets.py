"""Predict from past attainment how likely each salesperson is to exceed their future targets."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    month,
    months_between,
    tanh,
    when,
)

from salesmart.functions.columns import sum_columns
from salesmart.operators.joins import lookup
from salesmart.reports.people import highest_monthly_targets
from salesmart.runtime import materialize

REGULARIZATION = 0.001
# Round model weights to this many decimals to remove noise caused by task completion order.
WEIGHT_DECIMALS = 5


def _with_features(targets: DataFrame, cutoff: date, trend_months: int) -> DataFrame:
    """Add a ``features`` column, using leave-one-out employee statistics for past months."""
    is_past = col("target_month") < cutoff
    history = targets.where(is_past)
    employee_stats = history.groupBy("employee_id").agg(
        count("*").alias("months"),
        F.sum("total_sales").alias("sales"),
        count_if("exceeds_target").alias("hits"),
    )
    season = month("target_month").alias("season")
    seasonal_means = history.groupBy(season).agg(
        avg("total_sales").alias("season_sales")
    )

    def leave_one_out(total_column: str, row_value: Column) -> Column:
        return (
            coalesce(total_column, lit(0)) - when(is_past, row_value).otherwise(0)
        ).cast("double")

    def clipped_log1p(value: Column) -> Column:
        return log1p(greatest(value.cast("double"), lit(0.0)))

    # Smooth with one average month as a prior, so employees with no history still get features.
    global_mean = coalesce(history.agg(avg("total_sales")).scalar(), lit(0))
    month_count = leave_one_out("months", lit(1)) + 1
    mean_sales = (
        leave_one_out("sales", col("total_sales")) + global_mean
    ) / month_count
    hit_rate = (
        leave_one_out("hits", col("exceeds_target").cast("int")) + 0.5
    ) / month_count
    trend = tanh(months_between("target_month", lit(cutoff)) / trend_months)
    features = array(
        clipped_log1p(col("target_amount")),
        (col("target_amount") <= 0).cast("double"),
        clipped_log1p(mean_sales),
        hit_rate,
        clipped_log1p(coalesce("season_sales", global_mean)),
        trend,
    )
    return (
        targets.select("*", season)
        .transform(lookup, seasonal_means, "season")
        .transform(lookup, employee_stats, "employee_id")
        .select(*targets.columns, features.alias("features"))
    )


def _fit_logistic_regression(history: DataFrame) -> Column:
    """Fit the model and return the hit probability as a column expression over ``features``."""
    row_count, hit_count = history.agg(count("*"), count_if("exceeds_target")).first()
    if hit_count in (0, row_count):
        return lit((hit_count + 1) / (row_count + 2))
    training_df = history.select(
        array_to_vector(col("features")).alias("features"),
        col("exceeds_target").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, maxIter=50).fit(training_df)
    intercept, *weights = (
        round(w, WEIGHT_DECIMALS) for w in (model.intercept, *model.coefficients)
    )
    weighted_sum = sum_columns(
        col("features")[i] * float(weight) for i, weight in enumerate(weights)
    )
    return 1 / (1 + exp(-(weighted_sum + intercept)))


def predict_target_hits(
    attainment: DataFrame, cutoff: date, trend_months: int = 60
) -> DataFrame:
    """Predict ``hit_probability`` for each employee's highest monthly target from the cutoff on.

    Uses logistic regression on the target amount, the employee's history and seasonality. The trend
    feature saturates about ``trend_months`` from the cutoff, so a mistyped year cannot dominate.
    """
    targets = materialize(highest_monthly_targets(attainment), "monthly-targets")
    features_df = materialize(
        _with_features(targets, cutoff, trend_months), "target-features"
    )
    is_past = col("target_month") < cutoff
    return features_df.where(~is_past).select(
        "employee_id",
        "target_month",
        "target_amount",
        col("exceeds_target").alias("exceeded"),
        _fit_logistic_regression(features_df.where(is_past)).alias("hit_probability"),
    )
