"""Test approximate aggregates against exact values, and models against holdouts and baselines."""

import shutil
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from salesmart.learning.forecast import forecast_sales, seasonal_forecast
from salesmart.learning.recommendations import suggest_products
from salesmart.model import SALES_COLUMNS
from salesmart.plans import cleaning, learning, reports
from salesmart.plans.common_sql import (
    BANDED_PRODUCTS,
    SALES_LINES,
    ORDERS,
    MISSING_TOKENS,
)
from salesmart.plans.sales import read_typed_lines
from salesmart.plans.targets_sql import YEAR_TO_DATE_ATTAINMENT
from salesmart.sources.inputs import Inputs
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows, run_sql


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


def has_signal(folder: str) -> bool:
    """Return whether the dataset is suitable for checking model accuracy.

    The "awkward" edge-case tables are noise, so they can only validate the output structure.
    """
    return Path(folder).name.startswith("sf")


def test_column_profile(spark, folder):
    profile = {
        row[0]: row[1:]
        for row in cleaning.approx_column_profile(spark, folder).collect()
    }
    assert list(profile) == SALES_COLUMNS
    for name, (*stats, approx_distinct) in profile.items():
        sql = f"""SELECT count(*), count(*) - count({name}), count(*) FILTER ({name} IN {MISSING_TOKENS}),
            max(length({name})), count(DISTINCT {name}) FROM reseller_sales"""
        *expected_stats, exact_distinct = run_sql(folder, sql)[1][0]
        assert stats == expected_stats and approx_distinct == pytest.approx(
            exact_distinct, rel=0.05, abs=2
        )


def test_active_resellers(spark, folder):
    sql = f"""SELECT sales_territory_key, grain, date_trunc(grain, order_date)::DATE, count(*),
            count(DISTINCT reseller_key)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {SALES_LINES})
        SEMI JOIN territories USING (sales_territory_key)
        WHERE order_date IS NOT NULL AND reseller_key IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:4]: row[4] for row in run_sql(folder, sql)[1]}
    approx_counts = {
        row[:4]: row[4]
        for row in reports.approx_active_resellers(spark, folder).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_order_value_quantiles(spark, folder):
    sql = f"""SELECT date_trunc('month', order_date)::DATE, list(total_sales) FROM {ORDERS}
        WHERE order_date IS NOT NULL AND total_sales IS NOT NULL GROUP BY 1"""
    totals_by_month = dict(run_sql(folder, sql)[1])
    result = reports.approx_order_value_quantiles(spark, folder).collect()
    assert {row[0]: row[1] for row in result} == {
        month: len(v) for month, v in totals_by_month.items()
    }
    for month, count, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals_by_month[month]
            assert (
                sum(v <= value for v in totals_by_month[month])
                >= (probability - 0.005) * count
            )
            assert (
                sum(v < value for v in totals_by_month[month])
                <= (probability + 0.005) * count
            )


def test_cost_estimates_outperform_standard_cost_baseline(spark, folder):
    sql = f"""SELECT sales_order_number, product_key, order_date, quantity,
            if(cost_amount IS NULL, 'missing', 'holdout'), cost_amount, quantity * cost_value
        FROM {SALES_LINES} JOIN {BANDED_PRODUCTS} USING (product_key)
        WHERE quantity * cost_value IS NOT NULL AND order_date IS NOT NULL
            AND (cost_amount IS NULL OR year(order_date) >= 2022)"""
    result = learning.estimate_missing_costs(spark, folder).collect()
    assert_same_rows([row[:-1] for row in result], run_sql(folder, sql)[1])
    assert np.isfinite([row.estimated_cost for row in result]).all()
    actual, baseline, predicted = np.array(
        [row[5:] for row in result if row[4] == "holdout"], float
    ).T
    assert (
        not has_signal(folder)
        or abs(predicted - actual).sum() < 0.2 * abs(baseline - actual).sum()
    )


def test_forecast_outperforms_prior_year_mean(spark, folder):
    sql = f"""SELECT sales_territory_key, make_date(2022, m, 1),
            coalesce(
                sum(sales_amount) FILTER (year(order_date) = 2022 AND month(order_date) = m), 0),
            coalesce(sum(sales_amount) FILTER (year(order_date) = 2021), 0) / 12
        FROM (SELECT DISTINCT sales_territory_key, unnest(range(1, 7)) AS m FROM territories)
        LEFT JOIN {SALES_LINES} USING (sales_territory_key) GROUP BY 1, m"""
    result = learning.forecast_territory_sales(spark, folder).collect()
    assert_same_rows([row[:-1] for row in result], run_sql(folder, sql)[1])
    actual, baseline, forecast = np.array([row[2:] for row in result], float).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    if has_signal(folder):
        assert abs(forecast - actual).sum() < 0.9 * abs(baseline - actual).sum()


def test_forecast_on_large_table_trains_on_earliest_year(spark):
    inputs = Inputs(spark, get_data_dir("sf0.1"))
    lines_df = read_typed_lines(inputs)
    full_history, without_2018 = (
        np.array(
            sorted(
                forecast_sales(
                    df, inputs["territories"], learning.TRAIN_TEST_CUTOFF
                ).collect()
            )
        )
        for df in (lines_df, lines_df.where("year(order_date) > 2018"))
    )
    actual, baseline, forecast = full_history[:, 2:].astype(float).T
    assert abs(forecast - actual).sum() <= 0.8 * abs(baseline - actual).sum()
    assert (
        lines_df.count() >= 100_000
        and (full_history[:, -1] != without_2018[:, -1]).any()
    )


def test_seasonal_forecast_extrapolates_seasonality_and_trend():
    history = {
        month: (month % 12 + 1) * 1.1 ** (month // 12) for month in range(-36, 0)
    }
    assert seasonal_forecast(history, 3) == pytest.approx([1, 2, 3])
    assert seasonal_forecast(history | {-24_000: 0.01}, 3) == pytest.approx([1, 2, 3])
    assert seasonal_forecast({-1: 5.0}, 2) == [5, 5] and seasonal_forecast({}, 1) == [0]


def test_target_hits_score_above_misses(spark, folder):
    sql = f"""SELECT employee_id, target_month, target_amount, streak_months > 0
        FROM ({YEAR_TO_DATE_ATTAINMENT}) WHERE year(target_month) >= 2022"""
    result = learning.predict_target_hit(spark, folder).collect()
    assert_same_rows([row[:-1] for row in result], run_sql(folder, sql)[1])
    assert all(0 <= row.hit_probability <= 1 for row in result)
    hit_scores, miss_scores = (
        [r.hit_probability for r in result if r.exceeded == label]
        for label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(hit_scores, miss_scores)).mean() + 1) / 2
    assert not has_signal(folder) or roc_auc >= 0.65


def test_segments_have_low_within_cluster_variance(spark, folder):
    sql = f"""SELECT reseller_key, list(cost_break_id) FROM {SALES_LINES}
        JOIN {BANDED_PRODUCTS} USING (product_key) SEMI JOIN resellers USING (reseller_key)
        WHERE cost_break_id IS NOT NULL GROUP BY 1"""
    bands_by_reseller = dict(run_sql(folder, sql)[1])
    result = learning.segment_resellers(spark, folder).collect()
    assert {row[0]: row[1] for row in result} == {
        key: len(b) for key, b in bands_by_reseller.items()
    }

    features = np.array(
        [
            np.bincount(bands_by_reseller[row[0]], minlength=9)[1:] / row[1]
            for row in result
        ]
    )
    segments = np.array([row.segment_id for row in result])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), segments]
    assert [row.centre_distance for row in result] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_recommendations_outperform_popularity_baseline(spark, folder):
    sql = f"""SELECT DISTINCT year(order_date) >= 2022, reseller_key, product_key FROM {SALES_LINES}
        SEMI JOIN products USING (product_key) SEMI JOIN resellers USING (reseller_key)
        WHERE order_date IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_holdout, reseller, product in run_sql(folder, sql)[1]:
        (holdout if is_holdout else train)[reseller].add(product)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    products = {key for key, in run_sql(folder, "SELECT product_key FROM products")[1]}
    by_popularity = sorted(
        products, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    result = learning.recommend_products(spark, folder).collect()
    for reseller, rank, product, is_hit in sorted(result):
        recommendations[reseller].append(product)
        assert rank == len(recommendations[reseller]) and is_hit == (
            product in holdout[reseller]
        )
    assert set(recommendations) <= set(train)

    model_hits = baseline_hits = 0
    for reseller, purchased in train.items():
        baseline = [product for product in by_popularity if product not in purchased][
            :5
        ]
        assert len(set(recommendations[reseller]) & (products - purchased)) == len(
            baseline
        )
        model_hits += len(holdout[reseller].intersection(recommendations[reseller]))
        baseline_hits += len(holdout[reseller].intersection(baseline))
    assert not has_signal(folder) or model_hits >= 2 * baseline_hits


def test_unsold_products_are_ranked_last(frame):
    history_df = frame(
        "reseller_key string, product_key string, lines int",
        ("r", "b", 1),
        ("s", "c", 1),
    )
    result_df = suggest_products(history_df, frame("product_key string", *zip("abc")))
    assert collect_sorted_rows(result_df) == [
        ("r", 1, "c"),
        ("r", 2, "a"),
        ("s", 1, "b"),
        ("s", 2, "a"),
    ]


@pytest.fixture(scope="module")
def other_future(spark, tmp_path_factory):
    """The test tables with other amounts and buyers on the orders of 2022, made up for the test."""
    source_dir = get_data_dir("sf0.001")
    output_dir = tmp_path_factory.mktemp("future")
    for name in (
        "products",
        "territories",
        "resellers",
        "salespeople",
        "sales_targets",
    ):
        shutil.copy(f"{source_dir}/{name}.parquet", output_dir)
    is_holdout_order = (
        "bool_and(order_date LIKE '%, 2022') OVER (PARTITION BY sales_order_number)"
    )
    perturbed_columns = {
        name: expr(
            f"if({is_holdout_order} AND order_date LIKE '%, 2022', concat('1', {name}), {name})"
        )
        for name in ("sales_amount", "cost_amount", "reseller_key")
    }
    lines_df = Inputs(spark, source_dir)["reseller_sales"].withColumns(
        perturbed_columns
    )
    lines_df.repartition(3).write.parquet(f"{output_dir}/reseller_sales.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "job, learned",
    [
        (
            learning.predict_target_hit,
            ["employee_id", "target_month", "hit_probability"],
        ),
        (
            learning.forecast_territory_sales,
            ["sales_territory_key", "sales_month", "forecast_sales"],
        ),
        (
            learning.estimate_missing_costs,
            ["sales_order_number", "product_key", "estimated_cost"],
        ),
        (learning.recommend_products, ["reseller_key", "suggestion_no", "product_key"]),
    ],
)
def test_models_are_deterministic_and_have_no_data_leakage(
    spark, other_future, job, learned
):
    expected = collect_sorted_rows(job(spark, get_data_dir("sf0.001")), *learned)
    assert collect_sorted_rows(job(spark, other_future), *learned) == expected


def test_segments_are_independent_of_partitioning(spark, configure):
    expected = collect_sorted_rows(
        learning.segment_resellers(spark, get_data_dir("sf0.01"))
    )
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_rows(learning.segment_resellers(spark, get_data_dir("sf0.01")))
        == expected
    )
