"""Machine learning jobs that train on sales before a cutoff date and evaluate on later sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.learning import costs, forecast, recommendations, segments, targets
from salesmart.plans.sales import read_typed_lines
from salesmart.plans.targets import build_target_attainment
from salesmart.sources.inputs import Inputs

TRAIN_TEST_CUTOFF = date(2022, 1, 1)


def predict_target_hit(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Predict the probability that each salesperson exceeds their upcoming targets."""
    return targets.predict_target_hits(
        build_target_attainment(Inputs(spark, data_dir)), cutoff
    )


def forecast_territory_sales(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Forecast each territory's monthly sales six months ahead."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_sales(
        read_typed_lines(inputs), inputs["territories"], cutoff
    )


def estimate_missing_costs(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Impute missing sales line costs and predict the costs of held-out lines for evaluation."""
    inputs = Inputs(spark, data_dir)
    return costs.estimate_costs(read_typed_lines(inputs), inputs["products"], cutoff)


def segment_resellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment resellers by the distribution of their purchases across cost bands."""
    inputs = Inputs(spark, data_dir)
    profiles = segments.build_band_profiles(
        inputs["reseller_sales"], inputs["products"], inputs["resellers"]
    )
    return segments.segment_profiles(profiles)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_TEST_CUTOFF
) -> DataFrame:
    """Recommend five products that each reseller has not yet purchased."""
    inputs = Inputs(spark, data_dir)
    return recommendations.recommend_products(
        read_typed_lines(inputs), inputs["products"], inputs["resellers"], cutoff
    )
