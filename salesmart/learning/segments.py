"""Segmenting resellers by the mix of cost bands they buy."""

import functools
import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count_if, lit, sqrt

from salesmart.functions.bands import COST_BANDS
from salesmart.functions.columns import sum_columns
from salesmart.operators.joins import lookup, with_key_in
from salesmart.operators.products import get_banded_products
from salesmart.runtime import run_concurrently, materialize

PROFILES_PER_TASK = 50_000
MIN_PARTITIONS = 4
SEEDS = (1, 2, 3)

_BANDS = range(len(COST_BANDS))


def build_band_profiles(
    lines: DataFrame, products: DataFrame, resellers: DataFrame
) -> DataFrame:
    """Per known reseller, its banded lines and the ``profile`` of their shares in the bands."""
    banded = get_banded_products(products).where(col("cost_break_id").isNotNull())
    shares = (
        count_if(col("cost_break_id") == b.cost_break_id) / F.count("*")
        for b in COST_BANDS
    )
    return (
        lookup(lines, banded, "product_key", "inner")
        .groupBy("reseller_key")
        .agg(F.count("*").alias("line_count"), array(*shares).alias("profile"))
        .transform(with_key_in, resellers, "reseller_key")
    )


def _fit_kmeans(points: DataFrame, count: int, segments: int) -> KMeansModel:
    """The tightest of a few k-means runs.

    K-means samples by partition and position, so both are fixed by the data and not the cluster.
    """
    partitions = max(MIN_PARTITIONS, math.ceil(count / PROFILES_PER_TASK))
    fixed = points.repartition(partitions, "reseller_key").sortWithinPartitions(
        "reseller_key"
    )
    runs = (
        KMeans(k=segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment_id")
        for seed in SEEDS
    )
    models = run_concurrently(
        points.sparkSession, *(functools.partial(run.fit, fixed) for run in runs)
    )
    # Costs are compared to six digits, so that the order of summing cannot decide between equals.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.6g}"))


def segment_profiles(profiles: DataFrame, segments: int = 5) -> DataFrame:
    """Each reseller's k-means ``segment_id`` and its distance from that segment's mean profile."""
    profiles = materialize(profiles, "profiles")
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    count = profiles.count()
    if count:
        assigned = _fit_kmeans(points, count, segments).transform(points)
    else:
        assigned = profiles.withColumn("segment_id", lit(0))

    # Decimals add up the same in any order, so reruns give the very same distances.
    means = (
        avg(col("profile")[at].cast("decimal(18,17)")).cast("double") for at in _BANDS
    )
    centres = assigned.groupBy("segment_id").agg(array(*means).alias("centre"))
    squares = (F.pow(col("profile")[at] - col("centre")[at], 2) for at in _BANDS)
    # There is one centre per segment, so the broadcast is bounded.
    return assigned.join(broadcast(centres), "segment_id").select(
        "reseller_key",
        "line_count",
        "segment_id",
        sqrt(sum_columns(squares)).alias("centre_distance"),
    )
