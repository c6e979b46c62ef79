"""Simplify polygon rings for map display."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, transform

from salesmart.geo.grid import UNITS_PER_DEGREE
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

TOLERANCE_DEGREES = 0.001


def _distances_to_segment(
    points: np.ndarray, start: complex, end: complex
) -> np.ndarray:
    """Return the distance from each point, encoded as a complex number, to a segment."""
    projection = (
        ((points - start) / (end - start)).real.clip(0, 1) if end != start else 0
    )
    return np.abs(points - start - projection * (end - start))


def _douglas_peucker(points: np.ndarray, tolerance: float) -> list[int]:
    """Run the Douglas-Peucker algorithm, seeded with three distinct, widely separated points."""
    farthest_index = int(np.abs(points - points[0]).argmax())
    is_distinct = (points != points[0]) & (points != points[farthest_index])
    third_index = int(
        np.where(
            is_distinct,
            _distances_to_segment(points, points[0], points[farthest_index]),
            -1,
        ).argmax()
    )
    indices = sorted({0, farthest_index, third_index, len(points) - 1})
    pending_spans = list(pairwise(indices))
    while pending_spans:
        start, end = pending_spans.pop()
        errors = _distances_to_segment(
            points[start + 1 : end], points[start], points[end]
        )
        if errors.max(initial=0) > tolerance:
            split_index = start + 1 + int(errors.argmax())
            indices.append(split_index)
            pending_spans += [(start, split_index), (split_index, end)]
    return sorted(indices)


def select_vertex_indices(
    lon: np.ndarray, lat: np.ndarray, tolerance: float
) -> list[int]:
    """Return vertex indices that approximate a closed ring within tolerance, none redundant."""
    points = np.rint(lon * UNITS_PER_DEGREE) + 1j * np.rint(lat * UNITS_PER_DEGREE)
    tolerance *= UNITS_PER_DEGREE
    indices = _douglas_peucker(points, tolerance)
    point_counts = Counter(points[indices].tolist())
    i = 1
    while i < len(indices) - 1:
        prev_index = indices[i - 1]
        point = points[indices[i]]
        next_index = indices[i + 1]
        error = _distances_to_segment(
            points[prev_index + 1 : next_index], points[prev_index], points[next_index]
        ).max()
        if error <= tolerance and (len(point_counts) > 3 or point_counts[point] > 1):
            point_counts[point] -= 1
            if not point_counts[point]:
                del point_counts[point]
            del indices[i]
            i = max(i - 1, 1)
        else:
            i += 1
    return indices


def simplify_rings(rings: DataFrame, tolerance: float = TOLERANCE_DEGREES) -> DataFrame:
    """Simplify each closed ``ring`` so every dropped point is within ``tolerance`` degrees of it.

    Each ring keeps its first and last point and at least three distinct points. No shuffle is
    needed.
    """

    @pandas_udf("array<int>")
    def select_indices_udf(lons: pd.Series, lats: pd.Series) -> pd.Series:
        return pd.Series(
            [select_vertex_indices(lon, lat, tolerance) for lon, lat in zip(lons, lats)]
        )

    return (
        rings.withColumn("kept", select_indices_udf("ring.lon", "ring.lat"))
        .withColumn("ring", transform("kept", lambda index: col("ring")[index]))
        .drop("kept")
    )
