"""Polygonize the boundary segments of a shape and serialize it as WKT, the last dissolve step."""

import functools
import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import flatten, pandas_udf

from salesmart.geo.grid import UNITS_PER_DEGREE
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Point = tuple[int, int]
Ring = list[Point]

SHAPE_FIELDS = {
    "part_count": "bigint",
    "hole_count": "bigint",
    "shape_area": "double",
    "perimeter": "double",
    "shape_wkt": "string",
}


def _pseudo_angle(start: Point, end: Point) -> Fraction:
    """Return an exact value in [0, 4) that increases monotonically with the segment's angle."""
    dx, dy = end[0] - start[0], end[1] - start[1]
    normalized_dy = Fraction(dy, abs(dx) + abs(dy))
    return normalized_dy % 4 if dx >= 0 else 2 - normalized_dy


def _clockwise_turn(before: Point, here: Point, after: Point) -> Fraction:
    return (_pseudo_angle(here, before) - _pseudo_angle(here, after)) % 4


def _trace_closed_walks(segments: list[list[int]]) -> Iterator[Ring]:
    """Yield closed walks along directed segments that have the interior on their left.

    Each walk takes the leftmost turn at a junction, so parts that only touch there stay separate.
    """
    segment_counts = Counter(((x1, y1), (x2, y2)) for x1, y1, x2, y2 in segments)
    successors = defaultdict(list)
    for (start, end), count in sorted(segment_counts.items()):
        successors[start] += [end] * (count - segment_counts[end, start])
    for start in list(successors):
        while successors[start]:
            walk = [start, successors[start].pop()]
            while True:
                current = walk[-1]
                candidates = successors[current] + [walk[1]] * (current == start)
                if not candidates:
                    raise ValueError(f"The outline breaks off at {current}")
                next_point = candidates[0]
                if len(candidates) > 1:
                    next_point = min(
                        candidates,
                        key=functools.partial(_clockwise_turn, walk[-2], current),
                    )
                if (current, next_point) == (start, walk[1]):
                    break
                successors[current].remove(next_point)
                walk.append(next_point)
            yield walk


def _split_into_simple_rings(walk: Ring) -> Iterator[Ring]:
    """Split a closed walk at repeated vertices, such as where a hole touches its shell."""
    path, index_by_point = [], {}
    for point in walk:
        if point in index_by_point:
            ring = path[index_by_point[point] :]
            del path[index_by_point[point] :]
            for vertex in ring:
                del index_by_point[vertex]
            yield [*ring, point]
        index_by_point[point] = len(path)
        path.append(point)


def _twice_signed_area(ring: Ring) -> int:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(ring))


def _contains_point(shell: np.ndarray, point: np.ndarray) -> bool:
    crossing_edges = np.flatnonzero(np.diff(shell[:, 1] <= point[1]))
    (x1, y1), (x2, y2) = (
        (2 * (shell[indices] - point)).astype(np.int64).astype(object).T
        for indices in (crossing_edges, crossing_edges + 1)
    )
    return bool(((x1 * y2 - x2 * y1 > 0) == (y2 > y1)).sum() % 2)


def _assemble_polygons(rings: list[Ring]) -> list[list[Ring]]:
    """Assign each hole (clockwise) to the smallest shell (counter-clockwise) that contains it."""
    rings_by_area = sorted((_twice_signed_area(ring), ring) for ring in rings)
    polygons = [[ring] for area, ring in rings_by_area if area > 0]
    holes = [ring for area, ring in rings_by_area if area < 0]
    shells = [np.array(shell) for (shell,) in polygons] if holes else []
    bbox_min = np.array([shell.min(axis=0) for shell in shells]).reshape(-1, 2)
    bbox_max = np.array([shell.max(axis=0) for shell in shells]).reshape(-1, 2)
    for hole in holes:
        test_point = np.mean(hole[:2], axis=0)
        candidate_indices = np.flatnonzero(
            ((bbox_min <= test_point) & (test_point <= bbox_max)).all(axis=1)
        )
        shell_index = next(
            (i for i in candidate_indices if _contains_point(shells[i], test_point)),
            None,
        )
        if shell_index is None:
            raise ValueError(f"The hole at {hole[0]} lies in no shell")
        polygons[shell_index].append(hole)
    return sorted(polygons)


def _ring_to_wkt(ring: Ring) -> str:
    coordinates = (
        f"{x / UNITS_PER_DEGREE:.7f} {y / UNITS_PER_DEGREE:.7f}" for x, y in ring
    )
    return f"({', '.join(coordinates)})"


def describe_outline(segments: list[list[int]]) -> tuple:
    """Compute ``SHAPE_FIELDS`` for the shape enclosed by directed ``x1, y1, x2, y2`` segments."""
    polygons = _assemble_polygons(
        [
            ring
            for walk in _trace_closed_walks(segments)
            for ring in _split_into_simple_rings(walk)
        ]
    )
    rings = [ring for polygon in polygons for ring in polygon]
    wkt_body = ", ".join(
        f"({', '.join(map(_ring_to_wkt, polygon))})" for polygon in polygons
    )
    wkt = {0: "MULTIPOLYGON EMPTY", 1: f"POLYGON{wkt_body}"}.get(len(polygons))
    return (
        len(polygons),
        len(rings) - len(polygons),
        sum(map(_twice_signed_area, rings)) / (2 * UNITS_PER_DEGREE**2),
        math.fsum(math.dist(a, b) for ring in rings for a, b in pairwise(ring))
        / UNITS_PER_DEGREE,
        wkt or f"MULTIPOLYGON({wkt_body})",
    )


def _describe_outlines(outlines: pd.Series) -> pd.DataFrame:
    shapes = []
    for coordinates in outlines:
        try:
            shapes.append(describe_outline(coordinates.reshape(-1, 4).tolist()))
        except ValueError as error:
            logging.getLogger(__name__).warning("Leaving one shape null: %s", error)
            shapes.append((None,) * len(SHAPE_FIELDS))
    return pd.DataFrame(shapes, columns=list(SHAPE_FIELDS))


def outline_to_shape(segments: Column) -> Column:
    """Convert an array of segments to a ``SHAPE_FIELDS`` struct, all null if they do not close."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SHAPE_FIELDS.items()
    )
    # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of its result.
    return pandas_udf(_describe_outlines, schema).asNondeterministic()(
        flatten(segments)
    )
