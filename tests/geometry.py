"""Slow, exact reference geometry on a 1e-7 degree grid, used to verify the distributed jobs."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise

GRID_UNITS_PER_DEGREE = 10**7


def to_grid_units(points) -> list[tuple[int, int]]:
    """Convert (lon, lat) points from degrees to integer grid units."""
    return [
        (round(lon * GRID_UNITS_PER_DEGREE), round(lat * GRID_UNITS_PER_DEGREE))
        for lon, lat in points
    ]


def parse_polygons(wkt: str) -> list[list[list[tuple[int, int]]]]:
    """Parse POLYGON or MULTIPOLYGON WKT into polygons, each a list of rings."""
    number_pattern = r"-?\d+\.\d{7}"
    return [
        [
            to_grid_units(
                map(
                    float,
                    re.fullmatch(f"({number_pattern}) ({number_pattern})", p).groups(),
                )
                for p in ring.split(", ")
            )
            for ring in polygon.split("), (")
        ]
        for polygon in re.findall(r"\(\((?!\()(.*?)\)\)", wkt)
    ]


def orientation(a, b, point):
    """Return the 2D cross product, positive if the point lies left of the line from a to b."""
    return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])


def signed_area(ring) -> float:
    """Return the ring's area in square degrees, positive if it is counter-clockwise."""
    return (
        sum(orientation((0, 0), a, b) for a, b in pairwise(ring))
        / 2
        / GRID_UNITS_PER_DEGREE**2
    )


def _find_edge_intersections(edges):
    for (a, b), (c, d) in combinations(edges, 2):
        if (
            orientation(a, b, c) * orientation(a, b, d) < 0
            and orientation(c, d, a) * orientation(c, d, b) < 0
        ):
            yield a[0] + (b[0] - a[0]) * Fraction(
                orientation(c, d, a), orientation(c, d, a) - orientation(c, d, b)
            )


def measure_union(rings, weights=None) -> tuple[int, float, float]:
    """Return the connected component count, area and perimeter of the weighted union of rings.

    A point is inside the union if the weights of the rings containing it sum to more than 0.
    The plane is split into vertical slabs at every vertex and edge intersection, and each slab
    is decomposed into trapezoids.
    """
    weights = weights or [1] * len(rings)
    edges = [
        (*sorted(edge), ring_idx)
        for ring_idx, ring in enumerate(rings)
        for edge in pairwise(ring)
    ]
    slab_bounds = sorted(
        {x for ring in rings for x, _ in ring}
        | set(_find_edge_intersections({e[:2] for e in edges}))
    )
    area = 0
    perimeter = 0.0
    parent = []
    previous_slab = []

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in pairwise(slab_bounds):
        edge_heights = sorted(
            (
                tuple(
                    a[1] + Fraction(b[1] - a[1], b[0] - a[0]) * (x - a[0])
                    for x in (left, right)
                ),
                ring_idx,
            )
            for a, b, ring_idx in edges
            if a[0] <= left < b[0]
        )
        active_rings, boundaries = set(), []
        for height, coincident_edges in groupby(
            edge_heights, key=lambda entry: entry[0]
        ):
            for _, ring_idx in coincident_edges:
                active_rings ^= {ring_idx}
            if (sum(weights[ring_idx] for ring_idx in active_rings) > 0) != len(
                boundaries
            ) % 2:
                boundaries.append(height)
        current_slab = []
        for low, high in zip(boundaries[::2], boundaries[1::2]):
            parent.append(node := len(parent))
            area += (right - left) * (high[0] - low[0] + high[1] - low[1]) / 2
            perimeter += sum(
                math.hypot(right - left, line[1] - line[0]) for line in (low, high)
            )
            vertical_length = high[0] - low[0] + high[1] - low[1]
            for bottom, top, neighbor in previous_slab:
                if (overlap := min(top, high[0]) - max(bottom, low[0])) > 0:
                    vertical_length -= 2 * overlap
                    parent[find_root(neighbor)] = find_root(node)
            perimeter += vertical_length
            current_slab.append((low[1], high[1], node))
        previous_slab = current_slab
    components = {find_root(node) for node in range(len(parent))}
    return (
        len(components),
        float(area / GRID_UNITS_PER_DEGREE**2),
        perimeter / GRID_UNITS_PER_DEGREE,
    )


def assert_valid_polygons(polygons) -> None:
    """Assert that rings are closed, simple, non-crossing and correctly oriented.

    Shells must be counter-clockwise and holes clockwise.
    """
    for shell, *holes in polygons:
        assert signed_area(shell) > 0 and all(signed_area(hole) < 0 for hole in holes)
        for ring in (shell, *holes):
            assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1 >= 3
        if holes:
            n_components, area, _ = measure_union(
                [shell, *holes], [1] + [-1] * len(holes)
            )
            assert n_components == 1 and math.isclose(
                area, sum(map(signed_area, (shell, *holes)))
            )
    edge_counts = Counter(
        tuple(sorted(e)) for polygon in polygons for r in polygon for e in pairwise(r)
    )
    assert set(edge_counts.values()) <= {1} and not list(
        _find_edge_intersections(edge_counts)
    )
