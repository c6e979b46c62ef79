"""Small shapes are dissolved without the grid's shuffles and produce identical boundaries."""

import math
import random
import re

import pytest

from salesmart.geo import dissolve, repair
from salesmart.runtime import materialize
from tests.support import collect_sorted_rows, square, way
from tests.test_dissolve import CASES, RING_SCHEMA

SHAPES, CORNERS = 200, 40
BYTES_PER_EDGE = 120


def circle(x: float, y: float = 0) -> list[tuple]:
    angles = [math.tau * (n % CORNERS) / CORNERS for n in range(CORNERS + 1)]
    return [
        (round(x + math.cos(a) / 10, 7), round(y + math.sin(a) / 10, 7)) for a in angles
    ]


def generate_random_ring(rng: random.Random, step: float) -> list[tuple]:
    points = [
        tuple(round(rng.randint(-6, 6) * step, 7) for _ in "xy") for _ in range(6)
    ]
    return [*points, points[0]]


@pytest.mark.parametrize("limit", [0, 12])
def test_dissolve_results_match_with_and_without_grid(frame, monkeypatch, limit):
    rng = random.Random(3)
    shapes = {name: case[0] for name, case in CASES.items()} | {
        f"{step} {n}": [generate_random_ring(rng, step) for _ in range(1 + n % 4)]
        for step in (1e-7, 3e-7, 0.013, 0.25, 14)
        for n in range(40)
    }
    rows = [
        (name, way(*ring)["points"]) for name, rings in shapes.items() for ring in rings
    ]
    without_grid = collect_sorted_rows(
        dissolve.dissolve_polygons(frame(RING_SCHEMA, *rows), ["name"])
    )
    monkeypatch.setattr(dissolve, "SMALL_SHAPE_EDGES", limit)
    assert (
        collect_sorted_rows(
            dissolve.dissolve_polygons(frame(RING_SCHEMA, *rows), ["name"])
        )
        == without_grid
    )


def test_large_shape_does_not_rematerialize_small_shapes(frame, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, purpose):
        materialized_dfs.append(materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(dissolve, "materialize", materialize_spy)
    monkeypatch.setattr(dissolve, "SMALL_SHAPE_EDGES", CORNERS - 1)
    small_shapes = ((str(n), way(*square(n / 3, 0))["points"]) for n in range(SHAPES))
    rings_df = frame(RING_SCHEMA, ("large", way(*circle(0))["points"]), *small_shapes)
    dissolved_df = dissolve.dissolve_polygons(rings_df, ["name"])
    assert collect_sorted_rows(dissolved_df, "part_count") == [(1,)] * (SHAPES + 1)
    assert sum(df.count() for df in materialized_dfs if "edges" in df.columns) == 1


def test_small_shape_segments_are_not_grouped_or_shuffled(table, capsys):
    members = [way(*square(0, 0, 3)), way(*square(1, 1), role="inner")]
    repaired_df = repair.repair_shapes(
        table("map_relations", {"relation_id": 1, "members": members})
    )
    repaired_df.explain("formatted")
    assert not re.search(r"Keys .*x1#|Exchange\nInput.*piece", capsys.readouterr().out)
    assert collect_sorted_rows(
        repaired_df, "part_count", "hole_count", "shape_area"
    ) == [(1, 1, 8)]
