"""Tests for polygon dissolve and repair, validated against an exact slab decomposition."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from salesmart.geo.comparison import compare_shapes
from salesmart.geo.dissolve import dissolve_polygons
from salesmart.geo.outline import outline_to_shape
from salesmart.geo.repair import bridge_gaps, repair_shapes
from salesmart.plans import geo, geo_sql
from tests.geometry import (
    assert_valid_polygons,
    measure_union,
    to_grid_units,
    parse_polygons,
    signed_area,
)
from tests.support import get_data_dir, collect_sorted_rows, run_sql, square, way

RING_SCHEMA = "name string, ring array<struct<lon double, lat double>>"
RING_OF_EIGHT = [square(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
FRAME = [square(x, y) for x in range(5) for y in range(5) if {x, y} & {0, 4}]

# Each case: input rings, then the expected part count, hole count, area and perimeter of the union.
CASES = {
    "shared edge": ([square(0, 0), square(1, 0)], 1, 0, 2, 6),
    "apart": ([square(0, 0), square(3, 0)], 2, 0, 2, 8),
    "overlap": ([square(0, 0, 2), square(1, 1, 2)], 1, 0, 7, 12),
    "corner": ([square(0, 0), square(1, 1)], 2, 0, 2, 8),
    "part of an edge": ([square(0, 0, 2), square(2, 0.5)], 1, 0, 5, 10),
    "copies": ([square(0, 0), square(0, 0)[::-1], square(0, 0)], 1, 0, 1, 4),
    "contained": ([square(0, 0, 3), square(1, 1)], 1, 0, 9, 12),
    "hole": (RING_OF_EIGHT, 1, 1, 8, 16),
    "hole touching the outside": (RING_OF_EIGHT[1:], 1, 1, 7, 16),
    "island in a hole": ([*FRAME, square(2, 2)], 2, 1, 17, 36),
    "bow tie": (
        [[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]],
        2,
        0,
        2,
        4 + 4 * math.sqrt(2),
    ),
    "spike": ([[(0, 0), (1, 0), (3, 0), (1, 0), (1, 1), (0, 1), (0, 0)]], 1, 0, 1, 4),
    "flat": ([[(0, 0), (1, 1), (2, 2), (0, 0)]], 0, 0, 0, 0),
    "whole globe": (
        [[(-180, -90), (180, 90), (180, -90), (-180, 90), (-180, -90)]],
        2,
        0,
        32400,
        360 + 2 * math.hypot(360, 180),
    ),
    "off the globe": ([square(0, 0), square(1e300, 0)], 1, 0, 1, 4),
}


def run_dissolve(frame, rings_by_name: dict, **options) -> dict:
    rows = [
        (name, way(*ring)["points"])
        for name, rings in rings_by_name.items()
        for ring in rings
    ]
    dissolved_df = dissolve_polygons(frame(RING_SCHEMA, *rows), ["name"], **options)
    return {row.name: row for row in dissolved_df.collect()}


def assert_union_matches(rings, part_count, area, perimeter, wkt):
    """Assert a match with the exact union, allowing for intersections snapped by up to 1e-7 degrees."""
    exact_part_count, exact_area, exact_perimeter = measure_union(rings)
    polygons = parse_polygons(wkt)
    vertex_count = sum(len(ring) for polygon in polygons for ring in polygon)
    assert part_count == exact_part_count == len(polygons)
    assert area == pytest.approx(exact_area, abs=1e-7 * exact_perimeter)
    assert perimeter == pytest.approx(exact_perimeter, abs=2e-7 * vertex_count)
    assert area == pytest.approx(sum(signed_area(ring) for p in polygons for ring in p))
    assert wkt.startswith("POLYGON((" if part_count == 1 else "MULTIPOLYGON")
    assert_valid_polygons(polygons)


@pytest.fixture(scope="module")
def dissolved_cases(frame):
    return run_dissolve(frame, {name: case[0] for name, case in CASES.items()})


@pytest.mark.parametrize("name", CASES)
def test_dissolve_matches_known_unions(dissolved_cases, name):
    rings, part_count, hole_count, area, perimeter = CASES[name]
    shape = dissolved_cases[name]
    assert (shape.ring_count, shape.part_count, shape.hole_count) == (
        len(rings),
        part_count,
        hole_count,
    )
    assert (shape.shape_area, shape.perimeter) == pytest.approx((area, perimeter))
    assert_valid_polygons(parse_polygons(shape.shape_wkt))


def generate_random_rings(seed: int, step: float, span: int) -> list:
    rng = random.Random(seed)

    def generate_ring():
        points = [
            (100 + rng.randint(0, span) * step, -40 + rng.randint(0, span) * step)
            for _ in range(rng.randint(3, 6))
        ]
        return [*points, points[0]]

    return [generate_ring() for _ in range(rng.randint(1, 4))]


@pytest.mark.parametrize("step, span", [(0.25, 4), (0.013, 9), (1e-7, 900_000)])
def test_dissolve_matches_exact_union_of_random_rings(frame, step, span):
    rings_by_name = {
        str(seed): generate_random_rings(seed, step, span) for seed in range(120)
    }
    for name, shape in run_dissolve(frame, rings_by_name).items():
        rings = [to_grid_units(ring) for ring in rings_by_name[name]]
        assert_union_matches(
            rings, shape.part_count, shape.shape_area, shape.perimeter, shape.shape_wkt
        )


# Four postal areas that tile a block, with their shared vertices up to 2e-7 degrees apart.
NEAR_COINCIDENT_RINGS = [
    [tuple(map(float, point.split())) for point in ring.split(",")]
    for ring in (
        "9.9995264 50.0003179, 10.0057737 49.9999602, 10.0059771 50.0058740, 10.0002565 50.0063675",
        "10.0002565 50.0063675, 10.0059771 50.0058741, 10.0051017 50.0124248, 9.9997262 50.0116690",
        "10.0057737 49.9999602, 10.0112986 50.0001713, 10.0123333 50.0062681, 10.005977 50.0058741",
        "10.0059769 50.0058741, 10.0123332 50.0062681, 10.0125231 50.0116038,10.0051016 50.0124247",
    )
]


def generate_near_coincident_rings(scenario: str, seed: int) -> list:
    """Generate unclosed rings whose boundaries differ only in the last decimal place."""
    rng = random.Random(seed)

    def jitter(point: tuple, max_offset: int) -> tuple:
        return tuple(value + rng.randint(-max_offset, max_offset) for value in point)

    vertices = {
        (x, y): jitter((x * 60_000, y * 60_000), 9000)
        for x in range(3)
        for y in range(3)
    }
    tiles = [
        [vertices[grid_index] for grid_index in square(x, y)[:4]]
        for x in range(2)
        for y in range(2)
    ]
    fractions = sorted(rng.random() for _ in range(5))
    interpolated_points = [
        tuple(round(a + t * (b - a)) for a, b in zip(*tiles[0][1:3])) for t in fractions
    ]
    rings = {
        "extra points": [tiles[0][:2] + interpolated_points + tiles[0][2:], tiles[2]],
        "copies": [[jitter(point, 2) for point in tiles[0]] for _ in range(4)],
        "tiling": [[jitter(point, 1) for point in tile] for tile in tiles],
        "specks": [
            rng.sample([(x, y) for x in range(7) for y in range(7)], 5)
            for _ in range(3)
        ],
    }[scenario]
    return [
        [(round(10 + x / 1e7, 7), round(50 + y / 1e7, 7)) for x, y in ring]
        for ring in rings
    ]


@pytest.mark.parametrize("method", ["at once", "in piles", "repair"])
def test_near_coincident_boundaries_produce_valid_shapes(frame, table, method):
    scenarios = ("extra points", "copies", "tiling", "specks")
    cases = [
        NEAR_COINCIDENT_RINGS,
        *(
            generate_near_coincident_rings(s, seed)
            for s in scenarios
            for seed in range(300)
        ),
    ]
    rings_by_id = {
        case_id: [[*ring, ring[0]] for ring in rings]
        for case_id, rings in enumerate(cases)
    }
    if method == "repair":
        rows = (
            {"relation_id": case_id, "members": [way(*r) for r in rings_by_id[case_id]]}
            for case_id in rings_by_id
        )
        shapes = repair_shapes(table("map_relations", *rows)).collect()
    else:
        rings_by_name = {str(case_id): rings for case_id, rings in rings_by_id.items()}
        shapes = run_dissolve(
            frame, rings_by_name, pile_limit=1 if method == "in piles" else 48
        ).values()
    assert len(shapes) == len(rings_by_id)
    for shape in shapes:
        rings = [to_grid_units(ring) for ring in rings_by_id[int(shape[0])]]
        total_edge_length = sum(
            math.dist(*edge) for ring in rings for edge in pairwise(ring)
        )
        assert_valid_polygons(parse_polygons(shape.shape_wkt))
        assert shape.shape_area == pytest.approx(
            measure_union(rings)[1], abs=1e-14 * total_edge_length
        )


def test_dissolve_ignores_ring_order_and_orientation(frame):
    rings = generate_random_rings(3, 0.013, 9) + generate_random_rings(4, 0.013, 9)
    shapes = run_dissolve(
        frame, {"a": rings, "b": [ring[::-1] for ring in reversed(rings)] + rings[:1]}
    )
    assert shapes["a"].shape_wkt == shapes["b"].shape_wkt


def test_heavily_overlapping_rings_are_dissolved_in_stages(frame):
    rng = random.Random(1)
    overlapping_rings = [
        square(rng.randint(0, 30) / 64, rng.randint(0, 30) / 64) for _ in range(40)
    ]
    shapes = run_dissolve(
        frame, {"pile": overlapping_rings, "bystander": [square(9, 9)]}, pile_limit=12
    )
    shape = shapes["pile"]
    rings = [to_grid_units(ring) for ring in overlapping_rings]
    assert_union_matches(
        rings, shape.part_count, shape.shape_area, shape.perimeter, shape.shape_wkt
    )
    assert (shape.ring_count, shapes["bystander"].shape_area) == (40, 1)


def test_dissolve_handles_dense_small_tiles_with_one_large_polygon(frame):
    tiles = [
        square(x * 1e-4, y * 1e-4, 1e-4)
        for x in range(40)
        for y in range(40)
        if x != y != 0
    ]
    tiles = [[(round(x, 7), round(y, 7)) for x, y in ring] for ring in tiles]
    shape = run_dissolve(frame, {"city": [*tiles, square(-50, -50, 40)]})["city"]
    assert (shape.part_count, shape.hole_count) == (3, 0)
    assert shape.shape_area - 1600 == pytest.approx(len(tiles) * 1e-8)


def test_unclosed_outline_yields_null_without_affecting_other_rows(frame):
    triangle = [[0, 0, 5, 0], [5, 0, 0, 5], [0, 5, 0, 0]]
    outlines_df = frame("pieces array<array<bigint>>", (triangle,), (triangle[:2],))
    shapes = outlines_df.select(outline_to_shape(col("pieces")).part_count).collect()
    assert [part_count for part_count, in shapes] == [1, None]


@pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
def test_dissolved_postal_areas_match_exact_union_per_place(
    spark, awkward_folder, scale
):
    data_dir = awkward_folder if scale == "awkward" else get_data_dir(scale)
    rings_by_place = defaultdict(list)
    for *place, _, _, _, wkt in run_sql(data_dir, geo_sql.POSTAL_BOUNDARIES)[1]:
        rings_by_place[tuple(place)].append(parse_polygons(wkt)[0][0])
    shapes = geo.dissolve_polygons(spark, data_dir).collect()
    ring_counts = {place: len(rings) for place, rings in rings_by_place.items()}
    assert {shape[:3]: shape.ring_count for shape in shapes} == ring_counts
    for shape in shapes:
        assert_union_matches(rings_by_place[shape[:3]], *shape[4:])


def test_agreement_of_known_shapes(frame):
    def make_rings_df(**ring_by_name):
        return frame(
            RING_SCHEMA,
            *((name, way(*ring)["points"]) for name, ring in ring_by_name.items()),
        )

    unit_square = square(0, 0)
    boundary_df = make_rings_df(
        same=unit_square, half=unit_square, apart=unit_square, alone=unit_square
    )
    postal_df = make_rings_df(
        same=unit_square[::-1], half=square(0.5, 0), apart=square(5, 5, 2)
    )
    assert collect_sorted_rows(compare_shapes(boundary_df, postal_df, ["name"])) == [
        ("apart", 1, 4, 0, 0),
        ("half", 1, 1, 0.5, 1 / 3),
        ("same", 1, 1, 1, 1),
    ]


def test_shape_agreement_matches_exact_areas_per_place(spark, awkward_folder):
    boundary_rings = defaultdict(list)
    postal_rings = defaultdict(list)
    for rings_by_place, sql in (
        (boundary_rings, geo_sql.SHAPES_TO_WKT),
        (postal_rings, geo_sql.POSTAL_BOUNDARIES),
    ):
        for row in run_sql(awkward_folder, sql)[1]:
            rings_by_place[row[:3]].append(parse_polygons(row[-1])[0][0])

    areas_by_place = {
        row[:3]: row[3:6]
        for row in geo.city_shape_agreement(spark, awkward_folder).collect()
    }
    assert (
        areas_by_place
        and areas_by_place.keys() == boundary_rings.keys() & postal_rings.keys()
    )
    for place, areas in areas_by_place.items():
        layers = (
            boundary_rings[place],
            postal_rings[place],
            boundary_rings[place] + postal_rings[place],
        )
        boundary_area, postal_area, union_area = (
            measure_union(rings)[1] for rings in layers
        )
        assert areas == pytest.approx(
            (boundary_area, postal_area, boundary_area + postal_area - union_area),
            abs=1e-6,
        )


# Each case: relation members, then the expected gaps bridged, parts, holes and area after repair.
REPAIR_CASES = {
    "split": ([way((0, 0), (2, 0), (2, 2)), way((0, 0), (0, 2), (2, 2))], 0, 1, 0, 4),
    "gap": ([way((0, 0), (2, 0), (2, 1.9)), way((2, 2), (0, 2), (0, 0))], 1, 1, 0, 4),
    "two gaps": (
        [way((0.1, 0), (2, 0), (2, 2)), way((0, 0), (0, 2), (1.9, 2))],
        2,
        1,
        0,
        4,
    ),
    "listed twice": ([way(*square(0, 0)[:4]), way(*square(0, 0)[3::-1])], 1, 1, 0, 1),
    "crossing itself": ([way((0, 0), (2, 2), (2, 0), (0, 2), (0, 0))], 0, 2, 0, 2),
    "hole": ([way(*square(0, 0, 3)), way(*square(1, 1), role="inner")], 0, 1, 1, 8),
    "hole sticking out": (
        [way(*square(0, 0, 2)), way(*square(1, 1, 2), role="inner")],
        0,
        1,
        0,
        3,
    ),
    "island": (
        [
            way(*square(0, 0, 5)),
            way(*square(1, 1, 3), role="inner"),
            way(*square(2, 2)),
        ],
        0,
        2,
        1,
        17,
    ),
    "only a line": ([way((0, 0), (1, 1)), None, way((5, 5), kind="node")], 1, 0, 0, 0),
}


def test_repair_matches_known_cases(table):
    relations = [
        {"relation_id": case_id, "members": case[0]}
        for case_id, case in enumerate(REPAIR_CASES.values())
    ]
    relations.append({"relation_id": -1, "members": [way(*square(0, 0), role="inner")]})
    repaired = sorted(repair_shapes(table("map_relations", *relations)).collect())
    actual = [
        (r.gaps_bridged, r.part_count, r.hole_count, r.shape_area) for r in repaired
    ]
    expected = {name: case[1:] for name, case in REPAIR_CASES.items()}
    assert dict(zip(REPAIR_CASES, actual, strict=True)) == expected
    assert repaired[1].widest_gap == pytest.approx(0.1)


def test_closest_dangling_endpoints_are_bridged_first():
    bridges = bridge_gaps([[0, 0, 10, 0], [11, 0, 13, 0]])
    assert sorted(sorted(bridge[::2]) for bridge in bridges) == [[0, 13], [10, 11]]


@pytest.mark.parametrize(
    "job, scale",
    [
        (geo.repair_boundary_shapes, "sf0.001"),
        (geo.repair_boundary_shapes, "awkward"),
        (geo.repair_damaged_relations, "sf0.001"),
    ],
)
def test_every_repaired_shape_is_valid(spark, awkward_folder, job, scale):
    data_dir = awkward_folder if scale == "awkward" else get_data_dir(scale)
    shapes = job(spark, data_dir).collect()
    assert any(shape.gaps_bridged for shape in shapes)
    for shape in shapes:
        polygons = parse_polygons(shape.shape_wkt)
        assert len(polygons) == shape.part_count
        assert_valid_polygons(polygons)
