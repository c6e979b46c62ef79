"""Test geocoding, polygon rings, containment, adjacency, market clustering and enrichment."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from salesmart.functions.wkt import point_wkt
from salesmart.geo import enrichment
from salesmart.geo.adjacency import postal_area_components
from salesmart.geo.free_text import geocode_free_text
from salesmart.geo.markets import build_proximity_links
from salesmart.geo.nearest import find_nearest_sites
from salesmart.geo.postal import normalize_postal_codes
from salesmart.geo.spelling import fuzzy_match_names
from salesmart.plans import geo, geo_sql
from salesmart.sources.inputs import Inputs
from tests.geometry import to_grid_units, parse_polygons, signed_area
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    brute_force_connected_components,
    collect_sorted_rows,
    run_sql,
    square,
    way,
)


@pytest.fixture(params=["sf0.01", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else get_data_dir(request.param)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_point_wkt_avoids_scientific_notation(frame, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    points_df = frame("lon double, lat double", (5.0, 0.0), (-1e-7, 1e-5), (1.0, None))
    assert [wkt for wkt, in points_df.select(point_wkt("lon", "lat")).collect()] == [
        "POINT(5.0000000 0.0000000)",
        "POINT(-0.0000001 0.0000100)",
        None,
    ]


def test_postal_codes_are_normalized_per_country(table):
    expected = {
        ("United States", "12345-6789"): "12345",
        ("Canada", "a1b 2c3"): "A1B2C3",
        ("United Kingdom", " ab1 2cd"): "AB12CD",
        ("Germany", "01234"): "01234",
        ("Japan", "123-4567"): "123-4567",
        (None, "a 1-2"): "a 1-2",
    }
    nodes_df = table(
        "address_nodes",
        *({"country": c, "tags": {"addr:postcode": p}} for c, p in expected),
    )
    result = normalize_postal_codes(nodes_df).collect()
    assert [row.postal_code for row in result] == [*expected.values()]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_fuzzy_matching_handles_short_and_long_names(frame):
    rng, alphabet = random.Random(6), "abéè😀"

    def mutate(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(name))
            inserted = rng.choice(["", *alphabet])
            name = name[:index] + inserted + name[index + rng.randint(0, 1) :]
        return name

    lengths = [*range(8), *range(21, 30), 90] * 4
    known_names = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {mutate(name) for name in sorted(known_names) for _ in range(4)}
    matches_df = fuzzy_match_names(
        frame("asked string", *zip(queries)),
        frame("known string", *zip(known_names)),
        [],
        2,
    )
    candidates = (
        (q, k, edit_distance(q, k))
        for q in queries
        for k in known_names
        if abs(len(q) - len(k)) <= 2
    )
    assert_same_rows(
        matches_df.collect(), [pair for pair in candidates if pair[2] <= 2]
    )


def test_free_text_geocoding_returns_expected_places(table, frame):
    columns = (
        "place_id",
        "city",
        "state_province",
        "country",
        "importance",
        "latitude",
        "longitude",
    )
    entries = [
        (1, "Springfield", "Illinois", "United States", 0.6),
        (2, "Springfield", "Texas", "United States", 0.2),
        (3, "Paris", "Île-de-France", "France", 0.9),
        (4, "Paris", "Texas", "United States", 0.3),
        (5, "Saint John's", "New Brunswick", "Canada", 0.4),
        (6, "Texas", "Queensland", "Australia", 0.95),
    ]
    expected = {
        "Springfield, Texas, United States": 2,
        "Springfield": 1,
        "USA, TX, Springfield": 2,
        "springfeld ill.": 1,
        "Paris": 3,
        "Paris, U.S.": 4,
        "Texas Paris 75460": 4,
        "Paris, Ile de France": 3,
        "St. Johns, NB, Can": 5,
        "Paris, Ontario, Canada": 5,
        "Illinois, United States": 1,
        "Nowhere, Texas, USA": 4,
        "Nowhere at all": None,
        "": None,
        None: None,
    }
    gazetteer_df = table(
        "gazetteer", *(dict(zip(columns, (*entry, 0.0, 0.0))) for entry in entries)
    )
    result_df = geocode_free_text(
        frame("address string", *zip(expected)), "address", gazetteer_df
    )
    assert dict(result_df.select("address", "place_id").collect()) == expected
    assert dict(
        collect_sorted_rows(
            result_df.where("match_level != 'city'"), "address", "match_level"
        )
    ) == {
        "Paris, Ontario, Canada": "country",
        "Illinois, United States": "state",
        "Nowhere, Texas, USA": "state",
    }


def test_free_text_geocoding_resolves_synthetic_address_variants(spark, frame):
    folder = get_data_dir("sf0.01")
    variants = [
        (style, text, place_id)
        for city, state, country, place_id, *_ in run_sql(
            folder, geo_sql.GEOCODE_LOCATIONS
        )[1]
        if place_id
        for style, text in {
            "reordered": f"{country}, {city}, {state}",
            "abbreviated": f"{city} {state.strip()[:3]}. {country.strip()[:2].upper()}",
            "no country": f"{city}, {state}",
            "misspelt": f"{city[:2]}{city[3:]}, {state}, {country}",
        }.items()
    ]
    queries_df = frame("style string, text string, truth bigint", *variants)
    result = geocode_free_text(
        queries_df, "text", Inputs(spark, folder)["gazetteer"]
    ).collect()
    correct_by_style = Counter(row.style for row in result if row.place_id == row.truth)
    assert (
        len(correct_by_style) == 4
        and min(correct_by_style.values()) >= 0.97 * len(variants) / 4
    )


def test_neighbour_counts_are_exact_for_dense_groups(spark, awkward_folder):
    components_df = postal_area_components(
        Inputs(spark, awkward_folder)["map_relations"], crowd=2
    )
    assert_matches_sql(components_df, awkward_folder, geo_sql.POSTAL_AREA_COMPONENTS)


def test_proximity_links_handle_poles_antimeridian_and_dense_clusters(frame):
    rng = random.Random(7)

    def generate_points(count, lat, lon, spread):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    points = generate_points(150, 48, 9, 1) + [
        (89.9, lon * 50.0) for lon in range(-3, 4)
    ]
    points += [
        (0.0, 179.95),
        (0.0, -179.95),
        (0.0, 0.0),
        (0.0, 0.0),
        (0.0, 0.13489),
        (0.0, -0.13491),
    ]
    points += [
        point
        for lat in (10, 10.153, 9.8445)
        for point in generate_points(80, lat, 20, 0.01)
    ]

    def haversine_km(point_a, point_b):
        lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
        return (
            2 * 6371 * math.asin(math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term))
        )

    ids = range(len(points))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if haversine_km(points[a], points[b]) <= 15
    ]
    places_df = frame(
        "id bigint, latitude double, longitude double", *((i, *points[i]) for i in ids)
    )
    links = collect_sorted_rows(build_proximity_links(places_df, "id", 15))
    assert brute_force_connected_components(links) == brute_force_connected_components(
        nearby_pairs + list(zip(ids, ids))
    )
    assert len(set(links)) < len(nearby_pairs) / 5


def brute_force_chains(relation) -> list[tuple]:
    ways = {}
    for position, member in enumerate(relation.members or []):
        if member and (member.member_type, member.member_role) == ("way", "outer"):
            points = to_grid_units(
                p for p in member.points or [] if p and None not in tuple(p)
            )
            if len(set(points)) > 1:
                ways[position] = points
    endpoints = {position: {points[0], points[-1]} for position, points in ways.items()}
    chain_ids = brute_force_connected_components(
        [(a, b) for a in ways for b in ways if endpoints[a] & endpoints[b]]
    )
    chains = []
    for chain_id in set(chain_ids.values()):
        ring, *remaining = parts = [
            ways[index] for index in ways if chain_ids[index] == chain_id
        ]
        is_closed = set(
            Counter(end for part in parts for end in (part[0], part[-1])).values()
        ) == {2}
        while is_closed and remaining:
            remaining.remove(
                part := next(p for p in remaining if ring[-1] in (p[0], p[-1]))
            )
            ring = ring + (part if part[0] == ring[-1] else part[::-1])
        area = abs(signed_area(ring)) if is_closed else None
        chains.append((relation.relation_id, chain_id, len(parts), is_closed, area))
    return chains


def test_stitched_chains_match_brute_force(spark, folder):
    relations = Inputs(spark, folder)["map_relations"].collect()
    expected = [
        chain for relation in relations for chain in brute_force_chains(relation)
    ]
    assert_same_rows(geo.stitch_boundary_ways(spark, folder).collect(), expected)


def test_simplified_rings_are_within_tolerance_and_minimal(spark, folder):
    def exceeds_tolerance(ring, start, end):
        a, b = complex(*ring[start]), complex(*ring[end])
        for point in (complex(*point) for point in ring[start + 1 : end]):
            projection = min(max(((point - a) / (b - a)).real, 0), 1) if a != b else 0
            if abs(point - a - projection * (b - a)) > 10_000:
                return True
        return False

    original_rings = {
        row[:2]: parse_polygons(row[4])[0][0]
        for row in run_sql(folder, geo_sql.OUTER_RINGS)[1]
    }
    result = geo.simplify_boundaries(spark, folder).collect()
    assert result
    for row in result:
        ring, simplified = original_rings[row[:2]], parse_polygons(row.ring_wkt)[0][0]
        assert (row.point_count, row.kept_count) == (len(ring), len(simplified))
        assert simplified[0] == simplified[-1] == ring[0] and len(set(simplified)) >= 3
        positions = [0]
        for point in simplified[1:-1]:
            positions.append(ring.index(point, positions[-1] + 1))
        positions.append(len(ring) - 1)
        assert not any(
            exceeds_tolerance(ring, start, end) for start, end in pairwise(positions)
        )
        for i in range(1, len(simplified) - 1):
            degenerate_if_removed = len(set(simplified[:i] + simplified[i + 1 :])) < 3
            assert degenerate_if_removed or exceeds_tolerance(
                ring, positions[i - 1], positions[i + 1]
            )


@pytest.fixture
def maps(table):
    area = {"country": "Canada", "area_name": "North", "area_admin_level": 4}
    entry = {
        "state_province": "north",
        "country": "CANADA",
        "latitude": 0.0,
        "longitude": 5.0,
    }
    boundary_tags = {"boundary": "administrative", "name": "Bounded"}
    relations = [
        {
            "relation_id": 1,
            "tags": boundary_tags,
            "members": [way((0, 0), (1, 0), (0, 1))],
        },
        {
            "relation_id": 2,
            "tags": {"addr:postcode": "a 1"},
            "members": [way(*square(0, 0))],
        },
        {
            "relation_id": 3,
            "tags": {"addr:postcode": "A1"},
            "members": [way(*square(1, 0))],
        },
    ]
    return enrichment.GeoReferenceTables(
        table(
            "gazetteer",
            *(entry | {"place_id": 1, "city": city} for city in ("Bounded", "Dot")),
        ),
        table("map_relations", *(area | relation for relation in relations)),
        table(
            "address_nodes",
            area | {"tags": {"addr:city": "Posted", "addr:postcode": "A 1"}},
        ),
    )


@pytest.fixture
def resellers(table):
    entered_location = {"latitude": 9.0, "longitude": 9.0, "city_shape": "POINT(9 9)"}
    rows = [
        {"city": "Bounded"},
        {"city": "Bounded", **entered_location},
        {"city": "Posted", "latitude": 9.0},
        {"city": "Dot"},
        {"city": "Unknown", "city_shape": "POINT(9 9)"},
        {"city": None, "latitude": 9.0},
    ]
    defaults = {
        "state_province": "North",
        "country_region": "Canada",
        "reseller_name": "kept",
    }
    return table(
        "resellers",
        *(defaults | row | {"reseller_key": str(i)} for i, row in enumerate(rows)),
    )


def collect_sources_and_latitudes(resellers_df):
    return [
        row[1:]
        for row in collect_sorted_rows(
            resellers_df, "reseller_key", "shape_source", "latitude"
        )
    ]


def test_postal_enrichment_pass_in_isolation(resellers, maps):
    enriched_df = enrichment.enrich_postal_shapes(resellers, maps, overwrite_nulls=True)
    result = collect_sorted_rows(
        enriched_df, "reseller_key", "updated", "latitude", "shape_area", "city_shape"
    )
    point_row = (True, 0.0, None, "POINT(5.0000000 0.0000000)")
    assert [row[1:] for row in result[:2] + result[3:]] == [
        point_row,
        point_row,
        point_row,
        (False, None, None, "POINT(9 9)"),
        (False, 9.0, None, None),
    ]
    assert result[2][1:4] == (True, None, 2.0) and result[2][4].startswith("POLYGON((")


def test_place_with_invalid_postal_geometry_stays_pending(table, resellers, maps):
    area = {"country": "Canada", "area_name": "North", "area_admin_level": 4}
    tags = {"addr:city": "Dot", "addr:postcode": "Z9"}
    invalid_relation = area | {
        "relation_id": 9,
        "tags": tags,
        "members": [way(*square(500, 0))],
    }
    maps = maps._replace(
        map_relations=maps.map_relations.union(
            table("map_relations", invalid_relation)
        ),
        address_nodes=maps.address_nodes.union(
            table("address_nodes", area | {"tags": tags})
        ),
    )
    enriched_df = enrichment.enrich_postal_shapes(resellers, maps, overwrite_nulls=True)
    affected_df = enriched_df.where("city IN ('Dot', 'Posted')")
    assert collect_sorted_rows(
        affected_df, "city", "shape_failed", "updated", "shape_source"
    ) == [
        ("Dot", True, False, "none"),
        ("Posted", False, True, "postal"),
    ]


def test_fallback_pass_persists_fuzzy_matches_and_is_idempotent(table, maps, warehouse):
    input_columns = (
        "reseller_key",
        "city",
        "state_province",
        "country_region",
        "latitude",
        "city_shape",
    )
    rows = [
        ("0", "Dot", "North", "Canada"),
        ("1", "Bonded", "North", "Canada", 9.0),
        ("2", "Bounded", None, "Can.", None, "POINT(9 9)"),
        ("3", "Unheard-of", "North", "Canada", 9.0),
        ("4", None, None, None),
    ]
    reseller_table = warehouse["Reseller"]
    reseller_table.replace(
        table("resellers", *(dict(zip(input_columns, row)) for row in rows))
    )
    enriched_df = enrichment.enrich_resellers(
        reseller_table, maps, "first", last_pass=3
    )
    expected_wkt = "POINT(5.0000000 0.0000000)"
    output_columns = (
        "coordinate_source",
        "place_id",
        "latitude",
        "shape_source",
        "city_shape",
    )
    assert collect_sorted_rows(enriched_df, "reseller_key", *output_columns) == [
        ("0", "kept", None, 0.0, "point", expected_wkt),
        ("1", "near_spelling", 1, 0.0, "rescued_point", expected_wkt),
        ("2", "free_text", 1, 0.0, "entered", "POINT(9 9)"),
        ("3", "too_coarse", None, 9.0, "none", None),
        ("4", "none", None, None, "none", None),
    ]
    assert collect_sorted_rows(
        enrichment.enrich_resellers(reseller_table, maps, "again", last_pass=3)
    ) == collect_sorted_rows(enriched_df)


def test_geocoding_returns_one_row_per_address_text(spark, folder):
    result = geo.geocode_address_texts(spark, folder).collect()
    ids_sql = "SELECT text_id FROM address_texts ORDER BY 1"
    assert sorted(row[:1] for row in result) == run_sql(folder, ids_sql)[1]
    assert all((row.place_id is None) == (row.match_level is None) for row in result)
    assert {"city", "state", None} <= {row.match_level for row in result}


def test_nearest_site_handles_antimeridian_and_dense_clusters(frame):
    rng = random.Random(5)

    def generate_points(
        latitude: float, longitude: float, spread: float, count: int
    ) -> list[tuple]:
        offsets = [
            [rng.uniform(-spread, spread) for _ in range(2)] for _ in range(count)
        ]
        return [(latitude + a, (longitude + b + 180) % 360 - 180) for a, b in offsets]

    def to_unit_vector(position: tuple) -> tuple:
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    def chord_distance(point_a: tuple, point_b: tuple) -> float:
        return math.dist(to_unit_vector(point_a), to_unit_vector(point_b))

    clusters = [(0, 180, 1, 40), (50, 10, 1e-4, 80), (89, 0, 1, 20), (0, 0, 80, 60)]
    sites, points = (
        [p for cluster in clusters for p in generate_points(*cluster)] for _ in range(2)
    )
    schema = "{} int, latitude double, longitude double"
    nearest_df = find_nearest_sites(
        frame(schema.format("point"), *((i, *p) for i, p in enumerate(points))),
        frame(schema.format("site"), *((i, *p) for i, p in enumerate(sites * 2))),
        "site",
        sites_per_point=4,
    )
    assert sorted(collect_sorted_rows(nearest_df, "point", "site")) == [
        (i, min(range(len(sites)), key=lambda site: chord_distance(point, sites[site])))
        for i, point in enumerate(points)
    ]


def test_two_pass_enrichment_resumes_without_data_loss(resellers, maps, warehouse):
    reseller_table = warehouse["Reseller"]
    reseller_table.replace(resellers)
    enrichment.enrich_resellers(reseller_table, maps, "run", last_pass=1)
    without_boundaries = maps._replace(
        map_relations=maps.map_relations.where("relation_id > 1")
    )
    enriched_df = enrichment.enrich_resellers(reseller_table, without_boundaries, "run")

    assert len(reseller_table.commits()) == 3
    assert collect_sources_and_latitudes(enriched_df) == [
        ("boundary", 0),
        ("boundary", 0),
        ("postal", 9),
        ("point", 0),
        ("entered", None),
        ("none", 9),
    ]
    assert collect_sorted_rows(enriched_df.select("reseller_name").distinct()) == [
        ("kept",)
    ]
    committed_df = warehouse.spark.read.parquet(reseller_table.commits()[-1].path)
    assert committed_df.schema["city_shape"].metadata == {"srid": 4326}
    assert collect_sorted_rows(
        enrichment.enrich_resellers(reseller_table, maps, "again")
    ) == collect_sorted_rows(enriched_df)
