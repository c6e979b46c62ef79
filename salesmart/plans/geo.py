"""Jobs for geocoding resellers and processing boundary geometries."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, size, when

from salesmart.functions.parsing import is_missing
from salesmart.functions.wkt import polygon_wkt
from salesmart.geo import (
    adjacency,
    comparison,
    containment,
    dissolve,
    enrichment,
    free_text,
    geocoding,
    markets,
    nearest,
    places,
    postal,
    repair,
    rings,
    simplify,
    stitching,
)
from salesmart.geo.enrichment import GeoReferenceTables
from salesmart.model import PLACE_COLUMNS
from salesmart.operators.rows import union_by_name
from salesmart.sources.inputs import Inputs
from salesmart.sources.warehouse import Warehouse


def load_map_tables(inputs: Inputs) -> GeoReferenceTables:
    """Load the gazetteer, map relations and address nodes."""
    return GeoReferenceTables(*(inputs[name] for name in GeoReferenceTables._fields))


def _get_reseller_places(inputs: Inputs) -> DataFrame:
    return places.places(inputs["resellers"])


def _get_postal_rings(inputs: Inputs) -> DataFrame:
    return postal.match_postal_boundaries(
        _get_reseller_places(inputs), inputs["address_nodes"], inputs["map_relations"]
    )


def _get_city_boundaries(inputs: Inputs) -> DataFrame:
    return rings.match_city_boundaries(
        _get_reseller_places(inputs), inputs["map_relations"]
    )


def _get_boundary_rings(inputs: Inputs) -> DataFrame:
    return rings.extract_outer_rings(_get_city_boundaries(inputs))


def pending_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unresolved locations for each enrichment pass."""
    resellers = Inputs(spark, data_dir)["resellers"]
    return union_by_name(
        places.find_pending_locations(resellers, required_cols).select(
            lit(pass_no).alias("pass_no"), "*"
        )
        for pass_no, required_cols in enrichment.REQUIRED_COLUMNS_BY_PASS.items()
    )


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each reseller location to its best gazetteer match."""
    inputs = Inputs(spark, data_dir)
    return geocoding.geocode_locations(
        _get_reseller_places(inputs), inputs["gazetteer"]
    )


def geocode_misspelt_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode locations that have no exact match by fuzzy matching on city name."""
    inputs = Inputs(spark, data_dir)
    return geocoding.geocode_fuzzy(_get_reseller_places(inputs), inputs["gazetteer"])


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each reseller's available address fields and geocode them as free text."""
    inputs = Inputs(spark, data_dir)
    resellers = inputs["resellers"].select("reseller_key", *PLACE_COLUMNS)
    address_text = concat_ws(
        ", ", *(when(~is_missing(c), col(c)) for c in PLACE_COLUMNS)
    )
    addresses = resellers.select(
        "reseller_key", address_text.alias("address_text")
    ).distinct()
    return free_text.geocode_free_text(addresses, "address_text", inputs["gazetteer"])


def geocode_address_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode user-entered addresses to a city, falling back to a state or country."""
    inputs = Inputs(spark, data_dir)
    return free_text.geocode_free_text(
        inputs["address_texts"], "address_text", inputs["gazetteer"]
    )


def entered_coordinate_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between resellers' manually entered and geocoded coordinates."""
    inputs = Inputs(spark, data_dir)
    return geocoding.compute_coordinate_offsets(
        inputs["resellers"], inputs["gazetteer"]
    )


def outer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the outer ways of all map relations to closed WKT polygons."""
    rings_df = rings.extract_outer_rings(Inputs(spark, data_dir)["map_relations"])
    return rings.shapes_to_wkt(
        rings_df.select("relation_id", "member_position", "was_open", "ring")
    )


def city_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reseller location to its administrative boundary relations."""
    return _get_city_boundaries(Inputs(spark, data_dir)).drop("members")


def shapes_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the boundary rings of each reseller location as WKT."""
    return rings.shapes_to_wkt(_get_boundary_rings(Inputs(spark, data_dir)))


def collect_multipolygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each reseller location's boundary rings into a multipolygon, without dissolving."""
    return rings.collect_multipolygon(
        _get_boundary_rings(Inputs(spark, data_dir)), PLACE_COLUMNS
    )


def point_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reseller location's boundary, falling back to its geocoded point."""
    geocoded = geocode_locations(spark, data_dir).select(
        *PLACE_COLUMNS, "latitude", "longitude"
    )
    shapes = collect_multipolygon(spark, data_dir).drop("ring_count")
    return enrichment.point_fallback(geocoded.join(shapes, PLACE_COLUMNS, "left"))


def normalize_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the postal code of each address node using country-specific rules."""
    nodes = postal.normalize_postal_codes(Inputs(spark, data_dir)["address_nodes"])
    return nodes.select("node_id", "country", "raw_code", "postal_code").distinct()


def city_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct postal codes of the addresses in each reseller location."""
    inputs = Inputs(spark, data_dir)
    return postal.collect_city_postal_codes(
        _get_reseller_places(inputs), inputs["address_nodes"]
    )


def stray_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reseller location's postal codes that occur more often in another city."""
    inputs = Inputs(spark, data_dir)
    return postal.find_outlier_postal_codes(
        _get_reseller_places(inputs), inputs["address_nodes"]
    )


def postal_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outer rings of each reseller location's postal areas as WKT."""
    return rings.shapes_to_wkt(_get_postal_rings(Inputs(spark, data_dir))).drop(
        "point_count"
    )


def dissolve_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each reseller location's postal areas into a single geometry."""
    shapes = dissolve.dissolve_polygons(
        _get_postal_rings(Inputs(spark, data_dir)), PLACE_COLUMNS
    )
    return shapes.drop("hole_count", "rings_off_globe").withColumnRenamed(
        "shape_wkt", "city_shape"
    )


def city_shape_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well postal areas approximate the city boundary for locations with both."""
    inputs = Inputs(spark, data_dir)
    return comparison.compare_shapes(
        _get_boundary_rings(inputs), _get_postal_rings(inputs), PLACE_COLUMNS
    )


def enrich_city_boundaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the first enrichment pass and write the resellers.

    A failed lookup overwrites a pending location's existing values with nulls.
    """
    inputs = Inputs(spark, data_dir)
    enriched = enrichment.enrich_city_boundaries(
        inputs["resellers"].distinct(),
        inputs["gazetteer"],
        inputs["map_relations"],
        overwrite_nulls=True,
    )
    written_df = Warehouse(spark, output_dir)["Reseller"].replace(enriched)
    return written_df.select(
        "reseller_key", "latitude", "longitude", "city_shape", "updated"
    )


def enrich_postal_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run only the second enrichment pass and write the resellers.

    A failed lookup overwrites a reseller's existing coordinates with nulls.
    """
    inputs = Inputs(spark, data_dir)
    enriched = enrichment.enrich_postal_shapes(
        inputs["resellers"].distinct(), load_map_tables(inputs), overwrite_nulls=True
    )
    written_df = Warehouse(spark, output_dir)["Reseller"].replace(enriched)
    outcome = (
        when(~col("updated"), "untouched")
        .when(col("shape_source") == "postal", "dissolved")
        .otherwise("point")
    )
    return written_df.select(
        "reseller_key",
        outcome.alias("outcome"),
        "latitude",
        "longitude",
        "shape_area",
        "city_shape",
    )


def enrich_resellers_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run both enrichment passes on the Reseller table in separate calls, preserving valid values.

    Pass the ``run_id`` of an interrupted run to resume after its last committed pass.
    """
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, output_dir)["Reseller"]
    table.create_if_absent(inputs["resellers"].distinct())
    run_id = run_id or uuid.uuid4().hex
    enrichment.enrich_resellers(table, load_map_tables(inputs), run_id, last_pass=1)
    enriched = enrichment.enrich_resellers(table, load_map_tables(inputs), run_id)
    return enriched.select(
        "reseller_key", "latitude", "longitude", "shape_source", "city_shape"
    )


def enrich_rescued_resellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run both enrichment passes, then backfill missing coordinates using fuzzy matching."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, output_dir)["Reseller"]
    table.create_if_absent(inputs["resellers"].distinct())
    run_id = run_id or uuid.uuid4().hex
    return enrichment.enrich_resellers(
        table, load_map_tables(inputs), run_id, last_pass=3
    ).select(
        "reseller_key",
        "coordinate_source",
        "place_id",
        "latitude",
        "longitude",
        "shape_source",
        "city_shape",
    )


def nearest_reseller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest reseller to each address node, to show catchment areas and coverage gaps."""
    inputs = Inputs(spark, data_dir)
    best_entries = geocoding.select_best_entries(inputs["gazetteer"])
    resellers = geocoding.fill_coordinates(inputs["resellers"], best_entries)
    nodes = inputs["address_nodes"].selectExpr(
        "node_id", "lat AS latitude", "lon AS longitude"
    )
    nearest_df = nearest.find_nearest_sites(nodes.distinct(), resellers, "reseller_key")
    return nearest_df.select("node_id", "reseller_key", "distance_km")


def addresses_in_city_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the address nodes in each administrative boundary, and those whose city matches it."""
    inputs = Inputs(spark, data_dir)
    return containment.count_addresses_in_boundaries(
        inputs["map_relations"], inputs["address_nodes"]
    )


def stitch_boundary_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch split boundary ways into rings and report any that do not close."""
    return stitching.stitch_ways(Inputs(spark, data_dir)["map_relations"])


def repair_boundary_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a valid polygon with holes from each relation's ways, for use in a spatial database."""
    return repair.repair_shapes(Inputs(spark, data_dir)["map_relations"])


def repair_damaged_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair hand-drawn boundaries into valid polygons and report the fixes applied."""
    return repair.repair_shapes(Inputs(spark, data_dir)["damaged_relations"])


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify administrative boundary rings for map display."""
    relations = Inputs(spark, data_dir)["map_relations"].where(
        rings.is_administrative()
    )
    rings_df = rings.extract_outer_rings(relations).withColumn(
        "point_count", size("ring")
    )
    return simplify.simplify_rings(rings_df).select(
        "relation_id",
        "member_position",
        "point_count",
        size("ring").alias("kept_count"),
        polygon_wkt("ring").alias("ring_wkt"),
    )


def postal_area_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postal areas that share a border into connected components."""
    return adjacency.postal_area_components(Inputs(spark, data_dir)["map_relations"])


def reseller_market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geocoded reseller cities into markets by proximity."""
    inputs = Inputs(spark, data_dir)
    return markets.cluster_markets(inputs["resellers"], inputs["gazetteer"])
