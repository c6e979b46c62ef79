"""Enrichment passes that add city coordinates and shapes to resellers.

Each pass resolves the distinct places that are still pending and applies the results to all
resellers in those places. The first looks up an administrative boundary; the second dissolves the
city's postal areas and falls back to a point. An optional third pass uses fuzzy matching to
backfill resellers that still have no coordinates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from salesmart.functions.columns import column
from salesmart.functions.wkt import SRID, point_wkt
from salesmart.geo.dissolve import dissolve_polygons
from salesmart.geo.free_text import geocode_free_text
from salesmart.geo.geocoding import geocode_locations, geocode_fuzzy
from salesmart.geo.places import places
from salesmart.geo.postal import match_postal_boundaries
from salesmart.geo.rings import (
    match_city_boundaries,
    collect_multipolygon,
    extract_outer_rings,
)
from salesmart.model import GEO_COLUMNS, PLACE_COLUMNS
from salesmart.operators.cleaning import add_missing_columns, filter_incomplete
from salesmart.operators.joins import SALT_COLUMN, lookup, salt_hot_keys, update_from
from salesmart.operators.rows import union_by_name
from salesmart.runtime import materialize, get_shuffle_partitions
from salesmart.sources.warehouse import Table

# A null in any of these columns marks a reseller's place as pending for that pass.
REQUIRED_COLUMNS_BY_PASS = {1: list(GEO_COLUMNS), 2: ["city_shape"]}
# Shapes with more resellers than this are salted across several tasks to limit skew.
RESELLERS_PER_SALT = 1000


class GeoReferenceTables(NamedTuple):
    """Reference tables used in place of external geocoding and map services."""

    gazetteer: DataFrame
    map_relations: DataFrame
    address_nodes: DataFrame


def with_geo_columns(resellers: DataFrame) -> DataFrame:
    """Add any missing geo columns, plus ``shape_source`` to record the origin of the shape."""
    with_columns = add_missing_columns(
        resellers, {**GEO_COLUMNS, "shape_source": "string"}
    )
    default_source = when(col("city_shape").isNull(), "none").otherwise("entered")
    return with_columns.withColumn(
        "shape_source", coalesce("shape_source", default_source)
    )


def point_fallback(located: DataFrame) -> DataFrame:
    """Fill a null ``city_shape`` with a WKT point when both coordinates are present."""
    point = point_wkt("longitude", "latitude")
    return located.withColumn("city_shape", coalesce("city_shape", point))


def _shape_digest() -> Column:
    """Hash ``city_shape`` so that joins carry a small digest instead of megabytes of WKT."""
    return unhex(sha2("city_shape", 256))


def _restore_shapes(hashed_resellers: DataFrame, *sources: DataFrame) -> DataFrame:
    """Replace each ``_shape_digest`` with the matching shape from ``sources``.

    Only distinct shapes are shuffled, and hot keys are salted across several tasks.
    """
    shapes = (
        union_by_name(source.select("city_shape") for source in sources)
        .dropna()
        .distinct()
    )
    materialized = materialize(hashed_resellers, "digested-resellers")
    resellers, shapes = salt_hot_keys(
        materialized.withColumn("_digest", coalesce("city_shape", lit(b""))).drop(
            "city_shape"
        ),
        shapes.withColumn("_digest", _shape_digest()),
        ["_digest"],
        spread_by="reseller_key",
        rows_per_salt=RESELLERS_PER_SALT,
    )
    repartitioned = resellers.repartition(
        get_shuffle_partitions(resellers), "_digest", SALT_COLUMN
    )
    return repartitioned.join(shapes, ["_digest", SALT_COLUMN], "left").select(
        *map(column, hashed_resellers.columns)
    )


def _apply_place_updates(
    resellers: DataFrame,
    updates: DataFrame,
    overwrite_nulls: bool,
    unless: str | None = None,
) -> DataFrame:
    """Apply each place's update to all resellers in that place."""
    updates = materialize(updates.drop("place_id", "candidate_count"), "answers")
    updated = update_from(
        resellers.withColumn("city_shape", _shape_digest()),
        updates.withColumn("city_shape", _shape_digest()),
        PLACE_COLUMNS,
        overwrite_nulls=overwrite_nulls,
        matched_as="updated",
        unless=unless,
    )
    enriched = _restore_shapes(
        updated.fillna("none", "shape_source"), resellers, updates
    )
    return enriched.withMetadata("city_shape", {"srid": SRID})


def enrich_city_boundaries(
    resellers: DataFrame,
    gazetteer: DataFrame,
    relations: DataFrame,
    *,
    overwrite_nulls: bool = False,
) -> DataFrame:
    """Add coordinates and city boundaries (pass 1), setting ``updated`` for pending places.

    A lookup miss preserves existing values, column by column, unless ``overwrite_nulls`` is set.
    """
    resellers = with_geo_columns(resellers)
    pending = places(filter_incomplete(resellers, REQUIRED_COLUMNS_BY_PASS[1]))
    shapes = collect_multipolygon(
        extract_outer_rings(match_city_boundaries(pending, relations)), PLACE_COLUMNS
    )
    shapes = shapes.select(
        *PLACE_COLUMNS, "city_shape", lit("boundary").alias("shape_source")
    )
    updates = geocode_locations(pending, gazetteer).join(shapes, PLACE_COLUMNS, "left")
    return _apply_place_updates(resellers, updates, overwrite_nulls)


def enrich_postal_shapes(
    resellers: DataFrame, maps: GeoReferenceTables, *, overwrite_nulls: bool = False
) -> DataFrame:
    """Add shapes dissolved from postal areas (pass 2), along with ``shape_area`` and ``updated``.

    Places with neither postal areas nor coordinates are unchanged. Places with only postal areas keep
    their resellers' coordinates unless ``overwrite_nulls`` is set. If the areas yield no shape,
    because all are out of range or the outline is invalid, the place is flagged ``shape_failed`` and
    otherwise unchanged, so it stays pending.
    """
    resellers = add_missing_columns(
        with_geo_columns(resellers), {"shape_area": "double"}
    )
    pending = materialize(
        places(filter_incomplete(resellers, REQUIRED_COLUMNS_BY_PASS[2])),
        "pending-places",
    )
    rings = match_postal_boundaries(pending, maps.address_nodes, maps.map_relations)
    shapes = dissolve_polygons(rings, PLACE_COLUMNS).selectExpr(
        *PLACE_COLUMNS,
        "shape_area",
        "shape_wkt AS city_shape",
        "'postal' AS shape_source",
        "shape_wkt IS NULL OR rings_off_globe = ring_count AS shape_failed",
    )
    updates = (
        geocode_locations(pending, maps.gazetteer)
        .join(shapes, PLACE_COLUMNS, "left")
        .fillna("point", "shape_source")
        .transform(point_fallback)
        .where("city_shape IS NOT NULL OR shape_failed")
    )
    return _apply_place_updates(
        resellers, updates, overwrite_nulls, unless="shape_failed"
    )


def backfill_reseller_coordinates(
    resellers: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Backfill missing coordinates (pass 3), adding ``coordinate_source`` and the matched ``place_id``.

    Resellers with both coordinates are marked ``kept``. The rest take both from a fuzzy city match
    (``near_spelling``) or else from their address (``free_text``), plus a point if they have no shape.
    They are unchanged if the address matches only a state or country (``too_coarse``) or nothing
    (``none``). Rows backfilled by an earlier run keep their source.
    """
    output_columns = {"coordinate_source": "string", "place_id": "bigint"}
    resellers = add_missing_columns(with_geo_columns(resellers), output_columns)
    with_address = resellers.withColumns(
        {"city_shape": _shape_digest(), "_address": concat_ws(", ", *PLACE_COLUMNS)}
    )
    needs_backfill = col("latitude").isNull() | col("longitude").isNull()
    backfill_columns = ("place_id", "latitude", "longitude")
    entry = struct(*backfill_columns)

    fuzzy_matches = geocode_fuzzy(
        places(with_address.where(needs_backfill)), gazetteer
    ).where("place_id IS NOT NULL")
    addresses = with_address.where(needs_backfill).select("_address").distinct()
    text_matches = geocode_free_text(addresses, "_address", gazetteer)
    joined = with_address.transform(
        lookup,
        fuzzy_matches.select(*PLACE_COLUMNS, entry.alias("_near")),
        PLACE_COLUMNS,
    ).transform(
        lookup,
        text_matches.select("_address", entry.alias("_free"), "match_level"),
        "_address",
    )

    match_level = col("match_level")
    previous_source = col("coordinate_source")
    source = (
        when(
            ~needs_backfill,
            when(col("place_id").isNotNull(), previous_source).otherwise("kept"),
        )
        .when(col("_near").isNotNull(), "near_spelling")
        .when(match_level == "city", "free_text")
        .when(match_level.isNotNull(), "too_coarse")
        .otherwise("none")
    )
    matched_entry = when(
        needs_backfill, coalesce("_near", when(match_level == "city", col("_free")))
    )
    use_point_shape = matched_entry.isNotNull() & col("city_shape").isNull()
    updates = {name: coalesce(matched_entry[name], name) for name in backfill_columns}
    updates |= {
        "coordinate_source": source,
        "_point": point_wkt(matched_entry.longitude, matched_entry.latitude),
        "shape_source": when(use_point_shape, "rescued_point").otherwise(
            col("shape_source")
        ),
    }
    backfilled = joined.withColumns(updates).drop(
        "_address", "_near", "_free", "match_level"
    )
    return (
        _restore_shapes(backfilled, resellers)
        .withColumn("city_shape", coalesce("city_shape", "_point"))
        .drop("_point")
        .withMetadata("city_shape", {"srid": SRID})
    )


def enrich_resellers(
    table: Table, maps: GeoReferenceTables, run_id: str, last_pass: int = 2
) -> DataFrame:
    """Run the enrichment passes on the reseller table, committing after each one.

    Lookup misses never erase values. A rerun with the same ``run_id`` resumes after the last commit.
    """
    passes = {
        1: lambda resellers: enrich_city_boundaries(
            resellers, maps.gazetteer, maps.map_relations
        ),
        2: lambda resellers: enrich_postal_shapes(resellers, maps),
        3: lambda resellers: backfill_reseller_coordinates(resellers, maps.gazetteer),
    }
    for pass_number in range(1, last_pass + 1):
        label = f"{run_id}.geo{pass_number}"
        if not table.has(label):
            table.replace(
                passes[pass_number](table.read()).drop("updated", "shape_area"), label
            )
    return table.read()
