"""Geocode places by joining them to a gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from salesmart.functions.addresses import distance_km, normalize_place_name
from salesmart.geo.spelling import fuzzy_match_names
from salesmart.model import PLACE_COLUMNS
from salesmart.operators.joins import lookup

NORMALIZED_PLACE_COLUMNS = ["_city", "_state", "_country"]


def _normalize_place_names(df: DataFrame, source_columns: list[str]) -> DataFrame:
    return df.withColumns(
        {
            target: normalize_place_name(source)
            for target, source in zip(NORMALIZED_PLACE_COLUMNS, source_columns)
        }
    )


def select_best_entries(gazetteer: DataFrame) -> DataFrame:
    """Return the best ``entry`` and the ``candidate_count`` per normalized city, state and country.

    Entries without coordinates are ignored. The rest rank by importance (nulls lowest), then by id.
    """
    entry = struct("importance", "place_id", "latitude", "longitude", "city")
    with_coordinates = gazetteer.dropna(subset=["latitude", "longitude"])
    return (
        _normalize_place_names(with_coordinates, ["city", "state_province", "country"])
        .groupBy(*NORMALIZED_PLACE_COLUMNS)
        .agg(F.max(entry).alias("entry"), count("*").alias("candidate_count"))
    )


def geocode_locations(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``place_id``, ``latitude``, ``longitude`` and ``candidate_count`` (nulls and 0 if unmatched).

    Matching ignores case and leading or trailing spaces.
    """
    return lookup(
        _normalize_place_names(places, PLACE_COLUMNS),
        select_best_entries(gazetteer),
        NORMALIZED_PLACE_COLUMNS,
    ).select(
        *places.columns,
        "entry.place_id",
        "entry.latitude",
        "entry.longitude",
        coalesce("candidate_count", lit(0)).alias("candidate_count"),
    )


def geocode_fuzzy(
    places: DataFrame, gazetteer: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return places with no exact match, each with the closest city by edit distance in its state."""
    region_columns = NORMALIZED_PLACE_COLUMNS[1:]
    entries = select_best_entries(gazetteer)
    unmatched = lookup(
        _normalize_place_names(places, PLACE_COLUMNS),
        entries,
        NORMALIZED_PLACE_COLUMNS,
        "left_anti",
    )
    unmatched = unmatched.withColumnRenamed("_city", "asked")
    candidates = entries.withColumnRenamed("_city", "known")
    best_matches = (
        fuzzy_match_names(unmatched, candidates, region_columns, max_edits)
        .transform(lookup, candidates, [*region_columns, "known"], "inner")
        .groupBy(*region_columns, "asked")
        .agg(
            F.min("edit_count").alias("edit_count"),
            max_by("entry", struct(-col("edit_count"), "entry")).alias("entry"),
        )
    )
    return lookup(unmatched, best_matches, [*region_columns, "asked"]).select(
        *places.columns,
        "entry.place_id",
        col("entry.city").alias("matched_city"),
        "edit_count",
        "entry.latitude",
        "entry.longitude",
    )


def fill_coordinates(resellers: DataFrame, entries: DataFrame) -> DataFrame:
    """Fill both coordinates from ``select_best_entries`` if either is null, and record the source."""
    has_coordinates = col("latitude").isNotNull() & col("longitude").isNotNull()
    use_gazetteer = ~has_coordinates & col("entry").isNotNull()
    updates = {
        name: when(use_gazetteer, col("entry")[name]).otherwise(col(name))
        for name in ("latitude", "longitude")
    }
    source = when(has_coordinates, "entered").when(use_gazetteer, "gazetteer")
    updates["coordinate_source"] = source.otherwise("none")
    joined = lookup(
        _normalize_place_names(resellers, PLACE_COLUMNS),
        entries.select(*NORMALIZED_PLACE_COLUMNS, "entry"),
        NORMALIZED_PLACE_COLUMNS,
    )
    return joined.withColumns(updates).drop(*NORMALIZED_PLACE_COLUMNS, "entry")


def compute_coordinate_offsets(resellers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the ``distance_km`` between each reseller's own coordinates and its gazetteer entry."""
    with_coordinates = resellers.dropna(subset=["latitude", "longitude"]).select(
        "reseller_key", *PLACE_COLUMNS, struct("latitude", "longitude").alias("entered")
    )
    distance = distance_km(col("entered"), struct("latitude", "longitude"))
    return (
        geocode_locations(with_coordinates.distinct(), gazetteer)
        .where(col("place_id").isNotNull())
        .select("reseller_key", "place_id", distance.alias("distance_km"))
    )
