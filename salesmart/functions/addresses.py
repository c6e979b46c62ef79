"""Helpers for normalizing place names and postcodes, reading map tags and computing distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    lit,
    lower,
    radians,
    replace,
    sin,
    sqrt,
    substring_index,
    trim,
    try_element_at,
    upper,
    when,
)

from salesmart.functions.columns import column

# Countries whose postcodes may have a hyphenated suffix, and countries whose postcodes may contain
# spaces and mixed case. Postcodes from all other countries are left unchanged.
SUFFIXED_POSTCODE_COUNTRIES = ("United States",)
SPACED_POSTCODE_COUNTRIES = ("Canada", "United Kingdom")

EARTH_RADIUS_KM = 6371.0


def normalize_place_name(name: Column | str) -> Column:
    """Trim and lowercase a place name. Accents are preserved."""
    return lower(trim(column(name)))


def normalize_postcode(postcode: Column | str, country: Column | str) -> Column:
    """Normalize a postcode to the country-specific form used to match addresses to postal areas."""
    postcode = column(postcode)
    country = column(country)
    return (
        when(
            country.isin(*SUFFIXED_POSTCODE_COUNTRIES),
            substring_index(postcode, "-", 1),
        )
        .when(
            country.isin(*SPACED_POSTCODE_COUNTRIES), upper(replace(postcode, lit(" ")))
        )
        .otherwise(postcode)
    )


def get_tag(name: str) -> Column:
    """Return the value of a map feature's tag, or null if the tag is missing."""
    return try_element_at("tags", lit(name))


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two ``latitude``/``longitude`` structs."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(point_a[field] - point_b[field]) / 2), 2)

    cos_lat_product = cos(radians(point_a.latitude)) * cos(radians(point_b.latitude))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1).otherwise(half_chord))
