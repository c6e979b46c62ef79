"""Format geometries as well-known text (WKT), longitude first and with seven decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit, transform

from salesmart.functions.columns import column

SRID = 4326


def _format_degrees(value: Column) -> Column:
    # Unlike cast, try_cast avoids scientific notation for small decimals in every SQL mode.
    return value.try_cast("decimal(18,7)").try_cast("string")


def _format_position(lon: Column, lat: Column) -> Column:
    return concat(_format_degrees(lon), lit(" "), _format_degrees(lat))


def point_wkt(lon: Column | str, lat: Column | str) -> Column:
    """Return ``POINT(x y)``, or null if either coordinate is null. Zero is a valid coordinate."""
    return concat(lit("POINT("), _format_position(column(lon), column(lat)), lit(")"))


def polygon_body(ring: Column | str) -> Column:
    """Format a closed ring of ``lon``/``lat`` points as ``((x y, x y, ...))``."""
    positions = transform(
        column(ring), lambda point: _format_position(point.lon, point.lat)
    )
    return concat(lit("(("), array_join(positions, ", "), lit("))"))


def polygon_wkt(ring: Column | str) -> Column:
    """Format a closed ring of points as ``POLYGON((x y, ...))``."""
    return concat(lit("POLYGON"), polygon_body(ring))


def multipolygon_wkt(polygon_bodies: Column | str) -> Column:
    """Format an array of ``polygon_body`` strings as ``MULTIPOLYGON(((x y, ...)), ...)``."""
    return concat(
        lit("MULTIPOLYGON("), array_join(column(polygon_bodies), ", "), lit(")")
    )
