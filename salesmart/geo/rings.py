"""Extract ways and outer rings from map relations and build city boundaries from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_remove,
    array_size,
    col,
    collect_list,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from salesmart.functions.addresses import get_tag
from salesmart.functions.wkt import multipolygon_wkt, polygon_body, polygon_wkt
from salesmart.model import PLACE_COLUMNS
from salesmart.operators.joins import lookup

STATE_ADMIN_LEVEL = 4


def _drop_null_points(points: Column) -> Column:
    return F.filter(points, lambda point: point.lon.isNotNull() & point.lat.isNotNull())


def has_distinct_points(points: Column, min_count: int) -> Column:
    """Check that the array has at least ``min_count`` distinct points, in linear time."""
    for _ in range(min_count - 1):
        points = array_remove(points, get(points, 0))
    return array_size(points) > 0


def ways_with_role(role: str) -> Column:
    """Return a relation's ways with the given role as ``member_position`` and non-null ``points``."""

    def to_way(member: Column, position: Column) -> Column:
        is_matching_way = (member.member_type == "way") & (member.member_role == role)
        points = _drop_null_points(member.points).alias("points")
        return when(is_matching_way, struct(position.alias("member_position"), points))

    return array_compact(transform("members", to_way))


def is_administrative() -> Column:
    """Check whether a relation is the boundary of a city or another administrative area."""
    return get_tag("boundary") == "administrative"


def extract_outer_rings(relations: DataFrame) -> DataFrame:
    """Return one closed ``ring`` per outer way that has at least three distinct points.

    Ways are not stitched together: an open way (``was_open``) is closed by appending its first
    point. The relation's other columns are preserved.
    """
    points = col("points")
    was_open = get(points, 0) != try_element_at(points, lit(-1))
    ring = when(was_open, concat(points, F.slice(points, 1, 1))).otherwise(points)
    return (
        relations.select("*", inline(ways_with_role("outer")))
        .where(has_distinct_points(points, 3))
        .withColumns({"was_open": was_open, "ring": ring})
        .drop("members", "points")
    )


def shapes_to_wkt(rings: DataFrame) -> DataFrame:
    """Replace the ``ring`` column with ``point_count`` and ``ring_wkt``."""
    new_columns = {"point_count": size("ring"), "ring_wkt": polygon_wkt("ring")}
    return rings.withColumns(new_columns).drop("ring")


def match_city_boundaries(places: DataFrame, relations: DataFrame) -> DataFrame:
    """Return the administrative relations that exactly match a place's city, state and country."""
    is_state_level = col("area_admin_level") == STATE_ADMIN_LEVEL
    boundaries = relations.where(is_administrative() & is_state_level).select(
        get_tag("name"), "area_name", "country", "relation_id", "members"
    )
    return lookup(
        boundaries.toDF(*PLACE_COLUMNS, "relation_id", "members"),
        places,
        PLACE_COLUMNS,
        "left_semi",
    )


def collect_multipolygon(rings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rings by key into ``ring_count`` and a ``city_shape`` with one polygon per ring.

    Rings are serialized to WKT before the shuffle, so only the output text is collected.
    """
    polygon = struct(
        "relation_id", "member_position", polygon_body("ring").alias("body")
    )
    polygon_bodies = sort_array(collect_list(polygon))["body"]
    return rings.groupBy(*keys).agg(
        count("*").alias("ring_count"),
        multipolygon_wkt(polygon_bodies).alias("city_shape"),
    )


def describe_features(relations: DataFrame) -> DataFrame:
    """Return each relation's name, postcode, tag, member and point counts, and bounding box."""
    points = _drop_null_points(flatten(array_compact("members.points")))

    def size_or_zero(collection: Column | str) -> Column:
        return greatest(size(collection), lit(0))

    return relations.withColumn("points", points).select(
        "relation_id",
        get_tag("name").alias("feature_name"),
        get_tag("addr:postcode").alias("postcode"),
        size_or_zero("tags").alias("tag_count"),
        size_or_zero("members").alias("member_count"),
        size_or_zero("points").alias("point_count"),
        array_min("points.lon").alias("min_lon"),
        array_min("points.lat").alias("min_lat"),
        array_max("points.lon").alias("max_lon"),
        array_max("points.lat").alias("max_lat"),
    )
