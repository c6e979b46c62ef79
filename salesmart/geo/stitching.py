"""Stitch the ways of fragmented boundaries into rings.

Each relation is a single row, so its ways are linked without a shuffle. Only their endpoints are
sent from the JVM to the Python worker.
"""

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    element_at,
    flatten,
    inline,
    lit,
    pandas_udf,
    size,
    transform,
    when,
    zip_with,
)

from salesmart.geo.grid import UNITS_PER_DEGREE, to_grid_units
from salesmart.geo.rings import has_distinct_points, ways_with_role
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def get_valid_ways(role: str) -> Column:
    """Return a relation's ways that have the given role and at least two distinct points."""
    return F.filter(
        ways_with_role(role), lambda way: has_distinct_points(way.points, 2)
    )


def get_way_endpoints(ways: Column | str) -> Column:
    """Return the first and last point of each way as one flat array of longitudes and latitudes."""

    def get_endpoints(way: Column) -> Column:
        first = way.points[0]
        last = element_at(way.points, -1)
        return array(first.lon, first.lat, last.lon, last.lat)

    return coalesce(
        flatten(transform(ways, get_endpoints)), array().cast("array<double>")
    )


def link_ways(ends: list[list[float]]) -> list[dict]:
    """Group ways into chains by shared endpoints.

    Returns one record per way with its ``chain`` (the index of the chain's first way), its
    ``direction`` and whether the chain ``closes``.
    """
    ways_by_endpoint = defaultdict(list)
    for way_id, (x1, y1, x2, y2) in enumerate(ends):
        ways_by_endpoint[x1, y1].append((way_id, 1))
        ways_by_endpoint[x2, y2].append((way_id, -1))

    links = {}
    for root_id in range(len(ends)):
        if root_id in links:
            continue
        directions = {root_id: 1}
        stack = [root_id]
        is_closed = True
        while stack:
            way_id = stack.pop()
            x1, y1, x2, y2 = ends[way_id]
            for point, incoming_sign in (
                ((x1, y1), -directions[way_id]),
                ((x2, y2), directions[way_id]),
            ):
                incident_ways = ways_by_endpoint.pop(point, ())
                is_closed &= len(incident_ways) in (0, 2)
                for neighbor_id, outgoing_sign in incident_ways:
                    if neighbor_id not in directions:
                        directions[neighbor_id] = incoming_sign * outgoing_sign
                        stack.append(neighbor_id)
        for way_id, direction in directions.items():
            links[way_id] = {
                "chain": root_id,
                "direction": direction,
                "closes": is_closed,
            }
    return [links[way_id] for way_id in range(len(ends))]


def _link_relations(ends: pd.Series) -> pd.Series:
    return ends.map(lambda coordinates: link_ways(coordinates.reshape(-1, 4).tolist()))


def _twice_signed_way_area(points: Column) -> Column:
    """Return twice the signed area between a way and the equator, in grid units.

    Summing this over a ring's consistently oriented ways gives twice the ring's signed area.
    """
    segment_count = size(points) - 1
    trapezoids = zip_with(
        F.slice(points, 1, segment_count),
        F.slice(points, 2, segment_count),
        lambda a, b: (to_grid_units(b.lon) - to_grid_units(a.lon)).cast("double")
        * (to_grid_units(a.lat) + to_grid_units(b.lat)),
    )
    return aggregate(trapezoids, lit(0.0), lambda acc, area: acc + area)


def stitch_ways(relations: DataFrame) -> DataFrame:
    """Return one row per chain of outer ways that share endpoints, with ``ring_area`` if closed."""
    link_udf = pandas_udf(
        _link_relations, "array<struct<chain int, direction int, closes boolean>>"
    )
    twice_area = F.abs(
        F.sum(col("link.direction") * _twice_signed_way_area(col("way.points")))
    )
    return (
        relations.select("relation_id", get_valid_ways("outer").alias("way"))
        .withColumn("link", link_udf(get_way_endpoints("way")))
        .select("relation_id", inline(arrays_zip("way", "link")))
        .groupBy("relation_id", "link.chain", col("link.closes").alias("is_closed"))
        .agg(
            F.min("way.member_position").alias("first_position"),
            count("*").alias("way_count"),
            (twice_area / (2.0 * UNITS_PER_DEGREE**2)).alias("area"),
        )
        .select(
            "relation_id",
            "first_position",
            "way_count",
            "is_closed",
            when(col("is_closed"), col("area")).alias("ring_area"),
        )
    )
