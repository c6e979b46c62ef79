"""Spatial index that finds candidate regions and edges for point-in-polygon tests by equi-join.

A region is a set of edges whose interior follows the even-odd rule. The first join, on grid cell,
matches a point to the regions whose bounding box contains it. Each region is divided into
horizontal strips a few edges high, and the second join matches the point only to the edges in its
own strip, regardless of the length of the boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_or, col, count, expr, lit

from salesmart.geo import grid
from salesmart.runtime import materialize

# Each point is exploded to every grid level in use. To limit that fan-out, small regions share
# cells of about 700 m, unless a cell would then hold more than SHARED_CELL_LIMIT regions.
SHARED_LEVEL, SHARED_CELL_LIMIT = 16, 256
# Strip height as a multiple of the region's mean edge height, so few edges span two strips.
EDGES_PER_STRIP = 2
# Region columns needed to assign edges to strips.
STRIP_COLUMNS = ["region_id", "min_y", "strip_height"]


@dataclass(frozen=True)
class Regions:
    """Materialized regions with ``region_id``, bounding box, ``level`` and ``strip_height`` added.

    ``same`` lists additional join keys: only rows that are equal in those columns are paired. The
    remaining fields are statistics used to plan the joins: bitmasks of the grid levels used by
    bounding boxes and by edges, and the maximum number of regions that start in one cell.
    """

    rows: DataFrame
    same: Sequence[str]
    box_levels: int
    edge_levels: int
    most_in_cell: int

    @classmethod
    def index(cls, regions: DataFrame, same: Sequence[str] = ()) -> "Regions":
        """Index and materialize rows that have an ``edges`` array from ``grid.build_edges``."""
        total_height_sql = (
            "aggregate(edges, 0L, (total, edge) -> total + edge.y2 - edge.y1)"
        )
        with_bounds = regions.selectExpr(
            "*",
            "monotonically_increasing_id() AS region_id",
            "least(array_min(edges.x1), array_min(edges.x2)) AS min_x",
            "greatest(array_max(edges.x1), array_max(edges.x2)) AS max_x",
            "array_min(edges.y1) AS min_y",
            "array_max(edges.y2) AS max_y",
            f"1 + {EDGES_PER_STRIP} * {total_height_sql} DIV greatest(size(edges), 1) AS strip_height",
        )
        level = grid.level_for_extent(expr("greatest(max_x - min_x, max_y - min_y)"))
        return cls.of(
            materialize(with_bounds.withColumn("level", level), "regions"), same
        )

    @classmethod
    def of(cls, rows: DataFrame, same: Sequence[str]) -> "Regions":
        """Create an instance from some or all of the rows materialized by ``index``."""
        edge_level_mask = aggregate(
            "edges",
            lit(0).cast("bigint"),
            lambda mask, edge: mask.bitwiseOR(grid.level_bit(grid.edge_level(edge))),
        )
        shared_level_sql = f"greatest(level, {SHARED_LEVEL})"
        stats = (
            grid.with_corner_cell(rows, shared_level_sql)
            .groupBy(*same, expr(shared_level_sql), "cell_x", "cell_y")
            .agg(
                bit_or(grid.level_bit(col("level"))).alias("boxes"),
                bit_or(edge_level_mask).alias("edges"),
                count("*").alias("regions"),
            )
            .agg(bit_or("boxes"), bit_or("edges"), F.max("regions"))
        )
        return cls(rows, same, *(stat or 0 for stat in stats.first()))

    def edges_level_with(
        self,
        points: DataFrame,
        carry: Sequence[str] = (),
        edges: DataFrame | None = None,
    ) -> DataFrame:
        """Join points (``x``, ``y``) to the edges that span their ``y`` coordinate.

        Only regions whose bounding box contains the point are considered. The result has the
        point's columns, ``region_id``, the region's ``carry`` columns and the edge as ``ex1``,
        ``ey1``, ``ex2``, ``ey2``. Pass ``edges`` to override the regions' own edges.
        """
        level_mask, join_keys = self.box_levels, self.same
        min_level = (
            grid.FINEST_LEVEL if self.most_in_cell > SHARED_CELL_LIMIT else SHARED_LEVEL
        )
        bbox_exprs = [
            "min_x",
            "max_x",
            "min_y",
            "max_y",
            f"greatest(level, {min_level}) AS level",
        ]
        bbox_cells = grid.explode_box_cells(
            self.rows.selectExpr(
                *join_keys, *carry, "region_id", "strip_height", *bbox_exprs
            )
        )
        candidates = (
            grid.explode_point_cells(
                points, grid.decode_level_mask(level_mask, min_level)
            )
            .join(bbox_cells, [*join_keys, *grid.CELL_COLUMNS])
            .where("x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y")
            .selectExpr(
                *points.columns,
                *carry,
                "region_id",
                "(y - min_y) DIV strip_height AS strip",
            )
        )
        strip_range_sql = (
            "sequence((y1 - min_y) DIV strip_height, (y2 - min_y) DIV strip_height)"
        )
        if edges is None:
            edges = self.rows.selectExpr(*STRIP_COLUMNS, "inline(edges)")
        edges_by_strip = edges.selectExpr(
            "region_id",
            f"explode({strip_range_sql}) AS strip",
            *(f"{c} AS e{c}" for c in grid.EDGE_COLUMNS),
        )
        return candidates.join(edges_by_strip, ["region_id", "strip"]).where(
            "y BETWEEN ey1 AND ey2"
        )
