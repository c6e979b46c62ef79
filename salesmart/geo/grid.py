"""Fixed-point coordinates and a hierarchical grid index that turns spatial joins into equi-joins.

Coordinates have seven decimal places, so they are integers in units of 1e-7 degrees, and
orientation tests (which side of a line a point is on) are exact in 64-bit arithmetic.

A bounding box is indexed at the finest level whose cells are at least its size, where it overlaps
at most four cells. Smaller geometries probe that level to find it. As a result, neither a
country-sized outline nor a dense cluster of tiny ones overloads a cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    explode,
    expr,
    greatest,
    lit,
    log2,
    rint,
    size,
    struct,
    when,
    zip_with,
)

UNITS_PER_DEGREE = 10_000_000
EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]
CELL_COLUMNS = ["level", "cell_x", "cell_y"]
# Cells at this level are about 70 cm wide.
FINEST_LEVEL = 6


def to_grid_units(degrees: Column) -> Column:
    """Convert a coordinate from degrees to integer grid units."""
    return rint(degrees * UNITS_PER_DEGREE).cast("bigint")


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Check that the coordinates are in range, which prevents overflow in grid arithmetic."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def build_edges(points: Column) -> Column:
    """Build edges in grid units between consecutive ``lon``/``lat`` points, dropping zero-length ones.

    Edges are normalized to point up, or right if horizontal, so traversal direction does not matter.
    """

    def normalize_edge(a: Column, b: Column) -> Column:
        def make_edge(start: Column, end: Column) -> Column:
            coordinates = (start.lon, start.lat, end.lon, end.lat)
            return struct(
                *(
                    to_grid_units(value).alias(name)
                    for value, name in zip(coordinates, EDGE_COLUMNS)
                )
            )

        is_ascending = (a.lat < b.lat) | ((a.lat == b.lat) & (a.lon < b.lon))
        return when(is_ascending, make_edge(a, b)).otherwise(make_edge(b, a))

    edge_count = size(points) - 1
    edges = zip_with(
        F.slice(points, 1, edge_count), F.slice(points, 2, edge_count), normalize_edge
    )
    return F.filter(edges, lambda e: (e.x1 != e.x2) | (e.y1 != e.y2))


def level_for_extent(extent: Column) -> Column:
    """Return the grid level for a box width or height. Levels are even; level n cells are 2^n units wide."""
    return greatest(ceil(log2(extent + 1) / 2).cast("int") * 2, lit(FINEST_LEVEL))


def edge_level(edge: Column) -> Column:
    """Return the grid level of an edge's bounding box."""
    return level_for_extent(greatest(F.abs(edge.x2 - edge.x1), edge.y2 - edge.y1))


def level_bit(level: Column) -> Column:
    """Encode a level as a single bit of a bitmask."""
    return call_function("shiftleft", lit(1).cast("bigint"), level)


def decode_level_mask(mask: int, min_level: int = FINEST_LEVEL) -> Column:
    """Decode a bitmask into a literal array of at most 14 levels, clamping finer ones to ``min_level``."""
    levels = {
        max(level, min_level) for level in range(mask.bit_length()) if mask >> level & 1
    }
    return lit(sorted(levels)).cast("array<int>")


def with_corner_cell(boxes: DataFrame, level: str | int = "level") -> DataFrame:
    """Add ``cell_x`` and ``cell_y`` for the cell containing each box's lower-left corner."""
    cells = {f"cell_{axis}": expr(f"shiftright(min_{axis}, {level})") for axis in "xy"}
    return boxes.withColumns(cells)


def explode_box_cells(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per cell (``cell_x``, ``cell_y``) it overlaps at its ``level``."""
    for axis in "xy":
        cells = (
            f"sequence(shiftright(min_{axis}, level), shiftright(max_{axis}, level))"
        )
        boxes = boxes.withColumn(f"cell_{axis}", explode(expr(cells)))
    return boxes


def explode_point_cells(points: DataFrame, levels: Column) -> DataFrame:
    """Explode each point ``x``, ``y`` into one row per level, with the cell that contains it."""
    cells = {f"cell_{axis}": expr(f"shiftright({axis}, level)") for axis in "xy"}
    return points.withColumn("level", explode(levels)).withColumns(cells)
