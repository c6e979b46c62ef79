"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra coordinate maps all candidates onto a sphere, where the highest inner product corresponds
to the smallest distance. Queries and candidates are assigned to the cell of their nearest pivot.
Cell statistics bound the k-th neighbour distance of every query in a cell, and a candidate is
replicated only to the groups of query cells whose bound it may satisfy. Scores are exact integers.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, transform, when

from salesmart.llm import vectors
from salesmart.llm.arrays import with_computed_columns
from salesmart.llm.frames import top_n_per_key
from salesmart.llm.vectors import as_matrix, top_k_indices
from salesmart.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
)
from salesmart.sources.inputs import create_literal_table

register_pickle_by_value(__name__)

# Below this squared norm, every inner product fits in 64 bits.
MAX_SQUARED_NORM = 9.2e18
# Floating-point error in unit-sphere distances is far below this tolerance.
_ROUNDING_TOLERANCE = 1e-5
_MAX_SCORES_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(``scale`` * x), or null if that is not a 64-bit integer."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(vectors.squared_distances(points, others))


@dataclass(frozen=True)
class _Sphere:
    """Projects vectors onto the unit sphere in ``dimensions`` + 1 dimensions."""

    dimensions: int
    longest: float

    def candidates(self, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        scaled = as_matrix(values, self.dimensions) / self.longest
        return np.column_stack(
            [scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))]
        )

    def queries(self, values: pa.Array) -> np.ndarray:
        matrix = as_matrix(values, self.dimensions).astype(float)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return np.column_stack([matrix / norms.clip(min=1), np.zeros(len(matrix))])


def _assign_cells(df: DataFrame, project: Callable, pivots: np.ndarray) -> DataFrame:
    """Add each row's ``cell`` and ``distance`` to that cell's pivot, and materialize the result."""

    def find_nearest_pivot(values: pa.Array) -> list[pa.Array]:
        distances = _distances(project(values), pivots)
        return [pa.array(distances.argmin(axis=1)), pa.array(distances.min(axis=1))]

    schema = "cell bigint, distance double"
    chunk_size = _MAX_SCORES_PER_BATCH // len(pivots) * pivots.shape[1]
    assigned_df = with_computed_columns(
        df,
        col("vector"),
        find_nearest_pivot,
        schema,
        min(chunk_size, _MAX_SCORES_PER_BATCH),
    )
    return materialize(assigned_df, "cells")


def _collect_cell_stats(assigned_df: DataFrame) -> list[Row]:
    """Collect the size and radius of each cell. Returns at most one row per pivot."""
    aggregations = F.count("*").alias("size"), F.max("distance").alias("radius")
    return sorted(assigned_df.groupBy("cell").agg(*aggregations).collect())


def _group_query_cells(
    cells: list[Row], pivot_distances: np.ndarray, max_queries: int
) -> Iterator[list[Row]]:
    """Yield groups of nearby cells with at most ``max_queries`` queries, or one oversized cell."""
    remaining = list(cells)
    while remaining:
        seed_cell = remaining[0].cell
        remaining.sort(key=lambda other: pivot_distances[seed_cell, other.cell])
        num_cells = max(
            np.cumsum([cell.size for cell in remaining]).searchsorted(
                max_queries, "right"
            ),
            1,
        )
        yield remaining[:num_cells]
        remaining = remaining[num_cells:]


def _route_to_areas(
    queries: DataFrame,
    candidates: DataFrame,
    pivots: np.ndarray,
    k: int,
    tile: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Set each query's ``area`` to its cell group; replicate candidates to the areas that need them."""
    pivot_distances = _distances(pivots, pivots)
    cells, sizes, radii = map(np.array, zip(*_collect_cell_stats(candidates)))
    nearest_df = top_n_per_key(
        candidates.select("cell", "distance"), ["cell"], ["distance"], k + 1
    )
    nearest_cells, nearest_distances = map(np.array, zip(*nearest_df.collect()))

    def compute_lower_bounds(query_cell: Row) -> np.ndarray:
        upper_bounds = np.sort(
            pivot_distances[query_cell.cell, nearest_cells] + nearest_distances
        )
        search_radius = query_cell.radius + (
            upper_bounds[k] if len(upper_bounds) > k else math.inf
        )
        return (
            pivot_distances[query_cell.cell, cells]
            - query_cell.radius
            - search_radius
            - _ROUNDING_TOLERANCE
        )

    query_routes, candidate_routes = [], []
    for area, group in enumerate(
        _group_query_cells(_collect_cell_stats(queries), pivot_distances, tile[0])
    ):
        lower_bounds = np.min([compute_lower_bounds(cell) for cell in group], axis=0)
        is_needed = radii >= lower_bounds
        counts = sum(cell.size for cell in group), sizes[is_needed].sum()
        num_parts = [math.ceil(count / size) for count, size in zip(counts, tile)]
        query_routes += [(cell.cell, 0.0, area, *num_parts) for cell in group]
        candidate_routes += [
            (*entry, area, *num_parts)
            for entry in zip(cells[is_needed], lower_bounds[is_needed])
        ]

    def join_routes(df: DataFrame, routes: list[tuple]) -> DataFrame:
        schema = "cell bigint, least double, area int, query_parts bigint, candidate_parts bigint"
        # Small enough to broadcast: at most one route per pair of pivots.
        routes_df = broadcast(create_literal_table(df.sparkSession, routes, schema))
        return df.join(routes_df, "cell").where(col("distance") >= col("least"))

    return join_routes(queries, query_routes), join_routes(candidates, candidate_routes)


def _search_tile(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top ``k`` candidates for each query within one tile."""
    query_matrix, candidate_matrix = (
        as_matrix(table["vector"], dimensions) for table in (queries, candidates)
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    max_product = math.prod(
        int(np.abs(matrix).max(initial=0))
        for matrix in (query_matrix, candidate_matrix)
    )
    if max_product * dimensions < 2**53:
        # Doubles multiply much faster and represent sums of this magnitude exactly.
        query_matrix, candidate_matrix = query_matrix.astype(
            float
        ), candidate_matrix.astype(float)
    results = [np.empty((3, 0), np.int64)]
    batch_size = max(_MAX_SCORES_PER_BATCH // max(len(candidate_ids), 1), 1)
    for start in range(0, len(query_matrix) if len(candidate_ids) else 0, batch_size):
        scores = (query_matrix[start : start + batch_size] @ candidate_matrix.T).astype(
            np.int64
        )
        cutoff_index = max(len(candidate_ids) - k - 1, 0)
        is_top_score = (
            scores >= np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
        )
        rows, columns = np.nonzero(
            is_top_score
            & (query_ids[start : start + batch_size, None] != candidate_ids)
        )
        pairs = np.array(
            [query_ids[start + rows], candidate_ids[columns], scores[rows, columns]]
        )
        results.append(pairs[:, top_k_indices(*pairs, k)])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    pivots: int = 256,
    tile: tuple[int, int] | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding the query's own id.

    Vectors must contain integers; see ``quantize``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id, and all candidates are returned if there are
    fewer than ``k``. ``pivots`` and ``tile`` only affect performance. Unclustered vectors allow
    little pruning.

    Rows are dropped if the id, the vector or any component is null, or if their inner products could
    overflow 64 bits. Rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. Other columns are ignored. If either input is empty, so is the result.
    """
    queries_df, candidates_df = (
        vectors.select_valid_vectors(
            df,
            id_column,
            vector_column,
            "bigint",
            lambda squared_norm: squared_norm < MAX_SQUARED_NORM,
        )
        for df in (queries, candidates)
    )
    queries_df = materialize(queries_df, "queries")
    candidates_df = materialize(
        vectors.cap_duplicate_vectors(candidates_df, k), "candidates"
    )
    num_candidates, max_squared_norm = candidates_df.agg(
        F.count("*"), F.max(vectors.squared_norm("vector"))
    ).first()
    if not num_candidates:
        return vectors.merge_top_k(
            create_literal_table(queries.sparkSession, [], _RESULT_SCHEMA), k
        )
    dimensions = queries_df.union(candidates_df).agg(F.max(F.size("vector"))).first()[0]
    tile = tile or vectors.get_tile_shape(dimensions)

    sphere = _Sphere(dimensions, math.sqrt(max(max_squared_norm, 1)))
    pivot_points = sphere.candidates(
        vectors.sample(candidates_df, num_candidates, pivots).toArrow()["vector"]
    )
    routed_dfs = _route_to_areas(
        _assign_cells(queries_df, sphere.queries, pivot_points),
        _assign_cells(candidates_df, sphere.candidates, pivot_points),
        pivot_points,
        k,
        tile,
    )
    release_materialized(queries_df, candidates_df)
    tile_results = vectors.solve_tiles(
        *routed_dfs,
        lambda *tables: _search_tile(*tables, dimensions, k),
        _RESULT_SCHEMA,
    )
    return vectors.merge_top_k(tile_results, k)
