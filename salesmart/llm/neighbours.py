"""Approximate nearest neighbour search by cosine similarity, using random projections and a kd-tree.

Implements SRS (Sun, Wang, Qin, Zhang and Lin, 2014). Unit vectors are projected onto a few Gaussian
directions, so a projected squared distance is the true one times a chi-square variable. A query
visits the leaves of the tree nearest first and verifies their points against the original vectors.
It terminates early once any point closer than its k-th best would very likely have been seen.

The top levels of the tree are fitted on a sample and partition all rows into areas; each task builds
the lower levels over its own rows. A query searches its own area first, then every other area that
the early termination test cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from salesmart.functions.columns import column
from salesmart.llm import vectors
from salesmart.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    concat_ranges,
    with_computed_columns,
)
from salesmart.llm.vectors import as_matrix, top_k_indices, squared_distances
from salesmart.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
)
from salesmart.sources.inputs import create_literal_table

register_pickle_by_value(__name__)

POINTS_PER_LEAF = 64
SAMPLES_PER_REGION = 8

_EPSILON = 1e-12
# Total number of vector components in a batch of queries that traverse a tree together.
_VALUES_PER_BATCH = 1 << 16
_QUERY_ROUTING_BATCH_SIZE = 1024
_NEIGHBOURS_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom."""
    if probability >= 1:
        return math.inf
    low, high = 0.0, 10.0 * dof + 100
    powers = np.arange(2 * high) + dof / 2
    log_gammas = np.array([math.lgamma(power + 1) for power in powers])
    while high - low > 1e-9:
        mid = (low + high) / 2
        cdf = np.exp(powers * math.log(mid / 2) - mid / 2 - log_gammas).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


@dataclass(frozen=True)
class _KdTree:
    """A balanced kd-tree in which node ``n`` splits one axis and has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaves: float) -> "_KdTree":
        """Split at the median of the highest-variance axis until there are at least ``leaves`` leaves."""
        size = 1 << math.ceil(math.log2(max(leaves, 1)))
        axes = np.zeros(size, int)
        cuts = np.zeros(size)
        points_by_node = {1: points}
        for node in range(1, size):
            subset = points_by_node.pop(node)
            if len(subset):
                axes[node] = subset.var(axis=0).argmax()
                cuts[node] = np.median(subset[:, axes[node]])
            is_right = subset[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(axes, cuts)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)


def _squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    sq_dists = np.zeros((len(points), len(lows)))
    for coords, low, high in zip(points.T[:, :, None], lows.T, highs.T):
        sq_dists += (coords.clip(low, high) - coords) ** 2
    return sq_dists


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


@dataclass(frozen=True)
class _Points:
    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    projected: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> "_Points":
        return _Points(*(values[rows] for values in vars(self).values()))


def _partition_into_leaves(points: _Points) -> tuple[_Points, np.ndarray]:
    """Return the points sorted by kd-tree leaf, and the leaf offsets.

    No split can separate points with the same direction, so oversized leaves are chunked in id order.
    """
    tree = _KdTree.fit(points.projected, len(points.ids) / POINTS_PER_LEAF)
    leaves = tree.leaf_of(points.projected)
    starts = np.flatnonzero(
        concat_ranges(0, np.bincount(leaves)) % POINTS_PER_LEAF == 0
    )
    return points[np.lexsort([points.ids, leaves])], np.append(starts, len(leaves))


def _verify(
    queries: _Points, leaf: _Points, least: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, point index and cosine of pairs that may meet their threshold in ``least``.

    A matrix product prefilters the pairs. Its rounding depends on a vector's position in the matrix,
    so the cosines are recomputed per pair to make duplicate vectors tie exactly.
    """
    norms = np.outer(queries.lengths, leaf.lengths)
    meets_threshold = queries.vectors @ leaf.vectors.T / norms >= least - _EPSILON
    rows, cols = np.nonzero(meets_threshold & (queries.ids[:, None] != leaf.ids))
    return (
        rows,
        cols,
        _rowwise_dot(queries.vectors[rows], leaf.vectors[cols]) / norms[rows, cols],
    )


@dataclass(frozen=True)
class _TileSearcher:
    directions: np.ndarray
    quantile: float
    k: int

    def _doubles(self, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return as_matrix(values, len(self.directions)).astype(float, copy=False)

    def project(self, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = self._doubles(values)
        return (
            matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        ) @ self.directions

    def radius(self, kth_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which the search can terminate early."""
        return self.quantile * (2 - 2 * kth_scores + _EPSILON)

    def known_scores(self, scores: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each query's best scores so far, padded to ``k`` with negative infinity."""
        rows = [
            [*(known or ()), *[-math.inf] * self.k][: self.k]
            for known in scores.to_pylist()
        ]
        return np.array(rows).reshape(-1, self.k)

    def _points(self, table: pa.Table) -> _Points:
        matrix = self._doubles(table["vector"])
        norms = np.sqrt(_rowwise_dot(matrix, matrix))
        return _Points(
            table["vec_id"].to_numpy(), matrix, norms, self.project(table["vector"])
        )

    def search_tile(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the candidates in one tile that enter each query's top k, nearest first."""
        query_points = self._points(queries)
        points = self._points(candidates)
        scores = self.known_scores(queries["scores"])
        indices = np.full(scores.shape, -1)
        if len(candidates):
            points, offsets = _partition_into_leaves(points)
            lows = np.minimum.reduceat(points.projected, offsets[:-1])
            highs = np.maximum.reduceat(points.projected, offsets[:-1])
            batch_size = math.ceil(
                _VALUES_PER_BATCH / max(len(self.directions), POINTS_PER_LEAF)
            )
            for start in range(0, len(queries), batch_size):
                batch = slice(start, start + batch_size)
                leaf_dists = _squared_box_distances(
                    query_points.projected[batch], lows, highs
                )
                self._walk(
                    query_points[batch],
                    points,
                    offsets,
                    leaf_dists,
                    scores[batch],
                    indices[batch],
                )
        is_new = indices >= 0
        offsets = counts_to_offsets(is_new.sum(axis=1))
        columns = [
            query_points.ids,
            to_list_array(points.ids[indices[is_new]], offsets),
            to_list_array(scores[is_new], offsets),
        ]
        return pa.table(columns, ["query_id", "ids", "scores"])

    def _walk(
        self,
        queries: _Points,
        points: _Points,
        offsets: np.ndarray,
        leaf_dists: np.ndarray,
        scores: np.ndarray,
        places: np.ndarray,
    ) -> None:
        """Scan each query's leaves until early termination.

        Updates the top-k ``scores`` and their indices into ``points`` (``places``) in place.
        """
        ids = np.append(points.ids, np.iinfo(np.int64).max)
        for leaf_id, active in self._next_leaves(leaf_dists, scores):
            leaf = np.arange(offsets[leaf_id], offsets[leaf_id + 1])
            kth_scores = scores[active, -1:]
            sq_dists = squared_distances(
                queries.projected[active], points.projected[leaf]
            )
            in_radius = sq_dists <= self.radius(kth_scores)
            query_mask = in_radius.any(axis=1)
            point_mask = in_radius.any(axis=0)
            active = active[query_mask]
            leaf = leaf[point_mask]
            min_scores = np.where(in_radius, kth_scores, math.inf)[query_mask][
                :, point_mask
            ]
            query_idx, point_idx, cosines = _verify(
                queries[active], points[leaf], min_scores
            )
            if len(changed := np.unique(active[query_idx])):
                query_idx = np.append(np.repeat(changed, self.k), active[query_idx])
                point_idx = np.append(places[changed], leaf[point_idx])
                cosines = np.append(scores[changed], cosines)
                top_k = top_k_indices(
                    query_idx, ids[point_idx], cosines, self.k
                ).reshape(-1, self.k)
                scores[changed], places[changed] = cosines[top_k], point_idx[top_k]

    def _next_leaves(
        self, leaf_dists: np.ndarray, scores: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each leaf to visit and the queries that need it, pruning with the latest ``scores``.

        Each query visits its leaves nearest first, in rounds that double in size, so that all
        queries needing a leaf in the same round can verify it as one batch.
        """
        _, rounds = np.frexp(leaf_dists.argsort(axis=1, kind="stable").argsort(axis=1))
        for current_round in range(rounds.max() + 1):
            to_visit = (rounds == current_round) & (
                leaf_dists <= self.radius(scores[:, -1:])
            )
            if not to_visit.any():
                return
            for leaf_id in np.flatnonzero(to_visit.any(axis=0)):
                yield leaf_id, np.flatnonzero(to_visit[:, leaf_id])


def _assign_areas(df: DataFrame, searcher: _TileSearcher, tree: _KdTree) -> DataFrame:
    def assign_batch(values: pa.Array) -> list[pa.Array]:
        projected = searcher.project(values)
        return [pa.array(tree.leaf_of(projected)), pa.array(list(projected))]

    return with_computed_columns(
        df, col("vector"), assign_batch, "area bigint, projected array<double>"
    )


def _fit_top_levels(
    sample_df: DataFrame, searcher: _TileSearcher, num_areas: float
) -> _KdTree:
    """Fit the top levels of the tree. Only the sample's projections are collected to the driver."""
    root_tree = _KdTree.fit(np.empty((0, 0)), leaves=1)
    projected = (
        _assign_areas(sample_df, searcher, root_tree)
        .select("projected")
        .toArrow()["projected"]
    )
    points = as_matrix(projected, searcher.directions.shape[1])
    return _KdTree.fit(points, min(num_areas, len(points) / SAMPLES_PER_REGION))


def _replicate_to_nearby_areas(
    queries: DataFrame, candidates: DataFrame, searcher: _TileSearcher
) -> DataFrame:
    """Replicate each query to every other area whose bounding box is within its current search radius."""
    axes = [col("projected")[axis] for axis in range(searcher.directions.shape[1])]
    boxes = candidates.groupBy("area").agg(
        array(*map(F.min, axes)), array(*map(F.max, axes))
    )
    areas, lows, highs = map(np.array, zip(*boxes.collect()))

    def find_nearby_areas(batch: pa.StructArray) -> list[pa.Array]:
        values, scores, own_area = batch.flatten()
        radii = searcher.radius(searcher.known_scores(scores)[:, -1:])
        in_radius = (
            _squared_box_distances(searcher.project(values), lows, highs) <= radii
        )
        in_radius &= areas != own_area.to_numpy()[:, None]
        return [
            to_list_array(
                areas[np.nonzero(in_radius)[1]],
                counts_to_offsets(in_radius.sum(axis=1)),
            )
        ]

    query = struct("vector", "scores", "area")
    routed = with_computed_columns(
        queries,
        query,
        find_nearby_areas,
        "areas array<bigint>",
        _QUERY_ROUTING_BATCH_SIZE,
    )
    return routed.withColumn("area", explode("areas")).drop("areas")


def _search_areas(
    queries: DataFrame,
    candidates: DataFrame,
    searcher: _TileSearcher,
    tile: tuple[int, int],
) -> DataFrame:
    def count_parts(df: DataFrame, part_size: int, name: str) -> DataFrame:
        return df.groupBy("area").agg(ceil(F.count("*") / part_size).alias(name))

    part_counts = count_parts(queries, tile[0], "query_parts").join(
        count_parts(candidates, tile[1], "candidate_parts"), "area"
    )
    # Safe to broadcast: there is one row per area, and the sample size bounds the number of areas.
    part_counts = broadcast(materialize(part_counts, "tiles"))
    sides = (
        df.drop("projected").join(part_counts, "area") for df in (queries, candidates)
    )
    return vectors.solve_tiles(*sides, searcher.search_tile, _NEIGHBOURS_SCHEMA)


def _merge_top_k(neighbours: DataFrame, k: int) -> DataFrame:
    pairs = neighbours.select("query_id", inline(arrays_zip("ids", "scores")))
    return vectors.merge_top_k(pairs.toDF("query_id", "vec_id", "score"), k)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    *,
    confidence: float = 0.97,
    projections: int = 12,
    sample_rows: int = 16_384,
    seed: int = 0,
    tile: tuple[int, int] | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by cosine similarity, excluding its own id.

    Each true neighbour is found with probability at least ``confidence``; 1 gives brute force.
    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine as ``score``.
    Ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. The
    top levels of the tree are fitted on at most ``sample_rows`` rows, but every row is indexed.

    A row is dropped if its id or vector is null, the vector is zero, or a component is null or not
    finite. Rows are deduplicated by id, keeping the vector that sorts first. Shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    # Casting float to double is lossless, so float vectors stay half the size until a task reads them.
    vector_types = {
        df.select(column(vector_column)).dtypes[0][1] for df in (queries, candidates)
    }
    element_type = "float" if vector_types == {"array<float>"} else "double"
    query_df, candidate_df = (
        vectors.select_valid_vectors(
            df,
            id_column,
            vector_column,
            element_type,
            lambda norm: (norm > 0) & (norm < math.inf),
        )
        for df in (queries, candidates)
    )
    query_df = materialize(query_df, "queries")
    candidate_df = materialize(
        vectors.cap_duplicate_vectors(candidate_df, k), "candidates"
    )
    if not (count := candidate_df.count()):
        return _merge_top_k(
            create_literal_table(queries.sparkSession, [], _NEIGHBOURS_SCHEMA), k
        )
    dimensions = query_df.union(candidate_df).agg(F.max(F.size("vector"))).first()[0]
    tile = tile or vectors.get_tile_shape(dimensions)

    directions = np.random.default_rng(seed).standard_normal((dimensions, projections))
    searcher = _TileSearcher(
        directions, chi_square_quantile(projections, confidence), k
    )
    tree = _fit_top_levels(
        vectors.sample(candidate_df, count, sample_rows), searcher, count / tile[1]
    )
    assigned_queries, index_df = (
        materialize(_assign_areas(df, searcher, tree), "areas")
        for df in (query_df, candidate_df)
    )
    release_materialized(query_df, candidate_df)

    unscored_queries = assigned_queries.withColumn(
        "scores", lit(None).cast("array<double>")
    )
    first_pass = materialize(
        _search_areas(unscored_queries, index_df, searcher, tile), "first-neighbours"
    )
    scores_desc = sort_array(collect_list("score"), asc=False).alias("scores")
    best_scores = (
        _merge_top_k(first_pass, k)
        .groupBy(col("query_id").alias("vec_id"))
        .agg(scores_desc)
    )
    replicated = _replicate_to_nearby_areas(
        assigned_queries.join(best_scores, "vec_id", "left"), index_df, searcher
    )
    return _merge_top_k(
        first_pass.union(_search_areas(replicated, index_df, searcher, tile)), k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that the search found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, lit(1).alias("found")), join_keys, "left"
    )
    hits, total = joined.agg(F.count("found"), F.count("*")).first()
    return hits / total if total else 1.0
