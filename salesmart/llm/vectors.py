"""Shared helpers for both nearest-neighbour searches: validation, sampling, tiling and top-k."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from salesmart.functions.columns import column
from salesmart.llm.arrays import get_lengths
from salesmart.llm.frames import top_n_per_key
from salesmart.runtime import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

# Approximate number of (query, candidate) vector components a task holds at a time. Candidates are
# replicated once per query tile, so query tiles are larger.
TILE_VALUES = (1 << 20, 1 << 19)

_TILE_KEYS = ["task", "area", "query_part", "candidate_part"]


def squared_norm(vector: Column | str) -> Column:
    """Return the sum of squares as a double. Null, NaN and infinite components propagate."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x.cast("double"), 2))


def select_valid_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    element_type: str,
    is_valid_norm: Callable,
) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and a valid squared norm.

    Rows that pass ``is_valid_norm`` are deduplicated by id, keeping the vector that sorts first.
    """
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("vec_id"),
        column(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    vectors_df = vectors_df.where(
        col("vec_id").isNotNull() & is_valid_norm(squared_norm("vector"))
    )
    return top_n_per_key(vectors_df, ["vec_id"], ["vector"])


def cap_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep only the ``k`` + 1 smallest ids for each distinct vector.

    Search results are unaffected: ties go to the smaller id, and a query excludes only one id.
    """
    # Sort by hash first so that full vectors are compared only for duplicates.
    hashed_df = candidates.withColumn("hash", xxhash64("vector"))
    return top_n_per_key(hashed_df, ["hash", "vector"], ["vec_id"], k + 1).drop("hash")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padding shorter ones."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < get_lengths(vectors)[:, None]] = values
    return matrix


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``points`` and ``others``."""
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return squared.clip(min=0)


def sample(vectors: DataFrame, count: int, size: int) -> DataFrame:
    """Deterministically sample about ``size`` of the ``count`` vectors, and never more."""
    hash_bucket = pmod(xxhash64("vec_id"), lit(count))
    return (
        vectors.where(hash_bucket < 2 * size + 50)
        .orderBy(hash_bucket, "vec_id")
        .limit(size)
    )


def get_tile_shape(dimensions: int) -> tuple[int, int]:
    """Return the number of queries and candidates per tile for the given dimensionality."""
    return tuple(
        math.ceil(max_values / max(dimensions, 1)) for max_values in TILE_VALUES
    )


def solve_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    solve: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``solve`` per tile, covering each query-candidate pair of an ``area`` exactly once.

    Both inputs carry the number of ``query_parts`` and ``candidate_parts`` in their area, so a
    skewed area is split into many tiles instead of one large one. Either side of a tile may be empty.
    """

    def partition_by_tile(
        df: DataFrame, split_column: str, replica_column: str
    ) -> DataFrame:
        replica_ids = sequence(lit(0).cast("bigint"), col(f"{replica_column}s") - 1)
        tiled_df = df.withColumn(
            split_column,
            pmod(xxhash64(lit(split_column), "vec_id"), f"{split_column}s"),
        )
        tiled_df = tiled_df.withColumn(replica_column, explode(replica_ids))
        # Tiles are few and expensive, so assign adjacent ones to different tasks instead of hashing.
        num_partitions = get_shuffle_partitions(df)
        partition_id = expr(
            f"pmod(candidate_part + area + hash(query_part), {num_partitions})"
        )
        tiled_df = tiled_df.withColumn("task", partition_id.cast("int"))
        return tiled_df.toDF(*tiled_df.columns).repartitionById(num_partitions, "task")

    query_tiles = partition_by_tile(queries, "query_part", "candidate_part").groupBy(
        *_TILE_KEYS
    )
    candidate_tiles = partition_by_tile(
        candidates, "candidate_part", "query_part"
    ).groupBy(*_TILE_KEYS)
    return query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: solve(left, right), schema
    )


def top_k_indices(
    queries: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` scores, best first. Ties go to the smaller id."""
    order = np.lexsort([candidate_ids, -scores, queries])
    sorted_queries = queries[order]
    return order[
        np.arange(len(order)) - sorted_queries.searchsorted(sorted_queries) < k
    ]


def merge_top_k(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge per-tile results into a global top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    window_spec = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(window_spec).alias("rank")
    return tile_results.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )
