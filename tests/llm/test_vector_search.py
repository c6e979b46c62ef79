"""Tests for exact and approximate nearest-neighbour search, validated against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import jobs, neighbours, vectors
from salesmart.llm.neighbours import chi_square_quantile, nearest_neighbours, recall
from salesmart.llm.voronoi import quantize, top_inner_products
from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows, get_data_dir

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
INVALID_VECTORS = [
    (900, None),
    (901, [None, 1.0]),
    (902, [math.nan]),
    (903, [math.inf]),
    (None, [1.0]),
]


def brute_force_top_k(
    embeddings: dict[int, list], query_stride: int, k: int, score_fn
) -> list[tuple]:
    result = []
    for query_id in sorted(
        vec_id for vec_id in embeddings if vec_id % query_stride == 0
    ):
        scored = sorted(
            (-score_fn(embeddings[query_id], embeddings[vec_id]), vec_id)
            for vec_id in embeddings
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return result


def product(one: list, other: list) -> int:
    return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(one, other))


def cosine(one: list, other: list) -> float:
    return sum(x * y for x, y in zip(one, other)) / (
        math.hypot(*one) * math.hypot(*other)
    )


def generate_clustered_vectors(count: int, noise_std: float) -> dict[int, list]:
    """Generate vectors around ten centroids. A third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(10, 6))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(10, size=count)] + noise_std * rng.normal(
        size=(count, 6)
    )
    points[1::3] = points[1]
    return dict(enumerate(points.tolist()))


def exact_search(df, **options):
    df = df.withColumn("embedding", quantize("embedding", 1024))
    return top_inner_products(df.where("vec_id % 5 = 0"), df, 4, **options)


def test_exact_search_matches_brute_force_on_edge_cases(frame):
    embeddings = generate_clustered_vectors(200, 0.5) | {
        300: [0.0] * 6,
        305: [],
        310: [-9.0],
        315: [2e5] * 7,
    }
    df = frame(
        VECTOR_SCHEMA,
        *embeddings.items(),
        (0, embeddings[0]),
        *INVALID_VECTORS,
        (904, [1e300]),
        (905, [1e9])
    )
    result_df = exact_search(
        df.selectExpr("*", "1 AS vector", "2 AS cell"), pivots=9, tile=(8, 40)
    )
    assert sorted(result_df.collect()) == brute_force_top_k(embeddings, 5, 4, product)


def test_exact_search_replicates_only_required_clusters_per_query_group(
    frame, monkeypatch
):
    solve_tiles, calls = vectors.solve_tiles, []
    monkeypatch.setattr(
        vectors, "solve_tiles", lambda *args: calls.append(args) or solve_tiles(*args)
    )
    embeddings = generate_clustered_vectors(600, 0.005)
    result_df = exact_search(
        frame(VECTOR_SCHEMA, *embeddings.items()), pivots=60, tile=(10, 100)
    )
    assert sorted(result_df.collect()) == brute_force_top_k(embeddings, 5, 4, product)
    queries, candidates = calls[0][:2]
    assert candidates.count() < 0.4 * 400 * queries.select("area").distinct().count()


def test_full_confidence_returns_exact_neighbours_on_edge_cases(frame):
    embeddings = generate_clustered_vectors(200, 0.3) | {310: [-9.0], 315: [2e5] * 7}
    df = frame(
        VECTOR_SCHEMA,
        *embeddings.items(),
        (0, embeddings[0]),
        *INVALID_VECTORS,
        (300, [0.0]),
        (305, [])
    )
    df = df.selectExpr("*", "1 AS vector", "2 AS area")
    result_df = nearest_neighbours(
        df.where("vec_id % 5 = 0"), df, 4, confidence=1, tile=(8, 16)
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(embeddings, 5, 4, cosine))


def test_recall_across_many_partitions(frame):
    embeddings = dict(
        enumerate(np.random.default_rng(1).normal(size=(1500, 24)).tolist())
    )
    df = frame(VECTOR_SCHEMA, *embeddings.items())
    result_df = nearest_neighbours(df.where("vec_id % 15 = 0"), df, 5, tile=(64, 200))
    assert 0.9 <= recall(
        result_df, frame(RESULT_SCHEMA, *brute_force_top_k(embeddings, 15, 5, cosine))
    )


def test_early_stopping_prunes_distant_leaves_and_leaf_size_is_bounded(monkeypatch):
    verify, calls = neighbours._verify, []
    monkeypatch.setattr(
        neighbours, "_verify", lambda *args: calls.append(args) or verify(*args)
    )
    embeddings = generate_clustered_vectors(3000, 0.05)
    tile = pa.table(
        {
            "vec_id": list(embeddings),
            "vector": list(embeddings.values()),
            "scores": pa.nulls(3000),
        }
    )
    projections = np.random.default_rng(0).standard_normal((6, 12))
    searcher = neighbours._TileSearcher(projections, chi_square_quantile(12, 0.999), 5)
    result = searcher.search_tile(tile[::100], tile)

    expected = brute_force_top_k(embeddings, 100, 5, cosine)
    assert result["ids"].combine_chunks().flatten().to_pylist() == [
        row[2] for row in expected
    ]
    assert max(len(leaf.ids) for _, leaf, _ in calls) <= neighbours.POINTS_PER_LEAF
    assert (
        sum(len(queries.ids) * len(leaf.ids) for queries, leaf, _ in calls)
        < 0.3 * 30 * 3000
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_handles_fewer_than_k_candidates_and_empty_inputs(frame, search):
    two_row_df = frame(VECTOR_SCHEMA, (1, [1.0]), (2, [-1.0]))
    empty_df = frame(VECTOR_SCHEMA)
    assert sorted(search(two_row_df, two_row_df).collect()) == [
        (1, 1, 2, -1),
        (2, 1, 1, -1),
    ]
    assert (
        search(two_row_df, empty_df).collect()
        == search(empty_df, two_row_df).collect()
        == []
    )


def test_chi_square_quantiles():
    assert chi_square_quantile(1, 0.95) == pytest.approx(3.841459, abs=1e-5)
    assert chi_square_quantile(12, 0.99) == pytest.approx(26.21697, abs=1e-4)


def test_search_jobs_match_brute_force(spark, frame):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_table_rows("embeddings")
    }
    exact_df = jobs.exact_top_k(spark, get_data_dir("sf0.001"))
    assert sorted(exact_df.collect()) == brute_force_top_k(embeddings, 100, 10, product)
    approximate_df = jobs.approximate_neighbours(spark, get_data_dir("sf0.001"))
    assert (
        recall(
            approximate_df,
            frame(RESULT_SCHEMA, *brute_force_top_k(embeddings, 50, 5, cosine)),
        )
        >= 0.9
    )
    for row in approximate_df.collect():
        assert row.score == pytest.approx(
            cosine(embeddings[row.query_id], embeddings[row.vec_id]), abs=1e-14
        )
