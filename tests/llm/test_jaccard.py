"""Tests for the Jaccard similarity join, using a brute-force reference implementation."""

import re
from itertools import combinations

import pytest

from salesmart.llm import jaccard, jobs
from salesmart.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_overlapping_texts,
    read_table_rows,
    words_of,
)
from tests.support import (
    get_data_dir,
    brute_force_connected_components,
    collect_sorted_rows,
)


def brute_force_clusters(
    texts: dict[int, str | None], ngram_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - ngram_size + 1, min(len(words), 1)))
        shingles[doc_id] = {
            tuple(words[start : start + ngram_size]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    component_ids = brute_force_connected_components(edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids.get(doc_id, doc_id),
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in sorted(shingles)
    ]


@pytest.mark.parametrize(
    "width, percent, vocabulary, options",
    [
        (4, 85, 500, {"count_links": True}),
        (5, 80, 4, {"count_links": True, "group_sets": 3}),
        (1, 50, 60, {"count_links": True, "group_sets": 8}),
        (3, 80, 30, {"group_sets": 2}),
    ],
)
def test_matches_brute_force(frame, width, percent, vocabulary, options):
    texts = [
        *generate_overlapping_texts(width, 250, vocabulary),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "äö 😀 é",
    ]
    docs = frame(TEXT_SCHEMA, *enumerate(texts)).repartition(5)
    result = jaccard_join(docs, width, percent / 100, **options)
    expected = brute_force_clusters(dict(enumerate(texts)), width, percent)
    n_columns = 4 if "count_links" in options else 3
    assert sorted(result.collect()) == [row[:n_columns] for row in expected]


def test_handles_large_cluster_and_pair_exactly_at_threshold(frame):
    base_words = [f"b{i}" for i in range(40)]
    near_duplicates = [
        " ".join([*base_words[: i % 40], f"edit{i}", *base_words[i % 40 :]])
        for i in range(150)
    ]
    other_words = [f"o{i}" for i in range(20)]
    texts = [
        *near_duplicates,
        " ".join(other_words),
        " ".join(other_words[:17]),
        " ".join(other_words[4:]),
    ]
    docs = frame(TEXT_SCHEMA, *enumerate(texts))
    rows = sorted(
        jaccard_join(docs, 1, 0.85, count_links=True, group_sets=32).collect()
    )
    assert {(row.component_id, row.n_links) for row in rows[:150]} == {(0, 149)}
    assert rows[150:] == [(150, 20, 150, 1), (151, 17, 150, 1), (152, 16, 152, 0)]


def test_prunes_candidate_pairs_between_already_connected_groups(frame, monkeypatch):
    pair_counts = []
    original_candidate_pairs = jaccard._candidate_pairs

    def spy_candidate_pairs(groups):
        pair_counts.append(original_candidate_pairs(groups).count())
        return original_candidate_pairs(groups)

    monkeypatch.setattr(jaccard, "_candidate_pairs", spy_candidate_pairs)
    base_text = "".join(f"b{i} " for i in range(20))
    texts = [base_text.replace(f"b{i % 20} ", f"edit{i} ") for i in range(2000)]
    result = jaccard_join(frame(TEXT_SCHEMA, *enumerate(texts)), 1, 0.8, group_sets=20)
    assert (
        collect_sorted_rows(result, "component_id") == [(0,)] * 2000
        and sum(pair_counts) <= 3
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(frame):
    rows = [(7, "a b", 1, 2)] * 3 + [
        (9, "A  b", 3, 4),
        (None, "a b", 5, 6),
        (None, "c", 7, 8),
    ]
    rows += [(1, None, 0, 0), (2, None, 0, 0), (7, "d", None, None)]
    deduplicated_df = drop_near_duplicates(
        frame(f"{TEXT_SCHEMA}, key_id int, row int", *rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key_id", "row"]
    assert collect_sorted_rows(deduplicated_df) == [
        rows[6],
        rows[7],
        rows[0],
        rows[8],
        rows[5],
    ]


def test_empty_input_returns_no_rows(frame):
    assert jaccard_join(frame(TEXT_SCHEMA)).collect() == []


def test_job_matches_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows("documents")}
    result = jobs.ngram_jaccard_join(spark, get_data_dir("sf0.001"))
    assert sorted(result.collect()) == [
        row[:3] for row in brute_force_clusters(texts, 4, 85)
    ]
