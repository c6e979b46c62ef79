"""Tests for substring deduplication, using a brute-force reference implementation."""

import hashlib

import pytest

from salesmart.llm import jobs
from salesmart.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_overlapping_texts,
    read_table_rows,
    words_of,
)
from tests.support import get_data_dir, collect_sorted_rows


def brute_force_retained_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen_ngrams, retained_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        retained_words.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return retained_words


@pytest.mark.parametrize(
    "window, vocabulary", [(20, 1000), (20, 2), (7, 3), (2, 40), (1, 900)]
)
def test_matches_brute_force(frame, window, vocabulary):
    texts = [
        *generate_overlapping_texts(window, 200, vocabulary),
        *EDGE_CASE_TEXTS,
        "la " * 3000,
    ]
    result = remove_repeated_substrings(
        frame(TEXT_SCHEMA, *enumerate(texts)).repartition(5), window
    )
    rows = sorted(result.collect())
    assert [words_of(row.text) for row in rows] == brute_force_retained_words(
        texts, window
    )
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed == sum(end - start for start, end in row.repeats)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(frame):
    docs = frame(
        TEXT_SCHEMA, (1, "a b c d e"), (2, " x\ta b c d e\ny\n\nb c d"), (3, None)
    )
    assert collect_sorted_rows(
        remove_repeated_substrings(docs, 3), "doc_id", "text", "repeats"
    ) == [
        (1, "a b c d e", []),
        (2, " x\ty\n\n", [(1, 6), (7, 10)]),
        (3, None, []),
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(frame):
    rows = [(4, "a b c", 0, 0)] * 9 + [(None, "a b c d", 0, 0), (4, "p q r", 0, 0)]
    docs = frame(f"{TEXT_SCHEMA}, hits int, key_id int", *rows)
    expected = [(4, "a b c")] * 9 + [(4, "p q r"), (None, "d")]
    assert (
        collect_sorted_rows(
            remove_repeated_substrings(docs.repartition(2), 3), "doc_id", "text"
        )
        == expected
    )


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_substrings(frame(TEXT_SCHEMA)).collect() == []


def test_job_hashes_retained_words(spark):
    texts = [
        row["text"]
        for row in sorted(read_table_rows("documents"), key=lambda r: r["doc_id"])
    ]
    expected = [
        hashlib.sha256(" ".join(w).encode()).hexdigest()
        for w in brute_force_retained_words(texts, 20)
    ]
    result = jobs.substring_dedup(spark, get_data_dir("sf0.001"))
    assert [row.kept_sha256 for row in sorted(result.collect())] == expected
