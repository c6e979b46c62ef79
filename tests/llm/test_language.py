"""Tests for language identification: longest-match parsing and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import jobs, language
from salesmart.llm.arrays import flatten_text_bytes
from salesmart.llm.language import (
    LanguageModel,
    identify_language,
    learn_languages,
    build_suffix_automaton,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, read_table_rows
from tests.support import get_data_dir, collect_sorted_rows

# Synthetic training sentences.
LABELLED_TEXTS = [
    ("the weather is fine and the children are walking through the garden", "en"),
    ("das Wetter ist schön und die Kinder gehen durch den Garten", "de"),
    ("погода хорошая и дети гуляют в саду", "ru"),
    ("no label", None),
    (None, "fr"),
    ("1234", "es"),
]


def count_longest_matches(text: bytes, training_text: bytes) -> int:
    n_phrases = end = 0
    while end < len(text):
        n_phrases = n_phrases + 1
        start = end
        end = end + 1
        while end < len(text) and text[start : end + 1] in training_text:
            end += 1
    return n_phrases


@pytest.mark.parametrize(
    "lane, lead", [(language.LANE_BYTES, language.LEAD_BYTES), (7, 2)]
)
def test_phrase_counts_match_brute_force_regardless_of_lane_size(
    monkeypatch, lane, lead
):
    monkeypatch.setattr(language, "LANE_BYTES", lane)
    monkeypatch.setattr(language, "LEAD_BYTES", lead)
    rng = random.Random(2)
    for _ in range(200):
        training_text = bytes(rng.choices(b"abc", k=rng.randrange(1, 60)))
        texts = [
            bytes(rng.choices(b"aabbccd", k=size))
            for size in (1, 40, lane, 3 * lane + 1)
        ]
        # On periodic texts, parses that start at different offsets never synchronize.
        texts += [b"a" * 4 * lane, training_text * 20, b"abc" * lane]
        model = LanguageModel(
            "x", len(training_text), build_suffix_automaton(training_text)
        )
        phrase_counts = model.count_phrases(
            language.Lanes.of(*flatten_text_bytes(pa.array(texts)))
        )
        assert phrase_counts.tolist() == [
            count_longest_matches(text, training_text) for text in texts
        ]


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(frame):
    models = learn_languages(frame("text string, lang string", *LABELLED_TEXTS))
    assert [model.name for model in models] == ["de", "en", "ru"]
    texts = [
        None,
        "",
        "12 + 3 €",
        "THE GARDEN!",
        "THE GARDEN!",
        "Дети",
        "die Kinder " * 50_000,
    ]
    docs = frame(
        "id int, text string, score string", *((*r, "old") for r in enumerate(texts))
    )
    rows = sorted(identify_language(docs, models).collect())
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["en", "en", "ru", "de"]
    assert all(row.score == 0 for row in rows[:3]) and all(
        0.5 < r.score <= 1 for r in rows[3:]
    )
    unseen_language_row = identify_language(
        frame("text string", ("今日は天気がいい",)), models
    ).first()
    assert unseen_language_row.lang_pred != "und" and unseen_language_row.score < 0.5


def test_handles_empty_input_and_no_language_models(frame):
    empty_df = frame("text string, lang string")
    assert (
        learn_languages(empty_df) == []
        and identify_language(empty_df, []).collect() == []
    )
    assert collect_sorted_rows(identify_language(frame("text string", ("a",)), [])) == [
        ("a", "und", 0.0)
    ]


def test_rejects_too_many_languages(frame):
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_languages(
            frame("text string, lang string", *LABELLED_TEXTS), max_languages=2
        )


def test_excludes_held_out_labels_from_training(frame):
    held_out_id = next(
        doc_id for doc_id in range(99) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    docs = frame(
        DOCUMENT_SCHEMA, (held_out_id, "aaa", "xx", None, 3), (0, "bbb", "yy", None, 3)
    )
    assert {row.lang_pred for row in jobs.with_language(docs).collect()} == {"yy"}


def test_job_is_accurate_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows("documents", "sf0.01")
    }
    rows = jobs.language_id(spark, get_data_dir("sf0.01")).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
