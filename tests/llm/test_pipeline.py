"""Tests for the corpus pipeline and its stages. The texts and email address are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm import bpe
from salesmart.runtime import materialize
from salesmart.sources.warehouse import Warehouse
from tests.llm.corpus import DOCUMENT_SCHEMA, read_table_rows
from tests.support import get_data_dir, collect_sorted_rows

PROSE = " ".join(
    f"the {a}{b}ing of" for a in ("bl", "st", "tr", "sh", "gr") for b in "aeiouy"
)


def test_each_stage_transforms_edge_case_rows(spark, frame):
    texts = {
        0: PROSE,
        1: f"{PROSE} end",
        2: None,
        3: "",
        4: "12 34",
        5: "今日は天気がいい",
    }
    texts |= {
        6: "the sting of the bling of jo@example.org",
        None: "the string of " * 20_000,
    }
    rows = [
        (doc_id, text, "en" if doc_id == 0 else None, None, -1, 0, 0)
        for doc_id, text in texts.items()
    ]
    docs = frame(DOCUMENT_SCHEMA + ", score int, masked int", *rows, rows[0])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert (
            not stage_outputs
            or docs.schema.simpleString()
            == frame(DOCUMENT_SCHEMA).schema.simpleString()
        )
        docs = stage_outputs[name] = materialize(stage(spark, docs, ""), name)

    assert collect_sorted_rows(stage_outputs["language_id"], "doc_id") == [
        (0,),
        (0,),
        (1,),
        (6,),
        (None,),
    ]
    assert collect_sorted_rows(stage_outputs["near_duplicates"], "doc_id") == [
        (0,),
        (6,),
        (None,),
    ]
    assert collect_sorted_rows(
        stage_outputs["personal_data"], "doc_id", "text", "n_chars"
    )[:2] == [
        (0, PROSE, -1),
        (6, "the sting of the bling of [EMAIL]", 33),
    ]
    assert collect_sorted_rows(docs, "doc_id") == collect_sorted_rows(
        stage_outputs["source_mix"], "doc_id"
    )
    assert {row.doc_id for row in docs.collect() if row.round_trip} == {0, 6, None}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, frame, name, stage):
    assert stage(spark, frame(DOCUMENT_SCHEMA), "").collect() == []


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(spark, frame):
    texts = [PROSE, None, "", "12 34", "今日は天気がいい"]
    docs = frame(
        DOCUMENT_SCHEMA,
        *((doc_id, text, None, None, None) for doc_id, text in enumerate(texts)),
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ) == [(0,), (4,)]


def test_checkpointed_run_resumes_after_last_completed_stage(
    spark, frame, tmp_path, monkeypatch
):
    rows = [
        (doc_id, "text", "en", source, 4)
        for doc_id, source in enumerate(["a", "a", "a", None])
    ]
    frame(DOCUMENT_SCHEMA, *rows).write.parquet(f"{tmp_path}/documents.parquet")
    calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, data_dir):
            calls.append(condition)
            return docs.where(
                "raise_error('stopped') IS NULL" if len(calls) == 2 else condition
            )

        return stage

    stages = [
        ("even", make_filter_stage("doc_id % 2 = 0")),
        ("later", make_filter_stage("doc_id > 0")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    cli_args = ["--data", str(tmp_path), "--output", f"{tmp_path}/out", "--run"]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([*cli_args, "first"])
    corpus_pipeline.main([*cli_args, "first"])
    assert calls == ["doc_id % 2 = 0", "doc_id > 0", "doc_id > 0"]
    funnel_df = Warehouse(spark, f"{tmp_path}/out")["funnel"].read()
    assert collect_sorted_rows(funnel_df) == [("a", 3, 2, 1), (None, 1, 0, 0)]

    corpus_pipeline.main([*cli_args, "second"])
    assert len(calls) == 5


def test_end_to_end_run_masks_and_deduplicates_texts(spark):
    rows = corpus_pipeline.run(spark, get_data_dir("sf0.001")).collect()
    tokens = bpe.Vocabulary.load().tokens.to_pylist()
    texts = {
        row.doc_id: b"".join(
            tokens[token_id] for token_id in np.frombuffer(row.packed_ids, "<u4")
        ).decode()
        for row in rows
    }
    assert (
        len(read_table_rows("documents")) / 2
        < len(set(texts.values()))
        == len(texts)
        < len(rows)
    )
    assert all("@" not in text for text in texts.values())
