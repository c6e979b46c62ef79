"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from salesmart.llm import bpe, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, read_table_rows
from tests.support import get_data_dir, collect_sorted_rows


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(bpe.DEFAULT_VOCABULARY_FILE))


def generate_edge_case_texts() -> list[str]:
    """Generate random strings that exercise pre-tokenization and BPE merge edge cases."""
    fragments = [
        *"  \n\t\xa0\u2003\u3000\x85\x1c\u180e\u200b\x00\u0301\ufeff\u088f\u1c89"
    ]
    fragments += [
        "'s",
        "'ll",
        "'",
        "a",
        "aa",
        "the",
        "é",
        "1",
        "00",
        "²",
        ".",
        "=",
        "-",
        "😀",
        "語",
    ]
    fragments += ["<|endoftext|>", "<|"]
    rng = random.Random(4)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]


def test_token_ids_match_reference_tokenizer_and_round_trip(frame, vocabulary, library):
    texts = [
        *generate_edge_case_texts(),
        *EDGE_CASE_TEXTS,
        "=" * 1001,
        "ab" * 999,
        " " * 77,
    ]
    encoded_df = bpe.encode(frame(TEXT_SCHEMA, *enumerate(texts)), vocabulary)
    for row in bpe.decode(encoded_df, vocabulary).collect():
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(frame, vocabulary, library):
    truncated_emoji_ids = library.encode("😀").ids[:1]
    rows = [(1, None), (2, [64, None, -5, 99_999, 65]), (3, truncated_emoji_ids)]
    decoded_df = bpe.decode(frame("id int, token_ids array<int>", *rows), vocabulary)
    assert collect_sorted_rows(decoded_df, "id", "decoded") == [
        (1, ""),
        (2, "ab"),
        (3, "�"),
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(frame, vocabulary):
    schema = "text string, token_ids string, result int, _0 int"
    encoded_df = bpe.encode(
        frame(schema, *[("a", "old", 1, 2)] * 2, (None,) * 4), vocabulary
    )
    assert encoded_df.columns == ["text", "result", "_0", "token_ids"]
    assert collect_sorted_rows(encoded_df) == [("a", 1, 2, [64])] * 2 + [
        (None, None, None, [])
    ]
    assert bpe.round_trip(frame(schema), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(get_tokenizer_path("word_bpe_49k.json"))


def test_job_hashes_token_ids_and_decoded_text(spark, library):
    expected = []
    for row in read_table_rows("documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (hashlib.sha256(value).hexdigest() for value in (packed, decoded))
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        jobs.bpe_round_trip(spark, get_data_dir("sf0.001")).collect()
    ) == sorted(expected)
