"""Byte-level BPE encoding and decoding, using an index of pair occurrences to apply merges.

Each task pre-tokenizes a chunk of its partition and stores the distinct words as one linked list of
bytes. An index maps the rank of each mergeable pair to all its positions. The lowest pending rank
is merged at all positions at once, and the newly formed pairs are added to the index.
"""

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from salesmart.functions.columns import column
from salesmart.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    get_lengths,
    to_list_array,
    flatten_text_bytes,
    with_computed_columns,
)
from salesmart.llm.frames import to_valid_utf8
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
# Each active rank costs one iteration per chunk, so encoding uses larger chunks than the default.
CHUNK_BYTES = 3 << 20

# Pre-tokenization pattern used by byte-level tokenizers. Merges never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_UNKNOWN_CHARACTER_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
_NONE = -1


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to the bytes they represent.

    Printable bytes are stored as themselves, and all others as code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in tokenizer["added_tokens"]
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A trained byte-level BPE tokenizer stored as arrays (about 2 MB for 50,000 tokens)."""

    tokens: pa.Array
    special_ids: dict[str, int]
    id_of_byte: np.ndarray
    sorted_pairs: np.ndarray
    rank_of_pair: np.ndarray
    id_of_rank: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer JSON file, by default ``DEFAULT_VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        tokenizer = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
        token_to_id = tokenizer["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in special_ids
                else bytes(map(byte_decoder.get, token))
            )
            for token, token_id in (token_to_id | special_ids).items()
        }
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        ]
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            special_ids=special_ids,
            id_of_byte=np.array(
                [token_to_id[c] for c in sorted(byte_decoder, key=byte_decoder.get)],
                np.int32,
            ),
            sorted_pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            rank_of_pair=np.append(np.argsort(pairs), _NONE).astype(np.int32),
            id_of_rank=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token IDs, or -1 if the pair has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.rank_of_pair[indices], _NONE
        )


class _PairIndex:
    """Doubly linked lists of word symbols, with pair positions indexed by merge rank.

    A pair's position is that of its left symbol. Positions invalidated by a merge are deleted
    lazily: they stay in the index and are skipped because ``rank_at`` no longer matches.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self.vocabulary = vocabulary
        self.symbols = vocabulary.id_of_byte[data]
        self.before = np.arange(-1, len(data) - 1, dtype=np.int32)
        self.after = np.arange(1, len(data) + 1, dtype=np.int32)
        self.before[offsets[:-1]] = self.after[offsets[1:] - 1] = _NONE
        self.rank_at = np.full(len(data), _NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self._add(np.flatnonzero(self.after != _NONE))

    def _add(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        sorted_keys = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NONE]
        )
        if not len(sorted_keys):
            return
        ranks = sorted_keys >> 32
        positions = sorted_keys.astype(np.int32)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(positions)])
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair from the left in runs like ``aaaaa``."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _apply(self, rank: int) -> None:
        candidates = np.concatenate(self.positions.pop(rank))
        positions = candidates[self.rank_at[candidates] == rank]
        if not len(positions):
            return
        positions = self._without_overlaps(np.sort(positions))
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.symbols[positions], self.after[positions] = (
            self.vocabulary.id_of_rank[rank],
            next_positions,
        )
        self.symbols[right_positions] = self.rank_at[right_positions] = _NONE
        has_next = next_positions != _NONE
        self.before[next_positions[has_next]] = positions[has_next]
        prev_positions = self.before[positions]
        prev_positions = prev_positions[
            (prev_positions != _NONE) & (self.rank_at[prev_positions] != rank)
        ]
        self.rank_at[positions] = _NONE
        self._add(np.concatenate([prev_positions, positions[has_next]]))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the ID of the token starting at each byte, or -1 if none."""
        while self.active:
            self._apply(heapq.heappop(self.active))
        return self.symbols


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    data, offsets = flatten_text_bytes(words)
    symbols = _PairIndex(vocabulary, data, offsets).merge_all()
    for token, special_id in vocabulary.special_ids.items():
        if (word_idx := words.index(token).as_py()) != _NONE:
            symbols[offsets[word_idx] : offsets[word_idx + 1]] = _NONE
            symbols[offsets[word_idx]] = special_id
    token_starts = np.flatnonzero(symbols != _NONE)
    return to_list_array(symbols[token_starts], token_starts.searchsorted(offsets))


def _concat_token_ids(
    token_ids: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the token ID lists at ``indices`` and concatenate them per text using ``offsets``."""
    gathered = token_ids.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _pretokenize_fallback(
    vocabulary: Vocabulary, texts: np.ndarray
) -> Iterator[list[str]]:
    """Split texts with the tokenizer's own regex engine, keeping special tokens intact.

    Regex engines disagree on which recently added Unicode characters are letters.
    """
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    pretokenize = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
    for text in texts:
        words = []
        for part in special_pattern.split(text):
            words += (
                [part]
                if part in special_tokens
                else [word for word, _ in pretokenize(part)]
            )
        yield words


def _encode_chunks(vocabulary: Vocabulary, segments: pa.Array) -> pa.ListArray:
    segments = segments.cast(pa.large_string())
    texts = segments.to_numpy(zero_copy_only=False)
    words = list(map(regex.compile(WORD_PATTERN).findall, texts))
    needs_fallback = pc.match_substring_regex(segments, _UNKNOWN_CHARACTER_PATTERN)
    for token in vocabulary.special_ids:
        needs_fallback = pc.or_(needs_fallback, pc.match_substring(segments, token))
    fallback_indices = np.flatnonzero(needs_fallback.to_numpy(zero_copy_only=False))
    for i, fallback_words in zip(
        fallback_indices, _pretokenize_fallback(vocabulary, texts[fallback_indices])
    ):
        words[i] = fallback_words
    offsets = counts_to_offsets(list(map(len, words)))
    dict_array = pa.array(
        list(chain.from_iterable(words)), pa.large_string()
    ).dictionary_encode()
    del texts, words
    return _concat_token_ids(
        _encode_words(vocabulary, dict_array.dictionary), dict_array.indices, offsets
    )


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Encode texts to token IDs.

    Texts are first split at spaces guaranteed to start a word, and the resulting segments are
    deduplicated so the regex runs only once per distinct segment.
    """
    data, offsets = flatten_text_bytes(texts)
    is_safe_start = np.ones(256, bool)
    is_safe_start[list(_WHITESPACE_LEAD_BYTES)] = False
    for token in vocabulary.special_ids:
        for part in token.encode().split(b" "):
            is_safe_start[part[0] if part else slice(None)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & is_safe_start[data[1:]]
    is_boundary[offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    dict_array = to_binary_array(data, segment_offsets).dictionary_encode()
    token_ids = _encode_chunks(vocabulary, dict_array.dictionary)
    return _concat_token_ids(
        token_ids, dict_array.indices, segment_offsets.searchsorted(offsets)
    )


def _decode_ids(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(_NONE).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    )
    data, token_offsets = flatten_text_bytes(vocabulary.tokens.take(masked_ids))
    texts = to_binary_array(
        data, token_offsets[counts_to_offsets(get_lengths(token_ids))]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text in full into a ``token_ids`` column, replacing any existing one.

    Null and empty texts produce an empty list. Special tokens in the text are mapped to their IDs,
    but none are inserted. Rows are encoded independently with no shuffle, so duplicates are kept.
    """
    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        lambda texts: [_encode_texts(vocabulary, texts)],
        "token_ids array<int>",
        CHUNK_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token IDs into a ``decoded`` column, replacing any existing one.

    A null list decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return with_computed_columns(
        df,
        column(ids_column),
        lambda token_ids: [_decode_ids(vocabulary, token_ids)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, handling edge cases as ``encode`` and ``decode`` do.

    Adds ``packed_ids``, the token IDs as little-endian uint32 (the format training data loaders
    read), and ``decoded``, the text decoded from those IDs.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = _encode_texts(vocabulary, texts)
        data = token_ids.values.to_numpy().astype("<u4").view(np.uint8)
        packed_ids = to_binary_array(
            data, 4 * counts_to_offsets(get_lengths(token_ids))
        ).cast(pa.binary())
        return [packed_ids, _decode_ids(vocabulary, token_ids)]

    schema = "packed_ids binary, decoded string"
    return with_computed_columns(
        docs, to_valid_utf8(text_column), encode_and_decode, schema, CHUNK_BYTES
    )
