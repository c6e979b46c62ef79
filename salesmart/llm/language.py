"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language model is a suffix automaton built from a sample of labelled text. A document is
greedily parsed into phrases, each the longest match in that training text. Encoding a phrase costs
about log2(training text length) bits, which makes phrase counts comparable across languages with
different amounts of training data. The language with the shortest code length is predicted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, pmod, xxhash64

from salesmart.functions.columns import column
from salesmart.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    offsets_to_group_ids,
    concat_ranges,
    flatten_text_bytes,
    with_computed_columns,
)
from salesmart.llm.frames import collect_bounded, to_valid_utf8
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# Texts are split into lanes of LANE_BYTES for vectorized parsing. Each lane's start state is
# predicted from the preceding LEAD_BYTES. Neither setting affects the results.
LANE_BYTES = 512
LEAD_BYTES = 64
# Cost of a phrase in addition to its position: its length, or a literal byte if nothing matches.
PHRASE_BITS = 8
# Cost per byte of text in an unknown language, where matches are about two bytes long.
UNKNOWN_LANGUAGE_BITS = 12
# Reducing the code length by this many bits, about half a phrase, doubles a language's odds.
BITS_PER_DOUBLING = 12

_LETTER_PATTERN = r"\p{L}"
_PADDING, _UNSEEN, _FIRST_SYMBOL = 0, 1, 2
_EDGE_DTYPE = np.dtype([("state", "<i4"), ("byte", "u1"), ("target", "<i4")])


def has_letter(text_column: str) -> Column:
    """Return whether the text contains a Unicode letter, or null for a null text."""
    return to_valid_utf8(text_column).rlike(_LETTER_PATTERN)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts, pad both ends with a space and collapse ASCII non-letter runs to a space."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise("", lowercased, "", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    n_dropped = np.flatnonzero(~keep_mask).searchsorted(offsets)
    return np.where(is_letter, data, np.uint8(0x20))[keep_mask], offsets - n_dropped


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the edges of the text's suffix automaton. Paths from state 0 spell its substrings."""
    edges = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for byte in text:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = edges[state][byte]
        if length[target] > length[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_link[state]
    return np.array(
        [
            (src, *edge)
            for src, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ],
        _EDGE_DTYPE,
    )


@dataclass(frozen=True)
class Lanes:
    """Texts split into lanes, one per column of ``data``. Each text's last lane is zero-padded."""

    data: np.ndarray
    text_of_lane: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Lanes":
        """Build lanes from flat bytes and offsets. Texts must be non-empty, with no zero bytes."""
        lengths = np.diff(offsets)
        lane_counts = -(-lengths // LANE_BYTES)
        text_of_lane = offsets_to_group_ids(counts_to_offsets(lane_counts))
        remaining_bytes = lengths[text_of_lane] - LANE_BYTES * concat_ranges(
            0, lane_counts
        )
        lanes = np.zeros((len(remaining_bytes), LANE_BYTES), np.uint8)
        lanes[np.arange(LANE_BYTES) < remaining_bytes[:, None]] = data
        return cls(np.ascontiguousarray(lanes.T), text_of_lane)


@dataclass(frozen=True)
class _Parser:
    """An automaton's transition table that restarts whenever a match cannot be extended."""

    symbol_of: np.ndarray
    moves: np.ndarray

    def read_all(
        self, lanes: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lane's final state and the number of phrases that start in it."""
        phrase_counts = np.zeros_like(states)
        for lane_bytes in lanes:
            transition = self.moves.take(states + self.symbol_of.take(lane_bytes))
            phrase_counts += transition & 1
            states = transition >> 1
        return states, phrase_counts

    def read_one(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        """Scalar version of ``read_all`` for a single lane, where vectorizing would be slower."""
        transitions = memoryview(self.moves)
        phrase_count = 0
        for symbol in self.symbol_of[lane].tobytes():
            transition = transitions[state + symbol]
            state = transition >> 1
            phrase_count = phrase_count + (transition & 1)
        return state, phrase_count


@dataclass(frozen=True)
class LanguageModel:
    """A language's automaton, with at most three edges per byte of training text (``size``)."""

    name: str
    size: int
    edges: np.ndarray

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the longest-match phrases in each text.

        Parses from different offsets converge quickly, so most predicted start states match the
        previous lane's end state. Mispredicted lanes are reparsed sequentially.
        """
        parser = self._parser()
        is_continuation = np.diff(lanes.text_of_lane, prepend=-1) == 0
        predicted_ends, _ = parser.read_all(
            lanes.data[-LEAD_BYTES:], np.zeros(len(is_continuation), np.int32)
        )
        starts = np.roll(predicted_ends, 1) * is_continuation
        ends, counts = parser.read_all(lanes.data, starts)
        for lane in np.flatnonzero(is_continuation & (starts != np.roll(ends, 1))):
            while (
                lane < len(starts)
                and is_continuation[lane]
                and starts[lane] != ends[lane - 1]
            ):
                starts[lane] = ends[lane - 1]
                ends[lane], counts[lane] = parser.read_one(
                    lanes.data[:, lane], int(starts[lane])
                )
                lane += 1
        return np.bincount(lanes.text_of_lane, counts)

    def _parser(self) -> _Parser:
        alphabet = np.unique(self.edges["byte"])
        symbol_of = np.full(256, _UNSEEN, np.uint8)
        symbol_of[0], symbol_of[alphabet] = (
            _PADDING,
            np.arange(len(alphabet)) + _FIRST_SYMBOL,
        )
        return _Parser(symbol_of, self._moves(symbol_of, len(alphabet) + _FIRST_SYMBOL))

    def _moves(self, symbol_of: np.ndarray, width: int) -> np.ndarray:
        """Build the flattened transition table, indexed by state and symbol.

        Each entry is twice the next state's offset, plus 1 if a new phrase starts.
        """
        states = self.edges["state"]
        symbols = symbol_of[self.edges["byte"]]
        transitions = 2 * width * self.edges["target"] + (states == 0)
        restart = np.ones(width, np.int32)
        restart[_PADDING], restart[symbols[states == 0]] = 0, transitions[states == 0]
        table = np.tile(restart, (self.edges["target"].max() + 1, 1))
        table[states, symbols] = transitions
        return table.ravel()


def _learn_language(sample: pa.Table, size: int) -> pa.Table:
    """Build one language's automaton from at most ``size`` bytes of the sample.

    If the sample is larger, the longest texts are trimmed to equal-length middle slices.
    """
    texts = to_binary_array(
        *_normalize_texts(sample["text"].combine_chunks())
    ).to_pylist()
    training_text = bytearray()
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        quota = min((size - len(training_text)) // (len(texts) - i), len(text))
        training_text += text[(len(text) - quota) // 2 :][:quota]
    edges = build_suffix_automaton(bytes(training_text)).tobytes()
    return pa.table(
        {"name": sample["name"][:1], "size": [len(training_text)], "edges": [edges]}
    )


def learn_languages(
    labelled_docs: DataFrame,
    *,
    rows_per_language: int = 128,
    bytes_per_language: int = 1 << 16,
    max_languages: int = 200,
    text_column: str = "text",
    label_column: str = "lang",
) -> list[LanguageModel]:
    """Train a model for each language on a bounded sample of its texts.

    Texts are hashed into ``rows_per_language`` buckets and the lowest hash in each is sampled, so
    duplicates and partitioning do not affect the sample. The automaton is built from up to
    ``bytes_per_language`` bytes of these texts and is at most 27 times that size. Rows with no
    label or no letters are ignored. Raises ``ValueError`` for more than ``max_languages`` labels.
    """
    training_df = labelled_docs.select(
        column(label_column).cast("string").alias("name"),
        to_valid_utf8(text_column).alias("text"),
    ).where(col("name").isNotNull() & has_letter("text"))
    automata = (
        training_df.withColumn("hash", xxhash64("text"))
        .groupBy("name", pmod("hash", lit(rows_per_language)).alias("slot"))
        .agg(min_by("text", "hash").alias("text"))
        .groupBy("name")
        .applyInArrow(
            lambda sample: _learn_language(sample, bytes_per_language),
            "name string, size bigint, edges binary",
        )
    )
    model_rows = sorted(collect_bounded(automata, max_languages, "languages"))
    return [
        LanguageModel(name, size, np.frombuffer(edges, _EDGE_DTYPE))
        for name, size, edges in model_rows
    ]


def _code_lengths(texts: pa.Array, models: list[LanguageModel]) -> np.ndarray:
    """Return each text's code length in bits per model, with the unknown language last."""
    data, offsets = _normalize_texts(texts)
    lanes = Lanes.of(data, offsets)
    bits = [
        model.count_phrases(lanes) * (math.log2(model.size) + PHRASE_BITS)
        for model in models
    ]
    return np.column_stack([*bits, np.diff(offsets) * UNKNOWN_LANGUAGE_BITS])


def _predict(texts: pa.Array, models: list[LanguageModel]) -> list[pa.Array]:
    bits = _code_lengths(texts, models)
    best_idx = bits[:, : max(len(models), 1)].argmin(axis=1)
    odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / BITS_PER_DOUBLING)
    scores = odds[np.arange(len(best_idx)), best_idx] / odds.sum(axis=1)
    has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
    is_classified = has_letters.to_numpy(zero_copy_only=False) & bool(models)
    names = pa.array([*(model.name for model in models), UNDETERMINED])
    return [
        names.take(np.where(is_classified, best_idx, len(models))),
        pa.array(scores * is_classified),
    ]


def identify_language(
    docs: DataFrame, models: list[LanguageModel], *, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``lang_pred`` and ``score``, computed from each document's full text.

    The score is the predicted language's odds, normalized over all models plus an unknown
    language, so it is low for very short texts and unseen scripts. Ties go to the first language
    by name. Texts that are null or have no letters get ``und`` and 0, as do all texts if ``models``
    is empty. Rows are scored independently without a shuffle, and duplicates are preserved.
    """
    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        lambda texts: _predict(texts, models),
        "lang_pred string, score double",
    )
