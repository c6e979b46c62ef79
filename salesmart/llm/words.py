"""Vectorized word tokenization and n-gram hashing. Words are separated by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from salesmart.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    splitmix64,
    flatten_text_bytes,
)
from salesmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``bounds[t]``."""

    data: np.ndarray
    in_word: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize the texts into words. Null texts have no words."""
        data, byte_bounds = flatten_text_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            in_word,
            byte_bounds,
            starts,
            ends,
            np.searchsorted(starts, byte_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        words = to_binary_array(
            self.data[self.in_word], counts_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64)[encoded.indices.to_numpy()]


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int = 1
) -> np.ndarray:
    """Return a 64-bit hash of the ``length``-word n-gram at each start. Seeds give independent hashes."""
    multipliers = splitmix64(
        np.arange(length, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)
    sums = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
    for offset, multiplier in enumerate(multipliers):
        sums += word_hashes[offset : offset + len(sums)] * multiplier
    return splitmix64(sums[starts])
