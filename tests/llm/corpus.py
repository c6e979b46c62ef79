"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from salesmart.llm.words import WORD_PATTERN
from tests.support import get_data_dir

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "a\u00a0b\u2003c\x1cd\x00e",
    "ÄÖ 😀  é\n",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def read_table_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a Parquet test table as a list of dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def generate_overlapping_texts(
    seed: int, count: int, vocab_size: int, max_words: int = 80
) -> list[str]:
    """Generate a mix of random texts, near-duplicates and texts that reuse an earlier passage."""
    rng = random.Random(seed)

    def sample_words(size: int) -> list[str]:
        return [f"w{rng.randrange(vocab_size)}" for _ in range(size)]

    texts = [sample_words(max_words)]
    while len(texts) < count:
        words, variant_draw = list(rng.choice(texts)), rng.random()
        if variant_draw < 0.55:
            for _ in range(rng.randrange(3)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = sample_words(rng.randrange(2))
        elif variant_draw < 0.8:
            passage = words[rng.randrange(len(words) + 1) :][: rng.randrange(45)]
            words = (
                sample_words(rng.randrange(15))
                + passage * rng.choice([1, 1, 3])
                + sample_words(3)
            )
        else:
            words = sample_words(rng.randrange(max_words))
        texts.append(words)
    return [
        "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words)
        for words in texts
    ]
