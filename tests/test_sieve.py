"""Prefiltering rows with a Bloom filter on their keys matches a plain semi or anti join."""

import pytest

from salesmart.operators import sieve
from salesmart.operators.joins import with_key_in, without_key_in
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_results_are_exact_regardless_of_filter_saturation(frame, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    keys = [(str(n % 500) if n % 7 else None, n % 3 or None) for n in range(2000)]
    df = frame("a string, b int", *keys)
    keys_df = frame("a string, b int", *keys[:300] * 2)
    for bloom_join, plain_join in (
        (sieve.pick_keys, with_key_in),
        (sieve.drop_keys, without_key_in),
    ):
        assert collect_sorted_rows(
            bloom_join(df, keys_df, "a", "b")
        ) == collect_sorted_rows(plain_join(df, keys_df, ["a", "b"]))


def test_matches_keys_of_different_types(frame):
    df = frame("k int", (1,), (2,))
    keys_df = frame("k bigint", (2,))
    assert collect_sorted_rows(sieve.pick_keys(df, keys_df, "k")) == [(2,)]
