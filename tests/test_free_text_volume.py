"""Test free-text candidate pruning: most n-grams match no place and must be discarded cheaply."""

import random

from salesmart.geo import spelling
from salesmart.geo.free_text import geocode_free_text
from tests.support import collect_sorted_rows

NUM_TEXTS = 300


def gazetteer_entry(place_id: int, city: str, state: str) -> dict:
    names = {"city": city, "state_province": state, "country": "United States"}
    return {"place_id": place_id, **names, "latitude": 1.0, "longitude": 2.0}


def test_affix_filter_keeps_all_fuzzy_matches(frame):
    rng = random.Random(2)
    known_names = [
        "".join(rng.choices("abcdef ", k=rng.randint(1, 30))) for _ in range(300)
    ]

    def add_typo(name: str) -> str:
        index = rng.randint(0, len(name))
        return name[:index] + rng.choice(["", "x"]) + name[index + rng.randint(0, 1) :]

    misspellings = {add_typo(add_typo(name)) for name in known_names * 10}
    queries_df = frame(
        "asked string", *zip(misspellings), (known_names[0] + " nowhere",)
    )
    filtered_df = spelling.filter_by_known_affixes(
        queries_df, frame("known string", *zip(known_names)), 2
    )
    assert {row.asked for row in filtered_df.collect()} == misspellings
