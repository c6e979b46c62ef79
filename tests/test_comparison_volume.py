"""Shape comparison shuffles rings only for places that have both boundary and postal shapes."""

from salesmart.geo.comparison import compare_shapes
from salesmart.operators import sieve
from tests.support import collect_sorted_rows, square, way
from tests.test_dissolve import RING_SCHEMA

NUM_PLACES = 500


def make_square_rings(names) -> list[tuple]:
    return [(name, way(*square(0, 0))["points"]) for name in names]


def test_unmatched_places_are_excluded_when_bloom_filter_is_saturated(
    frame, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 1)
    names = sorted(map(str, range(NUM_PLACES)))
    boundary_df, postal_df = (
        frame(RING_SCHEMA, *make_square_rings([*names, None, unmatched_name]))
        for unmatched_name in ("left", "right")
    )
    result_df = compare_shapes(boundary_df, postal_df, ["name"])
    assert collect_sorted_rows(result_df, "name", "agreement") == [
        (name, 1) for name in names
    ]
