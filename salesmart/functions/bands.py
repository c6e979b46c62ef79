"""Cost bands for bucketing products by standard cost."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when

from salesmart.functions.columns import column


class CostBand(NamedTuple):
    """A cost range with an inclusive upper bound. The last band is unbounded."""

    cost_break_id: int
    upper_bound: int | None
    cost_break: str
    price_family: str
    item_class: str


# The warehouse's cost bands in ascending order, with their hierarchy labels.
COST_BANDS = (
    CostBand(1, 25, "0 to 25", "Less than 100", "Regular"),
    CostBand(2, 50, "25 to 50", "Less than 100", "Regular"),
    CostBand(3, 100, "50 to 100", "Less than 100", "Regular"),
    CostBand(4, 300, "100 to 300", "100 to 500", "Regular"),
    CostBand(5, 500, "300 to 500", "100 to 500", "Regular"),
    CostBand(6, 750, "500 to 750", "Over 500", "Premium"),
    CostBand(7, 1000, "750 to 1000", "Over 500", "Premium"),
    CostBand(8, None, "over 1000", "Over 500", "Premium"),
)

BAND_LABELS = ["cost_break", "price_family", "item_class"]


def get_band_id(cost: Column | str, bands: Sequence[CostBand] = COST_BANDS) -> Column:
    """Return the id of the first band whose upper bound covers the cost, or null for a null cost."""
    cost = column(cost)

    def is_within_bound(band: CostBand) -> Column:
        return (
            cost.isNotNull() if band.upper_bound is None else cost <= band.upper_bound
        )

    return coalesce(
        *(when(is_within_bound(band), band.cost_break_id) for band in bands)
    )


def get_band_label(
    band_id: Column | str, label: str, bands: Sequence[CostBand] = COST_BANDS
) -> Column:
    """Look up one of a band's ``BAND_LABELS`` without a join. Returns null for an unknown id."""
    map_entries = [
        lit(value)
        for band in bands
        for value in (band.cost_break_id, getattr(band, label))
    ]
    return try_element_at(create_map(*map_entries), column(band_id))
