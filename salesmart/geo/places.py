"""Deduplicate reseller locations into places (city, state, country) so each is resolved once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import countDistinct

from salesmart.model import PLACE_COLUMNS
from salesmart.operators.cleaning import filter_incomplete


def places(resellers: DataFrame) -> DataFrame:
    """Return the distinct places by exact string match, excluding locations with a null field."""
    return resellers.select(*PLACE_COLUMNS).dropna().distinct()


def count_resellers_by_place(resellers: DataFrame) -> DataFrame:
    """Return each distinct place with its ``reseller_count``."""
    located_resellers = resellers.dropna(subset=PLACE_COLUMNS)
    return located_resellers.groupBy(*PLACE_COLUMNS).agg(
        countDistinct("reseller_key").alias("reseller_count")
    )


def find_pending_locations(
    resellers: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Count resellers missing a required value per location, keeping locations with null fields."""
    incomplete_resellers = filter_incomplete(resellers, required_columns)
    return incomplete_resellers.groupBy(*PLACE_COLUMNS).agg(
        countDistinct("reseller_key").alias("pending_resellers")
    )
