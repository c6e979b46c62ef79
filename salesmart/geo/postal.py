"""Look up the postcodes of places and match them to postal boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    countDistinct,
    sort_array,
    struct,
)

from salesmart.functions.addresses import (
    normalize_place_name,
    normalize_postcode,
    get_tag,
)
from salesmart.functions.columns import any_of, count_or_zero
from salesmart.geo.rings import STATE_ADMIN_LEVEL, extract_outer_rings
from salesmart.model import PLACE_COLUMNS
from salesmart.operators.joins import lookup
from salesmart.runtime import materialize


def normalize_postal_codes(features: DataFrame) -> DataFrame:
    """Keep map features with a postcode, adding ``raw_code`` and the normalized ``postal_code``."""
    with_postcode = features.withColumn("raw_code", get_tag("addr:postcode")).dropna(
        subset=["raw_code"]
    )
    return with_postcode.withColumn(
        "postal_code", normalize_postcode("raw_code", "country")
    )


def _count_nodes_by_postcode(nodes: DataFrame) -> DataFrame:
    """Count distinct address nodes per place and postcode, using the nodes' own city spelling."""
    state_nodes = nodes.where(col("area_admin_level") == STATE_ADMIN_LEVEL)
    addresses = normalize_postal_codes(state_nodes).select(
        get_tag("addr:city"), "area_name", "country", "postal_code", "node_id"
    )
    return (
        addresses.toDF(*PLACE_COLUMNS, "postal_code", "node_id")
        .groupBy(*PLACE_COLUMNS, "postal_code")
        .agg(countDistinct("node_id").alias("node_count"))
    )


def get_place_postcodes(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per place and postcode used by its address nodes, with the ``node_count``.

    Nodes are aggregated by postcode before the join, so large cities do not cause skew.
    """
    return lookup(_count_nodes_by_postcode(nodes), places, PLACE_COLUMNS, "left_semi")


def find_outlier_postal_codes(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``get_place_postcodes`` rows whose postcode is more common in another city.

    Each row includes that ``main_city`` and its node count. A single mistyped address is enough to
    merge such a postcode's areas into the place's shape.
    """
    postcode_keys = ["country_region", "postal_code"]
    node_counts = materialize(_count_nodes_by_postcode(nodes).dropna(), "used-codes")
    main_city = F.max(struct("node_count", "city", "state_province")).alias("main")
    main_cities = node_counts.groupBy(*postcode_keys).agg(main_city)
    is_other_city = any_of(
        normalize_place_name(name) != normalize_place_name(col("main")[name])
        for name in ("city", "state_province")
    )
    return (
        lookup(node_counts, places, PLACE_COLUMNS, "left_semi")
        .transform(lookup, main_cities, postcode_keys)
        .where(is_other_city & (col("node_count") < col("main.node_count")))
        .select(
            *node_counts.columns,
            col("main.city").alias("main_city"),
            col("main.state_province").alias("main_state_province"),
            col("main.node_count").alias("main_node_count"),
        )
    )


def collect_city_postal_codes(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return every place with its sorted, ``|``-delimited postcodes and code and node counts."""
    postcodes_by_place = (
        get_place_postcodes(places, nodes)
        .groupBy(*PLACE_COLUMNS)
        .agg(
            sort_array(collect_list("postal_code")).alias("codes"),
            F.sum("node_count").alias("node_count"),
        )
    )
    return places.join(postcodes_by_place, PLACE_COLUMNS, "left").select(
        *PLACE_COLUMNS,
        concat_ws("|", "codes").alias("postal_codes"),
        count_or_zero(array_size("codes")).alias("code_count"),
        count_or_zero("node_count").alias("node_count"),
    )


def match_postal_boundaries(
    places: DataFrame, nodes: DataFrame, relations: DataFrame
) -> DataFrame:
    """Join places to relations on country and postcode: one row per place and outer ``ring``."""
    postal_areas = normalize_postal_codes(relations).select(
        col("country").alias("country_region"), "postal_code", "relation_id", "members"
    )
    place_postcodes = get_place_postcodes(places, nodes).drop("node_count")
    matched_areas = lookup(
        postal_areas, place_postcodes, ["country_region", "postal_code"], "inner"
    )
    return extract_outer_rings(matched_areas).select(
        *PLACE_COLUMNS, "relation_id", "member_position", "postal_code", "ring"
    )
