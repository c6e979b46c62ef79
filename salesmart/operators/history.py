"""Historical views of the change log: band history, point-in-time band lookups and key lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from salesmart.operators.changes import VERSION, product_effects, get_sales_writes
from salesmart.operators.graph import find_roots
from salesmart.operators.joins import lookup
from salesmart.operators.ordering import Ordering
from salesmart.operators.products import get_banded_products
from salesmart.runtime import materialize

# A product's state is its band ID or one of these sentinel values.
_ABSENT, _UNBANDED = -1, 0

_BY_PRODUCT = Ordering(["product_key"], ["change_id"])


def _band_from_state(state_col: str) -> Column:
    return when(col(state_col) > _UNBANDED, col(state_col))


def _build_product_states(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's initial ``state`` (null ``change_id``) and its state after each change."""
    band_state = coalesce("cost_break_id", lit(_UNBANDED))
    initial_states = get_banded_products(products).select(
        "product_key", band_state.alias("state")
    )
    changed_states = product_effects(changes, "changed_at").select(
        "product_key",
        when(col("deleted"), _ABSENT).otherwise(band_state).alias("state"),
        col(VERSION).alias("change_id"),
        "changed_at",
    )
    return changed_states.distinct().unionByName(
        initial_states, allowMissingColumns=True
    )


def product_band_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, one row per interval in which a product exists in the same band.

    ``from_change_id`` is null for intervals that predate the log, and ``to_change_id`` is null for
    current ones.
    """
    states = _BY_PRODUCT.slice(_build_product_states(products, changes))
    state = col("state")
    previous_state = coalesce("before", lit(_ABSENT))
    transitions = _BY_PRODUCT.previous(states, "state", "before").where(
        state != previous_state
    )
    opens_version = (state != _ABSENT).cast("int")
    numbered = _BY_PRODUCT.running_sums(transitions, {"opened": opens_version})

    # A transition opens one version and closes the previous one. Absent states have no version.
    opened_version = when(state != _ABSENT, col("opened"))
    closed_version = when(previous_state != _ABSENT, col("opened") - opens_version)
    boundaries = numbered.select(
        "*",
        posexplode(array(opened_version, closed_version)).alias("side", "version_no"),
    )

    def boundary_value(side: int, value: Column) -> Column:
        return F.max(when(col("side") == side, value))

    return (
        boundaries.where(col("version_no").isNotNull())
        .groupBy("product_key", col("version_no").cast("int").alias("version_no"))
        .agg(
            boundary_value(0, _band_from_state("state")).alias("cost_break_id"),
            boundary_value(0, col("change_id")).alias("from_change_id"),
            boundary_value(1, col("change_id")).alias("to_change_id"),
            boundary_value(0, col("changed_at")).alias("valid_from"),
            boundary_value(1, col("changed_at")).alias("valid_to"),
        )
    )


def bands_as_of_sales_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the product's band for each sales write, both as of that change and after all changes.

    The as-of join uses a union and sort to avoid pairing each line with every product version.
    """
    lines = (
        get_sales_writes(changes).select("change_id", "new_sale.product_key").distinct()
    )
    states = _build_product_states(products, changes).drop("changed_at")
    events = _BY_PRODUCT.slice(states.unionByName(lines, allowMissingColumns=True))
    is_line = col("state").isNull()
    latest_states = (
        events.where(~is_line)
        .groupBy("product_key")
        .agg(max_by("state", struct("change_id")).alias("now"))
    )
    lines_with_state = _BY_PRODUCT.previous(events, "state", "then").where(is_line)
    return lookup(lines_with_state, latest_states, "product_key").select(
        "change_id",
        "product_key",
        (coalesce("then", lit(_ABSENT)) != _ABSENT).alias("product_known"),
        _band_from_state("then").alias("band_then"),
        _band_from_state("now").alias("band_now"),
    )


def sales_key_lineage(changes: DataFrame) -> DataFrame:
    """Trace each sales write back through its updates to the originating change.

    The parent of an update is the latest earlier write to its old key.
    """
    previous_key = when(col("change_kind") == "update", col("old_key"))
    inserted_key = when(col("change_kind") == "insert", col("sales_order_key"))
    writes = get_sales_writes(changes).select(
        "change_id",
        "sales_order_key",
        previous_key.alias("continued_key"),
        coalesce(inserted_key, previous_key).alias("original_key"),
    )
    writes = materialize(writes.distinct(), "writes")

    # Each change emits a lookup of its old key (step 0), then a write to its new key (step 1).
    steps = posexplode(array("continued_key", "sales_order_key")).alias("step", "key")
    events = (
        writes.select("change_id", steps)
        .where(col("key").isNotNull())
        .withColumn("writer", when(col("step") == 1, col("change_id")))
    )
    by_key = Ordering(["key"], ["change_id", "step"])
    parent_writes = by_key.previous(by_key.slice(events), "writer", "parent").where(
        "step = 0"
    )
    pointers = writes.join(parent_writes, "change_id", "left").selectExpr(
        "change_id AS node", "parent"
    )

    roots = find_roots(materialize(pointers, "pointers"))
    original_keys = writes.selectExpr("change_id AS root_change_id", "original_key")
    return (
        writes.select("change_id", "sales_order_key")
        .join(roots.toDF("change_id", "root_change_id", "hop_count"), "change_id")
        .transform(lookup, original_keys, "root_change_id")
    )
