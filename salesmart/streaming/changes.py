"""Streaming jobs for change data capture (CDC) events that may be late, unordered or duplicated."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, timestamp_add
from pyspark.sql.streaming import DataStreamWriter

from salesmart.operators.changes import (
    VERSION,
    derive_write_keys,
    last_effects,
    product_effects,
    sales_effects,
    get_sales_writes,
)
from salesmart.operators.cleaning import add_missing_columns
from salesmart.operators.integrity import KEY_PAIR_COLUMNS, union_parent_keys
from salesmart.operators.joins import with_key_in, without_key_in
from salesmart.runtime import materialize
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.running import for_each_batch
from salesmart.streaming.tables import MergedTable, deduplicate_new_rows

DERIVED_FOLDER = "DerivedChanges"
PASSED = "CheckedChanges"
VIOLATIONS = "ChangeViolations"

# Maps each CDC table to its key column and the function that turns changes into upserts and deletes.
_CDC_ENTITIES = {
    "Sales": ("sales_order_key", sales_effects),
    "Product": ("product_key", product_effects),
}


def derive_on_stream(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append upserted sales lines and products, with their derived key and band, to Parquet."""
    return (
        derive_write_keys(changes)
        .writeStream.format("parquet")
        .option("path", f"{warehouse.folder}/{DERIVED_FOLDER}")
        .option("checkpointLocation", warehouse.checkpoint_folder("derive"))
    )


def read_derived_changes(warehouse: Warehouse) -> DataFrame:
    """Read the output of ``derive_on_stream``, including only committed batches."""
    return warehouse.spark.read.parquet(f"{warehouse.folder}/{DERIVED_FOLDER}")


def _get_versioned_table(warehouse: Warehouse, entity: str) -> MergedTable:
    key, _ = _CDC_ENTITIES[entity]
    combine = functools.partial(last_effects, key=key)
    return MergedTable(warehouse.live[entity], [key], combine)


def follow_changes(
    changes: DataFrame, warehouse: Warehouse, entity: str, initial: DataFrame
) -> DataStreamWriter:
    """Apply CDC events to ``Sales`` or ``Product``, seeding the table from ``initial`` if absent.

    A deleted key is kept as a tombstone with its change id, so that an older change arriving late
    cannot restore the row. ``read_current_rows`` reads the table without tombstones.
    """
    table = _get_versioned_table(warehouse, entity)
    versioned_df = add_missing_columns(initial, {VERSION: "bigint"})
    table.table.create_if_absent(versioned_df.withColumn("deleted", lit(False)))
    _, compute_effects = _CDC_ENTITIES[entity]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(table.combine(compute_effects(batch_df)), label)

    return for_each_batch(changes, warehouse, f"follow_{entity}", process_batch)


def read_current_rows(warehouse: Warehouse, entity: str) -> DataFrame:
    """Read the latest state of the table maintained by ``follow_changes``, without tombstones."""
    return (
        _get_versioned_table(warehouse, entity)
        .read()
        .where(~col("deleted"))
        .drop("deleted")
    )


def write_current_rows(warehouse: Warehouse, entity: str) -> DataFrame:
    """Write the result of ``read_current_rows`` to the entity's warehouse table and return it."""
    current_df = read_current_rows(warehouse, entity)
    return _get_versioned_table(warehouse, entity).fold_into(
        warehouse[entity], current_df
    )


def check_foreign_keys(
    changes: DataFrame, warehouse: Warehouse, parents: Mapping[str, DataFrame]
) -> DataStreamWriter:
    """Validate foreign keys of upserted sales lines, storing valid rows and violations separately.

    ``parents`` maps each foreign key column to the table it references. Null keys are valid. The
    distinct parent keys are materialized once, so batches never read the parent tables.
    """
    parent_keys_df = materialize(union_parent_keys(parents).distinct(), "parent-keys")
    valid_table = warehouse[PASSED]
    violations_table = warehouse[VIOLATIONS]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_changes_df = materialize(
            deduplicate_new_rows(batch_df, "change_id", valid_table, violations_table),
            "changes",
        )
        keys_df = new_changes_df.select(
            "change_id", *(f"new_sale.{key}" for key in parents)
        )
        foreign_keys_df = keys_df.unpivot("change_id", None, *KEY_PAIR_COLUMNS).dropna()
        # Filter the parent keys to those in the batch first to avoid shuffling all of them.
        matched_keys_df = with_key_in(parent_keys_df, foreign_keys_df, KEY_PAIR_COLUMNS)
        violations_table.append(
            without_key_in(foreign_keys_df, matched_keys_df, KEY_PAIR_COLUMNS), label
        )
        valid_table.append(
            without_key_in(
                new_changes_df, violations_table.written_as(label), "change_id"
            ),
            label,
        )

    return for_each_batch(
        get_sales_writes(changes), warehouse, "foreign_keys", process_batch
    )


_ACTIVITY_KEY_COLUMNS = ["hour_start", "entity", "change_kind"]


def _merge_activity_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ACTIVITY_KEY_COLUMNS).agg(
        F.sum("change_count").alias("change_count"),
        F.sum("resent_count").alias("resent_count"),
        F.max("last_change_id").alias("last_change_id"),
    )


def get_activity_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of change counts maintained by ``monitor_activity``."""
    return MergedTable(
        warehouse.live["ChangeActivity"], _ACTIVITY_KEY_COLUMNS, _merge_activity_counts
    )


def count_activity(changes: DataFrame, first_seen_df: DataFrame) -> DataFrame:
    """Count new changes (those in ``first_seen_df``) and duplicates per hour, entity and kind."""
    changed_at = col("changed_at")
    hour_start = timestamp_add(
        "HOUR", hour(changed_at), changed_at.cast("date").cast("timestamp_ntz")
    )

    def to_counts(df: DataFrame, new: int, resent: int) -> DataFrame:
        columns = (
            hour_start,
            "entity",
            "change_kind",
            lit(new),
            lit(resent),
            "change_id",
        )
        return df.select(*columns).toDF(
            *_ACTIVITY_KEY_COLUMNS, "change_count", "resent_count", "last_change_id"
        )

    # Count every row as resent, then subtract one for the first occurrence of each change.
    return _merge_activity_counts(
        to_counts(changes, new=0, resent=1).union(
            to_counts(first_seen_df, new=1, resent=-1)
        )
    )


def monitor_activity(changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain hourly counts of changes and duplicate deliveries, by event time."""
    seen_table = warehouse.live["SeenChanges"]
    activity_table = get_activity_table(warehouse)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        seen_table.append(
            deduplicate_new_rows(batch_df, "change_id", seen_table), label
        )
        activity_table.merge(
            count_activity(batch_df, seen_table.written_as(label)), label
        )

    metadata_df = changes.select("change_id", "changed_at", "entity", "change_kind")
    return for_each_batch(metadata_df, warehouse, "activity", process_batch)
