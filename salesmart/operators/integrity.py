"""Bulk primary and foreign key checks, and deletes with CASCADE or RESTRICT semantics."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    ltrim,
    struct,
    trim,
    when,
    xxhash64,
)

from salesmart.functions.columns import any_of, column, count_or_zero
from salesmart.operators.joins import flag_key_in, lookup, with_key_in, without_key_in
from salesmart.operators.rows import union_by_name

KEY_PAIR_COLUMNS = ["key_column", "key_value"]


class ConstraintViolation(ValueError):
    """Raised when data violates a warehouse constraint and the job is set to fail on violations."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` with a few sample rows if ``violations`` is not empty."""
    examples = violations.take(3)
    if examples:
        raise ConstraintViolation(
            f"{message}; for example {[row.asDict() for row in examples]}"
        )


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys, each with its ``violation`` type and ``row_count``."""
    has_null_key = any_of(column(key).isNull() for key in keys)
    return (
        df.groupBy(*map(column, keys))
        .agg(count("*").alias("row_count"))
        .where(has_null_key | (col("row_count") > 1))
        .withColumn("violation", when(has_null_key, "null_key").otherwise("repeated"))
    )


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Return two hash columns that distinguish rows and are cheaper to shuffle than full rows."""
    values = [
        value for name in df.columns for value in (column(name), column(name).isNull())
    ]
    return [xxhash64(lit(seed), *values).alias(f"_hash_{seed}") for seed in (1, 2)]


def count_distinct_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``distinct_rows`` per key; one distinct row means all are identical.

    Rows are compared on their non-key columns, such as those from ``row_fingerprint``.
    """
    return (
        df.groupBy(*map(column, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*map(column, keys))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
    )


def union_parent_keys(parents: Mapping[str, DataFrame]) -> DataFrame:
    """Union the keys of ``parents`` (key column to table) as ``key_column`` and ``key_value``."""
    return union_by_name(
        table.select(lit(key), column(key).cast("string")).toDF(*KEY_PAIR_COLUMNS)
        for key, table in parents.items()
    )


def _unpivot_keys(child: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Explode each row into one row per key column, adding ``key_column`` and ``key_value``."""
    pairs = (part for key in keys for part in (lit(key), column(key).cast("string")))
    return child.select("*", explode(create_map(*pairs)).alias(*KEY_PAIR_COLUMNS))


def _count_keys(df: DataFrame, *measures: Column) -> DataFrame:
    non_null = df.where(col("key_value").isNotNull())
    return non_null.groupBy(*KEY_PAIR_COLUMNS).agg(
        count("*").alias("row_count"), *measures
    )


def aggregate_key_usage(
    child: DataFrame, keys: Iterable[str], *measures: Column
) -> DataFrame:
    """Aggregate ``row_count`` and ``measures`` per ``key_column`` and non-null ``key_value``.

    One scan covers all key columns, and each hot key is reduced to a single row before any join.
    """
    return _count_keys(_unpivot_keys(child, keys), *measures)


def filter_orphan_keys(usage: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``aggregate_key_usage`` rows with no match in ``parents`` (key column to table)."""
    parent_keys = union_parent_keys(parents).distinct().withColumn("_known", lit(True))
    # Avoid an anti join: Spark would push it below the aggregate, where hot keys are still skewed.
    return (
        usage.join(parent_keys, KEY_PAIR_COLUMNS, "left")
        .where(col("_known").isNull())
        .drop("_known")
    )


def find_foreign_key_violations(
    child: DataFrame, parents: Mapping[str, DataFrame], *measures: Column
) -> DataFrame:
    """Return the key usage of foreign keys missing from ``parents`` (key column to table).

    Parent and child keys are unioned and aggregated together, so a task holds each key once. A
    join would hold it in both an aggregate and a sort on each side.
    """
    parent_keys = union_parent_keys(parents).withColumn("_known", lit(True))
    all_keys = _unpivot_keys(child, parents).unionByName(
        parent_keys, allowMissingColumns=True
    )
    usage = _count_keys(all_keys, *measures, count("_known").alias("_parents"))
    return usage.where(col("_parents") == 0).drop("_parents")


def suggest_key_repairs(
    violations: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return repairable rows from ``find_foreign_key_violations`` with a suggested ``meant_key``.

    A key is repairable if exactly one parent key matches it after stripping surrounding spaces and
    leading zeros, which spreadsheets and fixed-width exports often alter.
    """
    normalized_key = ltrim(trim("key_value"), lit("0")).alias("_plain")
    not_blank = trim("key_value") != ""
    unambiguous_keys = (
        union_parent_keys(parents)
        .where(not_blank)
        .groupBy("key_column", normalized_key)
        .agg(F.min("key_value").alias("meant_key"), F.max("key_value").alias("_rival"))
        .where("meant_key = _rival")
        .drop("_rival")
    )
    orphan_keys = violations.where(not_blank).select("*", normalized_key)
    return lookup(
        orphan_keys, unambiguous_keys, ["key_column", "_plain"], "inner"
    ).drop("_plain")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, compared in column order."""
    grouped = df.where(column(key).isNotNull()).groupBy(column(key))
    return grouped.agg(F.max(struct(*map(column, df.columns))).alias("_row")).select(
        "_row.*"
    )


class CascadeResult(NamedTuple):
    """The parent and child rows that remain after a cascading delete."""

    parents: dict[str, DataFrame]
    child: DataFrame


def cascade_delete(
    child: DataFrame,
    parents: Mapping[str, DataFrame],
    requests: Mapping[str, DataFrame],
) -> CascadeResult:
    """Delete the requested parent rows and all child rows that reference them.

    Both mappings are keyed by the join column shared by the child, parent and request. A request
    for a key missing from the parent is a no-op, so orphaned child rows are kept.
    """
    remaining = dict(parents)
    for key, requested_keys in requests.items():
        remaining[key] = without_key_in(parents[key], requested_keys, key)
        child = without_key_in(
            child, with_key_in(parents[key], requested_keys, key), key
        )
    return CascadeResult(remaining, child)


def restrict_delete(
    parent: DataFrame, child: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Classify each requested key as ``not_found``, ``refused`` (still referenced) or ``deleted``.

    Returns the key, the ``child_count`` of rows blocking the delete, and the ``outcome``.
    """
    usage = child.groupBy(column(key).alias("_used")).agg(
        count("*").alias("child_count")
    )
    requested_keys = requests.select(column(key)).dropna().distinct()
    found = col("_found")
    child_count = count_or_zero(when(found, col("child_count")))
    outcome = (
        when(~found, "not_found").when(child_count > 0, "refused").otherwise("deleted")
    )
    # Plain equality would push a null filter down to the child and evaluate a derived key twice.
    return (
        flag_key_in(requested_keys, parent, key, "_found")
        .join(usage, column(key).eqNullSafe(col("_used")), "left")
        .select(column(key), child_count.alias("child_count"), outcome.alias("outcome"))
    )
