"""Skew-tolerant joins from a large table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from salesmart.functions.columns import column
from salesmart.runtime import get_shuffle_partitions

SALT_COLUMN = "_salt"
# Keys ranked below this limit have too small a share of the rows to cause straggler tasks.
MAX_HOT_KEYS = 100_000


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows`` to ``table``, appending the non-key columns of ``table``.

    No broadcast hint is used: Spark broadcasts ``table`` below the session's size threshold and
    otherwise shuffles both sides, letting adaptive query execution (AQE) split skewed partitions.
    AQE skips that split if the join shares its partitioning with an upstream or downstream
    aggregate. Joining on ``greatest(key, key)`` matches the same rows but prevents such sharing.
    """
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(_normalize_join_keys(on))}
    conditions = [
        column(key).isNotNull()
        & (greatest(column(key), column(key)) == greatest(alias, alias))
        for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_key_in(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``table`` (semi join). Null keys never match."""
    return lookup(
        rows,
        table.select(*map(column, _normalize_join_keys(on))).distinct(),
        on,
        "left_semi",
    )


def without_key_in(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``table`` (anti join), including rows with null keys."""
    return lookup(
        rows,
        table.select(*map(column, _normalize_join_keys(on))).distinct(),
        on,
        "left_anti",
    )


def flag_key_in(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column named ``flag`` indicating whether each row's key exists in ``table``."""
    keys = (
        table.select(*map(column, _normalize_join_keys(on)))
        .distinct()
        .withColumn(flag, lit(True))
    )
    return lookup(rows, keys, on).withColumn(flag, column(flag).isNotNull())


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: str,
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a lookup as an extra join key that splits hot keys.

    AQE detects skew from a join's input size. Use this when output size dominates the cost because
    ``table`` holds large values. Only the ``table`` rows of hot keys are replicated, at most once
    per shuffle partition.
    """
    required_salts = least(
        ceil(count("*") / rows_per_salt), lit(get_shuffle_partitions(rows))
    )
    key_counts = rows.groupBy(*on).agg(
        required_salts.alias("_salts"), count("*").alias("_rows")
    )
    top_keys = (
        key_counts.where("_salts > 1").orderBy(desc("_rows"), *on).limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(top_keys.drop("_rows"))
    num_salts = coalesce("_salts", lit(1))
    salted_rows = lookup(rows, hot_keys, on).withColumn(
        SALT_COLUMN, pmod(xxhash64(spread_by), num_salts)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    replicated_table = table.join(hot_keys, list(on), "left").withColumn(
        SALT_COLUMN, salt_values
    )
    return salted_rows.drop("_salts"), replicated_table.drop("_salts")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: str | Sequence[str],
    *,
    overwrite_nulls: bool = True,
    matched_as: str | None = None,
    unless: str | None = None,
) -> DataFrame:
    """Update matching rows with the source's non-key columns, like SQL's ``UPDATE ... FROM``.

    ``source`` must have one row per key. No rows are added or removed, and null keys never match.
    With ``overwrite_nulls=False``, a null in the source keeps the existing value. ``matched_as``
    names an added column that flags matched rows. ``unless`` names a boolean source column: where
    it is true, the target row receives only that flag and does not count as matched.
    """
    update_columns = [
        name for name in source.columns if name not in _normalize_join_keys(on)
    ]
    updates = source.select(
        *map(column, _normalize_join_keys(on)),
        struct(*map(column, update_columns)).alias("_new"),
    )
    new = col("_new")
    skipped = new[unless].eqNullSafe(True) if unless else lit(False)
    matched = new.isNotNull() & ~skipped

    def resolve_value(name: str) -> Column:
        should_update = matched if overwrite_nulls else matched & new[name].isNotNull()
        return (
            skipped
            if name == unless
            else when(should_update, new[name]).otherwise(column(name))
        )

    assignments = {name: resolve_value(name) for name in update_columns}
    if matched_as:
        assignments[matched_as] = matched
    return lookup(target, updates, on).withColumns(assignments).drop("_new")
