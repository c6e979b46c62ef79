"""Bloom filter pre-filtering, so that selective joins shuffle only a small part of a large table.

The join keys are hashed into a bounded-size Bloom filter, which is broadcast. It has no false
negatives, and a false positive rate of about 5% at ten million keys. The exact join then runs only
on the candidate rows, so a saturated filter affects performance but never correctness.
"""

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from salesmart.functions.columns import column
from salesmart.operators.joins import with_key_in, without_key_in

# Maximum number of 64-bit words (one per row) in a filter, and bits set per key within one word.
WORDS, BITS_PER_KEY = 1 << 20, 3


def _place(names: list[str]) -> tuple[Column, Column]:
    """Hash the key columns to a Bloom filter word index and a bitmask within that word."""
    key_hash = xxhash64(*map(column, names))
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 32 + 6 * n).bitwiseAND(63) for n in range(BITS_PER_KEY)
    )
    bitmasks = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return pmod(key_hash, lit(WORDS)), functools.reduce(Column.bitwiseOR, bitmasks)


def build_bloom_filter(keys: DataFrame) -> DataFrame:
    """Build a Bloom filter keyed on all columns of ``keys``. Empty input gives an empty result."""
    word_index, bitmask = _place(keys.columns)
    return keys.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))


def _probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, on: list[str], flag_col: str
) -> DataFrame:
    word_index, bitmask = _place(on)
    return (
        rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn(
            flag_col,
            column(flag_col) | col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask),
        )
        .drop("_word", "_bits")
    )


def _split_candidates(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_candidate = col("_candidate")
    # Always true, but stops the optimizer from pushing a later join below the Bloom filter.
    barrier = spark_partition_id() >= 0
    return flagged.where(is_candidate & barrier).drop("_candidate"), flagged.where(
        ~is_candidate
    ).drop("_candidate")


def flag_candidates(
    rows: DataFrame, wanted: Iterable[DataFrame], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for rows whose key may be in any ``wanted`` DataFrame.

    False positives are possible. Each DataFrame must hold only key columns, named as in ``rows``.
    """
    rows = rows.withColumn(flag_col, lit(False))
    for keys in wanted:
        if not set(keys.dtypes) <= set(rows.dtypes):
            # Equal values of different types can hash differently, so flag every row.
            return rows.withColumn(flag_col, lit(True))
        rows = _probe_bloom_filter(
            rows, build_bloom_filter(keys), keys.columns, flag_col
        )
    return rows


def split_by_keys(rows: DataFrame, *wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates and non-candidates using ``flag_candidates``."""
    return _split_candidates(flag_candidates(rows, wanted, "_candidate"))


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, *on: str
) -> tuple[DataFrame, DataFrame]:
    """Split like ``split_by_keys`` using a prebuilt Bloom filter. Key types must match exactly."""
    unflagged = rows.withColumn("_candidate", lit(False))
    return _split_candidates(
        _probe_bloom_filter(unflagged, bloom_filter, list(on), "_candidate")
    )


def pick_keys(rows: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Semi-join like ``with_key_in``, optimized for keys that match few rows."""
    candidates, _ = split_by_keys(rows, table.select(*map(column, on)))
    return with_key_in(candidates, table, on)


def drop_keys(rows: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Anti-join like ``without_key_in``, optimized for keys that match few rows."""
    candidates, non_candidates = split_by_keys(rows, table.select(*map(column, on)))
    return non_candidates.unionByName(without_key_in(candidates, table, on))
