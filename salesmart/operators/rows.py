"""Helpers for unioning DataFrames and replicating rows."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from salesmart.runtime import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def union_by_name(
    dfs: Iterable[DataFrame], *, allow_missing: bool = False
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``allow_missing``."""
    return functools.reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def repeat_rows(
    df: DataFrame,
    count_col: str,
    numbered_as: str | None = None,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    ``numbered_as`` names an optional column holding each copy's 1-based index. Rows are exploded
    into chunks and repartitioned before the copies are generated, so a row repeated a billion
    times causes neither a huge array nor a straggler task.
    """
    count = col(count_col)
    chunk_start = col("_start")
    chunk_starts = sequence(
        lit(0).cast("bigint"), count - 1, lit(chunk_size).cast("bigint")
    )
    copy_numbers = sequence(chunk_start + 1, least(count, chunk_start + chunk_size))
    return (
        df.where(count > 0)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_shuffle_partitions(df))
        .withColumn(numbered_as or "_copy", explode(copy_numbers))
        .drop(count_col, "_start", "_copy")
    )
