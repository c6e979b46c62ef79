"""Fuzzy join on edit distance that finds every match without a cross join.

Names are joined on blocking keys, at least one of which any two names within the distance must
share. Short names use their deletion variants, with up to the maximum number of edits. Long names
would have too many variants, so they are split into one more segment than the number of edits,
which guarantees that one segment is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    overlay,
    posexplode,
    right,
    sequence,
    substr,
    xxhash64,
)

from salesmart.operators.joins import with_key_in

MAX_SHORT_NAME_LENGTH = 24
# Length of the prefix and suffix used to prefilter strings before a full comparison.
AFFIX_LENGTH = 8


def _deletion_keys(df: DataFrame, name_col: str, max_edits: int) -> DataFrame:
    variants = df.withColumns({"key": col(name_col), "at": lit(1)})
    for _ in range(max_edits):
        # Deleting past the end is a no-op, which yields the variants with fewer deletions.
        variants = variants.withColumn(
            "at", explode(sequence("at", F.length(name_col) + 1))
        )
        variants = variants.withColumn("key", overlay("key", lit(""), "at", 1))
    return variants.select(*df.columns, xxhash64("key").alias("key"))


def _segment_keys(
    df: DataFrame, name_col: str, max_edits: int, slack: int
) -> DataFrame:
    """Hash each name's segments, varying the name length and segment offset by up to ``slack``."""

    def explode_range(low: int, high: int) -> Column:
        return explode(sequence(lit(low), lit(high)))

    length = F.length(name_col) + col("stretch")
    start, end = (
        floor(length * (col("piece") + step) / (max_edits + 1)) for step in (0, 1)
    )
    segment = substr(
        name_col, (start + col("shift") + 1).cast("int"), (end - start).cast("int")
    )
    return (
        df.withColumn("stretch", explode_range(-slack, slack))
        .where(length > MAX_SHORT_NAME_LENGTH)
        .withColumn("piece", explode_range(0, max_edits))
        .withColumn("shift", explode_range(-slack, slack))
        .select(*df.columns, xxhash64(length, "piece", segment).alias("key"))
    )


def filter_by_known_affixes(
    queries: DataFrame, known_names: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct ``asked`` values whose prefix and suffix each nearly match a ``known`` name's.

    Names within the edit distance share a deletion key for both affixes, so no match that
    ``fuzzy_match_names`` would find is lost. Affixes are short and often repeated, which makes this
    a cheap prefilter for strings that are not names.
    """

    def explode_affixes(df: DataFrame, name_col: str) -> DataFrame:
        affixes = array(
            *(slice_fn(name_col, lit(AFFIX_LENGTH)) for slice_fn in (left, right))
        )
        return (
            df.select(name_col)
            .distinct()
            .select(name_col, posexplode(affixes).alias("side", "end"))
        )

    def build_affix_keys(affixes: DataFrame) -> DataFrame:
        return _deletion_keys(
            affixes.select("side", "end").distinct(), "end", max_edits
        )

    query_affixes = explode_affixes(queries, "asked")
    known_keys = (
        build_affix_keys(explode_affixes(known_names, "known"))
        .select("side", "key")
        .distinct()
    )
    matched_affixes = build_affix_keys(query_affixes).join(
        known_keys.hint("merge"), ["side", "key"], "left_semi"
    )
    match_counts = (
        with_key_in(query_affixes, matched_affixes, ["side", "end"])
        .groupBy("asked")
        .count()
    )
    return match_counts.where("count = 2").select("asked")


def fuzzy_match_names(
    queries: DataFrame, known_names: DataFrame, join_keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return pairs of names within Levenshtein distance ``max_edits``, with their ``edit_count``.

    Names are read from the ``asked`` column of ``queries`` and the ``known`` column of
    ``known_names``. Only rows with equal ``join_keys`` are paired.
    """
    queries = queries.select(*join_keys, "asked").dropna().distinct()
    known_names = known_names.select(*join_keys, "known").dropna().distinct()
    short_queries = queries.where(
        F.length("asked") <= MAX_SHORT_NAME_LENGTH + max_edits
    )
    short_known_names = known_names.where(F.length("known") <= MAX_SHORT_NAME_LENGTH)
    query_keys = _deletion_keys(short_queries, "asked", max_edits).union(
        _segment_keys(queries, "asked", max_edits, slack=max_edits)
    )
    known_keys = _deletion_keys(short_known_names, "known", max_edits).union(
        _segment_keys(known_names, "known", max_edits, slack=0)
    )
    # Force a sort-merge join: Spark's size estimate ignores the key fan-out and could broadcast.
    return (
        query_keys.join(known_keys.hint("merge"), ["key", *join_keys])
        .select(*join_keys, "asked", "known", levenshtein("asked", "known", max_edits))
        .toDF(*join_keys, "asked", "known", "edit_count")
        .where(col("edit_count") >= 0)
        .distinct()
    )
