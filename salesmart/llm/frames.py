"""DataFrame helpers for identifying rows when ids may be null and rows may be duplicated."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from salesmart.functions.columns import column
from salesmart.operators.joins import lookup

# Composite document key: the id, plus a text hash to distinguish rows that share an id.
KEY_COLUMNS = ["key_id", "key_text"]
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def key_columns(id_column: str, text_column: str) -> list[Column]:
    """Return non-null expressions for ``KEY_COLUMNS``. Null ids sort last."""
    key_id = coalesce(column(id_column).cast("bigint"), lit(MAX_ID))
    return [key_id.alias("key_id"), xxhash64(column(text_column)).alias("key_text")]


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``doc_id`` and ``text``."""
    return docs.select(
        *key_columns(id_column, text_column),
        column(id_column).cast("bigint").alias("doc_id"),
        to_valid_utf8(text_column).alias("text"),
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def row_key(df: DataFrame) -> Column:
    """Return ``row_key``, a 128-bit hash of all columns. Identical rows get the same key."""
    row_json = to_json(struct(*map(column, df.columns)), _TIMESTAMP_FORMAT_OPTIONS)
    return unhex(md5(row_json)).alias("row_key")


def fetch_rows(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Look up the full row in ``df`` for each ``row_key`` in ``keys_df``.

    The other columns of ``keys_df`` are appended, replacing any same-named columns of ``df``.
    """
    extra_columns = [name for name in keys_df.columns if name != "row_key"]
    base_columns = [name for name in df.columns if name.lower() not in extra_columns]
    rows = df.select(row_key(df), struct(*map(column, df.columns)).alias("_row"))
    joined = lookup(keys_df, top_n_per_key(rows, ["row_key"]), "row_key")
    return joined.select(
        *(col("_row")[name].alias(name) for name in base_columns), *extra_columns
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each step in the block once it is materialized.

    Executors then only need enough disk for the largest step, rather than for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
