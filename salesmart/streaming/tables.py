"""Merge-on-read tables whose update cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from salesmart.functions.columns import any_of, column
from salesmart.operators.joins import with_key_in, without_key_in
from salesmart.operators.rows import union_by_name
from salesmart.operators.sieve import drop_keys, pick_keys
from salesmart.sources import folders
from salesmart.sources.warehouse import Table

# Compact a table once this many batches are pending and they exceed this fraction of its base size.
COMPACT_AFTER_BATCHES = 8
COMPACTION_THRESHOLD_RATIO = 0.2
# This many of a batch's lowest keys are matched by equality; the rest use one range predicate.
MAX_LATE_KEYS = 32


def _build_key_pruning_filter(batch_df: DataFrame, name: str) -> Column:
    """Build a predicate that matches all keys in the batch and allows Parquet file skipping.

    Ids and order numbers increase over time, so a batch has a few old keys and a recent range.
    """
    key = col(name)
    key_type = batch_df.schema[name].dataType
    lowest_keys_df = (
        batch_df.select(key).dropna().distinct().orderBy(key).limit(MAX_LATE_KEYS + 1)
    )
    literals = [
        lit(text).cast(key_type)
        for (text,) in lowest_keys_df.select(key.cast("string")).collect()
    ]
    late_keys = literals[:MAX_LATE_KEYS]
    lower_bounds = literals[MAX_LATE_KEYS:]
    return any_of(
        [
            lit(False),
            *(key == value for value in late_keys),
            *(key >= bound for bound in lower_bounds),
        ]
    )


def _filter_by_batch_keys(
    stored: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in the batch."""
    return with_key_in(
        stored.where(_build_key_pruning_filter(batch_df, keys[0])), batch_df, keys
    )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table: batches are appended on write and merged with the base rows on read.

    ``combine`` reduces the existing and new rows of each key to its merged state. It must be
    associative, as it is applied incrementally. Keys that appear in no pending batch bypass it.
    """

    table: Table
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]

    def merge(self, df: DataFrame, label: str) -> None:
        """Append a batch unless its label is already committed, and compact if needed."""
        self.table.append(df, label)
        commits = self.table.current_commits()
        if (len(commits) - 1) % COMPACT_AFTER_BATCHES == 0:
            base_size, *batch_sizes = (
                folders.total_size(self.table.spark, c.path) for c in commits
            )
            if sum(batch_sizes) > COMPACTION_THRESHOLD_RATIO * base_size:
                self.compact()

    def compact(self) -> None:
        """Rewrite the table in its merged state, so that later reads have nothing to merge.

        Files are range-partitioned by key, which lets ``read_keys`` skip most of them. The rows of
        a hot key are spread across several files by row hash.
        """
        merged_df = self.read()
        partitioned_df = merged_df.repartitionByRange(
            *self.keys, xxhash64(*map(column, merged_df.columns))
        )
        self.table.replace(partitioned_df.sortWithinPartitions(*self.keys))

    def fold_into(self, target: Table, df: DataFrame | None = None) -> DataFrame:
        """Overwrite ``target``, if stale, with the merged table or a ``df`` derived from it."""
        label = f"folded.{self.table.commits()[-1].number}"
        return target.replace(self.read() if df is None else df, label)

    def read(self) -> DataFrame:
        """Read the table with all committed batches merged in."""
        base_commit, *batch_commits = self.table.current_commits()
        base_df = self.table.read([base_commit])
        if not batch_commits:
            return base_df
        batches_df = self.table.read(batch_commits)
        affected_df = union_by_name(
            [pick_keys(base_df, batches_df, *self.keys), batches_df], allow_missing=True
        )
        return drop_keys(base_df, batches_df, *self.keys).unionByName(
            self.combine(affected_df)
        )

    def read_keys(self, wanted: DataFrame) -> DataFrame:
        """Read the merged rows for the keys that appear in ``wanted``."""
        return self.combine(_filter_by_batch_keys(self.table.read(), wanted, self.keys))


def deduplicate_new_rows(batch_df: DataFrame, key: str, *stored: Table) -> DataFrame:
    """Return the distinct rows of the batch whose key is not in any of the stored tables."""
    existing_key_dfs = [table.read().select(key) for table in stored if table.exists()]
    if not existing_key_dfs:
        return batch_df.distinct()
    # Filter the tables to the batch's keys first so Spark broadcasts the batch, not the tables.
    return without_key_in(
        batch_df.distinct(),
        _filter_by_batch_keys(union_by_name(existing_key_dfs), batch_df, [key]),
        key,
    )
