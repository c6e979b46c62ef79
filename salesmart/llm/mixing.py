"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in a seeded random order, repeated as needed to reach its
target, and split into fixed-size blocks. This gives each source an exact block quota. A binary tree
over the output shards splits the quotas: at each node, the left child samples its share without
replacement. Each shard traverses its own path from the root, so the full allocation table is never
materialized. It then takes its slice of a permutation of each source's blocks and shuffles locally.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    xxhash64,
)

from salesmart.functions.columns import column, count_or_zero
from salesmart.llm.arrays import concat_ranges, splitmix64
from salesmart.llm.frames import collect_bounded, fetch_rows, row_key
from salesmart.llm.words import WORD_PATTERN
from salesmart.operators.ordering import Ordering
from salesmart.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from salesmart.sources.inputs import create_literal_table

register_pickle_by_value(__name__)

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_MAX_NUMPY_POPULATION = 10**9 - 1
_FEISTEL_ROUNDS = 6
_BLOCK_SCHEMA = "source_no bigint, block bigint, shard int, slot bigint"


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess over ``caps``."""
    weights, caps = list(map(Fraction, weights)), list(map(Fraction, caps))
    shares = [Fraction(0)] * len(caps)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(caps[i], remaining * weights[i] / remaining_weight)
        remaining = remaining - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, n_draws: int
) -> np.ndarray:
    """Draw multivariate hypergeometric counts per category from a population of any size."""
    remaining = int(counts.sum())
    if remaining <= _MAX_NUMPY_POPULATION:
        return rng.multivariate_hypergeometric(counts, n_draws)
    sampled_counts = np.zeros_like(counts)
    for category in np.flatnonzero(counts):
        count = int(counts[category])
        mean = n_draws * count / remaining
        remaining = remaining - count
        margin = 10 * math.sqrt(mean) + 40
        k_min = max(0, n_draws - remaining, (mean - margin) // 1)
        k_max = min(count, n_draws, mean + margin)
        k = np.arange(k_min, k_max // 1 + 1, dtype=float)
        pmf_ratios = (
            (count - k) * (n_draws - k) / ((k + 1) * (remaining - n_draws + k + 1))
        )[:-1]
        log_weights = np.append(0, np.cumsum(np.log(pmf_ratios)))
        sampled_counts[category] = k[np.argmax(log_weights + rng.gumbel(size=len(k)))]
        n_draws -= int(sampled_counts[category])
    return sampled_counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` defined by its key.

    Uses a Feistel network over the next larger power of four, with cycle walking for out-of-range
    results. Any part of a permutation can therefore be computed without materializing the rest.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        shift = half_bits[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = result[pending] >> shift
        right = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = splitmix64(
                keys[pending] + right + np.uint64(round_index << 40)
            )
            left, right = right, left ^ (round_hash & mask)
        result[pending] = left << shift | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


@dataclass(frozen=True)
class SplittingTree:
    """Distributes ``quotas[s]`` blocks per source across shards whose sizes differ by at most one."""

    quotas: np.ndarray
    shards: int
    seed: int

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards combined and for this shard."""
        total_blocks = int(self.quotas.sum())
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        low = 0
        high = self.shards
        while high - low > 1:
            mid = (low + high) // 2
            n_draws = (
                total_blocks * mid // self.shards - total_blocks * low // self.shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_without_replacement(rng, counts, n_draws)
            if shard < mid:
                counts, high = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = mid
        return offsets, counts

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one batch per input shard ID, listing the shard's blocks and their slots."""
        keys = np.random.default_rng(self.seed).integers(
            2**64, size=len(self.quotas), dtype="u8"
        )
        for shard in (shard for batch in batches for shard in batch[0].to_pylist()):
            offsets, counts = self.share(shard)
            source_ids = np.repeat(np.arange(len(counts)), counts)
            block_ids = permute_indices(
                concat_ranges(offsets, counts),
                self.quotas[source_ids],
                keys[source_ids],
            )
            slots = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(block_ids)
            )
            columns = [
                source_ids,
                block_ids,
                np.full(len(block_ids), shard, np.int32),
                slots,
            ]
            yield pa.record_batch(columns, ["source_no", "block", "shard", "slot"])


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``pieces`` maps word spans of input rows to their shard and position."""

    docs: DataFrame
    rows: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, and words sampled (``taken``)."""
        sampled_words_df = self.pieces.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.rows.join(sampled_words_df, "row_no", "left").fillna(0, "taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with its ``shard`` and ``position``.

        A document is assigned to the block containing its middle word, so documents are never
        split and each source is within half a document of its target.
        """
        contains_midpoint = expr(
            "size div 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        selected_df = self.pieces.where(contains_midpoint).select(
            "row_key", "shard", "position"
        )
        return fetch_rows(selected_df, self.docs)


def _split_into_block_spans(df: DataFrame, block_words: int) -> DataFrame:
    """Repeat rows up to their source's word ``quota`` and split them at block boundaries."""
    repeated_df = df.where("size > 0 AND offset < quota").withColumn(
        "begin", expr("explode(sequence(offset, quota - 1, source_size))")
    )
    last_word_sql = "(least(begin + size, quota) - 1)"
    block_range_sql = (
        f"sequence(begin div {block_words}, {last_word_sql} div {block_words})"
    )
    block_start = col("block") * block_words
    start = greatest("begin", block_start)
    end = least(col("begin") + col("size"), "quota", block_start + block_words)
    return repeated_df.withColumn("block", explode(expr(block_range_sql))).withColumns(
        {
            "first_word": start - col("begin"),
            "n_words": end - start,
            "place": start - block_start,
        }
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    blocks_per_shard: int = 1024,
    max_sources: int = 100_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a sample of ``budget`` times the corpus word count, allocated across sources by weight.

    Each source is capped at ``max_epochs`` epochs, and any excess is redistributed to the others.
    Targets are met to the nearest word, and the mix is deterministic for the same rows and seed
    regardless of partitioning. ``weights`` is a mapping from source to weight, or a callable that
    builds one from the sources sorted by code point, nulls last. Raises an error if there are more
    than ``max_sources`` sources.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and
    empty texts have no words and are never sampled. Duplicate rows are counted separately, IDs are
    only passed through, and an empty input produces an empty mix.
    """
    spark = docs.sparkSession
    doc_sizes_df = docs.select(
        row_key(docs),
        monotonically_increasing_id().alias("row_no"),
        column(id_column).alias("doc_id"),
        column(source_column).cast("string").alias("source"),
        count_or_zero(regexp_count(column(text_column), lit(WORD_PATTERN))).alias(
            "size"
        ),
    )
    doc_sizes_df = materialize(doc_sizes_df, "sizes")
    source_sizes = dict(
        collect_bounded(
            doc_sizes_df.groupBy("source").sum("size"), max_sources, "sources"
        )
    )
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    source_weights = weights(source_names) if callable(weights) else weights
    if min(source_weights.values(), default=0) < 0:
        raise ValueError("Weights cannot be negative.")
    caps = [Fraction(max_epochs) * source_sizes[name] for name in source_names]
    word_budget = Fraction(budget) * sum(source_sizes.values())
    targets = allocate_capped_shares(
        word_budget, [source_weights.get(name, 0) for name in source_names], caps
    )

    sources_df = create_literal_table(
        spark,
        [
            (n, i, source_sizes[n], float(t), round(t))
            for i, (n, t) in enumerate(zip(source_names, targets))
        ],
        "name string, source_no bigint, source_size bigint, target double, quota bigint",
    )
    ordering = Ordering(["source_no"], ["ticket", "row_key", "row_no"])
    rows_df = ordering.slice(
        doc_sizes_df.join(broadcast(sources_df), col("source").eqNullSafe(col("name")))
        .withColumn("ticket", xxhash64(lit(seed), "row_key"))
        .drop("name")
    )
    release_materialized(doc_sizes_df)
    offsets_df = ordering.running_sums(rows_df, {"end": col("size")})
    offsets_df = offsets_df.withColumn("offset", col("end") - col("size"))

    block_quotas = np.array(
        [-(-round(target) // block_words) for target in targets], np.int64
    )
    tree = SplittingTree(
        block_quotas, math.ceil(block_quotas.sum() / blocks_per_shard), seed
    )
    shards_df = spark.range(
        0, tree.shards, 1, max(min(tree.shards, get_shuffle_partitions(docs)), 1)
    )
    # Force a sort-merge join: the block table grows with the corpus, but the optimizer estimates
    # its size from the small shard list and could broadcast it.
    blocks_df = shards_df.mapInArrow(tree.blocks, _BLOCK_SCHEMA).hint("merge")
    position = (col("slot") * block_words + col("place")).alias("position")
    spans_df = _split_into_block_spans(offsets_df, block_words).join(
        blocks_df, ["source_no", "block"]
    )
    doc_columns = "row_key", "row_no", "doc_id", "source", "size"
    return MixPlan(
        docs,
        rows_df,
        spans_df.select(*doc_columns, "first_word", "n_words", "shard", position),
    )
