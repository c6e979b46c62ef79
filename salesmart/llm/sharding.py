"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Implements Gustedt, "Efficient sampling of random permutations", 2008. Rows are hashed into
partitions. The number of rows each partition sends to each shard is sampled first, from the
distribution a uniform shuffle would produce. Each partition is then permuted and distributed by
those counts, and each shard is permuted again. Every step, including the sampling, is a DataFrame
expression.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from salesmart.llm.frames import fetch_rows, row_key
from salesmart.operators.ordering import Ordering
from salesmart.operators.rows import repeat_rows
from salesmart.runtime import materialize, release_materialized, get_shuffle_partitions

ROWS_PER_PARTITION = 250_000
# Levels of the partition bisection tree sampled per task. There are at least 2 ** 8 partitions.
LEVELS_PER_TASK = 8


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def sample_hypergeometric(
    good: Column, bad: Column, draws: Column, *seeds: Column
) -> Column:
    """Sample the number of good items in ``draws`` draws without replacement.

    Uses the Gumbel-max trick, computing each outcome's log weight from the previous one. Tail
    outcomes with a combined probability below 1e-17 are skipped.
    """
    mean = draws.cast("double") * good / greatest(good + bad, lit(1))
    max_deviation = 9 * sqrt(mean) + 30
    lower_bound = greatest(lit(0), draws - bad, floor(mean - max_deviation))
    outcomes = sequence(lower_bound, least(good, draws, ceil(mean + max_deviation)))

    def update_argmax(acc: Column, k: Column) -> Column:
        ratio = (good - k + 1) / k * (draws - k + 1) / (bad - draws + k)
        log_weight = when(acc.best < 0, 0.0).otherwise(acc.weight + log(ratio))
        uniform = (shiftrightunsigned(xxhash64(*seeds, k), 12) + 0.5) / 2.0**52
        perturbed = log_weight - log(-log(uniform))
        best = when(perturbed > acc.highest, k).otherwise(acc.best)
        return _named_struct(
            weight=log_weight, highest=greatest(perturbed, acc.highest), best=best
        )

    initial = _named_struct(
        weight=lit(0.0), highest=lit(-math.inf), best=lit(-1).cast("bigint")
    )
    return aggregate(outcomes, initial, update_argmax).best


def _bisect_partition_range(seed: int) -> Column:
    """Split a range of partitions in half and sample how many rows each half sends to each shard.

    The range starts at partition ``first``. ``sizes`` holds its row counts per partition, and
    ``places`` its row counts per shard.
    """
    first = col("first")
    sizes = col("sizes")
    shard_counts = col("places")
    half = (size(sizes) / 2).cast("int")
    left_sizes = F.slice(sizes, 1, half)
    right_sizes = F.slice(sizes, half + 1, half)

    def sample_shard_count(acc: Column, capacity: Column) -> Column:
        seeds = lit(seed), first, half, size(acc.taken)
        sampled = array(
            sample_hypergeometric(capacity, acc.rest - capacity, acc.wanted, *seeds)
        )
        return transform(
            sampled,
            lambda count: _named_struct(
                wanted=acc.wanted - count,
                rest=acc.rest - capacity,
                taken=array_append(acc.taken, count),
            ),
        )[0]

    def build_halves(acc: Column) -> Column:
        right_counts = zip_with(
            shard_counts, acc.taken, lambda capacity, left_count: capacity - left_count
        )
        return array(
            _named_struct(first=first, sizes=left_sizes, places=acc.taken),
            _named_struct(first=first + half, sizes=right_sizes, places=right_counts),
        )

    empty_array = array().cast("array<bigint>")
    initial = _named_struct(
        wanted=_array_sum(left_sizes), rest=_array_sum(shard_counts), taken=empty_array
    )
    return aggregate(shard_counts, initial, sample_shard_count, build_halves)


def communication_matrix(
    df: DataFrame, levels: int, num_shards: int, seed: int
) -> DataFrame:
    """Return the per-shard row counts (``places``) for each of 2 ** ``levels`` ``partition`` values."""
    all_partitions = df.sparkSession.range(1 << levels).toDF("partition")
    counts = all_partitions.join(
        df.groupBy("partition").count(), "partition", "left"
    ).fillna(0)
    sizes = sort_array(collect_list(struct("partition", "count")))["count"]
    shard_sizes_sql = f"transform(sequence({num_shards - 1}, 0), later -> (total + later) div {num_shards})"
    ranges = counts.agg(sizes.alias("sizes"), F.sum("count").alias("total")).select(
        lit(0).cast("bigint").alias("first"),
        "sizes",
        expr(shard_sizes_sql).alias("places"),
    )
    halves = inline(_bisect_partition_range(seed))
    for level in range(levels):
        if level and level % LEVELS_PER_TASK == 0:
            ranges = ranges.repartition(get_shuffle_partitions(df), "first")
        ranges = ranges.select(halves)
    return ranges.select(col("first").alias("partition"), "places")


def assign_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's 0-based position in its shard.

    Shard sizes differ by at most one row, with the larger shards first. The result is deterministic
    for the same rows and seed, regardless of input partitioning. Nulls and row sizes get no special
    treatment. Duplicate rows are numbered first and assigned independently. If there are fewer rows
    than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_counts = df.select(row_key(df)).groupBy("row_key").count()
    numbered = materialize(repeat_rows(key_counts, "count", numbered_as="copy"), "rows")
    levels = max((numbered.count() // ROWS_PER_PARTITION).bit_length(), LEVELS_PER_TASK)

    def hash_row(salt: str) -> Column:
        return xxhash64(lit(seed), lit(salt), "row_key", "copy")

    partitioned = numbered.withColumn(
        "partition", pmod(hash_row("partition"), lit(1 << levels))
    )
    shard_ids = transform(
        "places", lambda count, shard: array_repeat(shard, count.cast("int"))
    )
    assignments = communication_matrix(
        partitioned, levels, num_shards, seed
    ).repartition(get_shuffle_partitions(df), "partition")
    assignments = assignments.select(
        "partition", posexplode(flatten(shard_ids)).alias("turn", "shard")
    )
    partition_window = Window.partitionBy("partition").orderBy(
        hash_row("sending"), "row_key", "copy"
    )
    routed = partitioned.withColumn("turn", row_number().over(partition_window) - 1)
    # Force a sort-merge join: there is one assignment per row, but the optimizer sizes them like the matrix.
    routed = routed.join(assignments.hint("merge"), ["partition", "turn"])

    shard_ordering = Ordering(["shard"], ["lot", "row_key", "copy"])
    sliced = shard_ordering.slice(
        routed.select("row_key", "copy", "shard", hash_row("receiving").alias("lot"))
    )
    release_materialized(numbered)
    ranked = shard_ordering.running_sums(sliced, {"slot": lit(1)})
    return fetch_rows(
        ranked.select("row_key", "shard", (col("slot") - 1).alias("slot")), df
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new ``shard=N`` directory per shard, sorted by ``slot`` when read in file name order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
