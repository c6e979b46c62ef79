"""Tests for source mixing: target allocation, the splitting tree and document sampling."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import jobs
from salesmart.llm.mixing import (
    SplittingTree,
    allocate_capped_shares,
    draw_without_replacement,
    permute_indices,
    plan_mix,
)
from tests.llm.corpus import read_table_rows, words_of
from tests.support import get_data_dir, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string, size string, shard string"
ROWS = [(i, "w " * (i % 23), ["a", "b", None][i % 3], "x", "y") for i in range(90)]
ROWS += [
    (None, None, "a", None, None),
    (5, "w " * 5000, "c", "x", "y"),
    *[ROWS[7]] * 30,
]
WEIGHTS = {"a": 30, "b": 1, None: 1, "c": 4}


def test_redistributes_excess_above_cap():
    assert allocate_capped_shares(150, [5, 2, 1, 0], [20, 70, 200, 50]) == [
        20,
        70,
        60,
        0,
    ]
    assert allocate_capped_shares(90, [2, 1], [100, 100]) == [60, 30]
    assert allocate_capped_shares(90, [2, 1], [10, 0]) == [10, 0]


@pytest.mark.parametrize("scale", [1, 10**7])
def test_samples_have_hypergeometric_mean_and_variance(scale):
    population = np.array([20, 0, 80, 100]) * scale
    n_draws = 100
    rng = np.random.default_rng(0)
    samples = np.array(
        [draw_without_replacement(rng, population, n_draws) for _ in range(3000)]
    )
    assert (samples.sum(axis=1) == n_draws).all() and not samples[:, 1].any()
    assert samples[:, 0].mean() == pytest.approx(10, abs=0.2)
    expected_variance = (
        n_draws * 0.1 * 0.9 * (population.sum() - n_draws) / (population.sum() - 1)
    )
    assert samples[:, 0].var() == pytest.approx(expected_variance, rel=0.1)


@pytest.mark.parametrize("quotas", [[70, 0, 3, 28], [4 * 10**9, 5, 10**9]])
def test_splits_quotas_exactly_into_balanced_disjoint_shards(quotas):
    tree = SplittingTree(np.array(quotas), shards=7, seed=1)
    offsets, counts = map(np.array, zip(*map(tree.share, range(7))))
    assert counts.sum(axis=0).tolist() == quotas and np.ptp(counts.sum(axis=1)) <= 1
    assert (offsets == counts.cumsum(axis=0) - counts).all()


@pytest.mark.parametrize("size", [1, 2, 16, 17, 1000])
def test_permutes_block_indices(size):
    result = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 9, np.uint64)
    )
    assert sorted(result) == list(range(size)) and (
        size < 16 or list(result) != sorted(result)
    )


def test_mix_meets_targets_on_edge_case_rows_regardless_of_partitioning(frame):
    docs = frame(SCHEMA, *ROWS)
    mix = plan_mix(docs, WEIGHTS, budget=0.5, block_words=16, blocks_per_shard=20)
    usage_rows = mix.usage().collect()
    sampled_words = Counter()
    for row in usage_rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert len(usage_rows) == len(ROWS) and all(
        sampled_words[r.source] == round(r.target) for r in usage_rows
    )

    positions = [
        (p.shard, p.position + i)
        for p in mix.pieces.collect()
        for i in range(p.n_words)
    ]
    assert len(set(positions)) == len(positions) == sampled_words.total()

    sampled_df = mix.whole_documents()
    assert sampled_df.columns == [
        "doc_id",
        "text",
        "source",
        "size",
        "shard",
        "position",
    ]
    word_counts = Counter()
    for row in sampled_df.collect():
        word_counts[row.source] += len(words_of(row.text))
    assert all(
        abs(word_counts[source] - sampled_words[source]) <= 11
        for source in ("a", "b", None)
    )
    repartitioned_mix = plan_mix(
        docs.repartition(3), WEIGHTS, budget=0.5, block_words=16, blocks_per_shard=20
    )
    assert collect_sorted_rows(
        repartitioned_mix.whole_documents()
    ) == collect_sorted_rows(sampled_df)


def test_handles_empty_input_and_rejects_too_many_sources(frame):
    empty_mix = plan_mix(frame(SCHEMA), WEIGHTS)
    assert empty_mix.usage().collect() == empty_mix.whole_documents().collect() == []
    with pytest.raises(ValueError, match="more than 3 sources"):
        plan_mix(frame(SCHEMA, *ROWS), WEIGHTS, max_sources=3)


def test_job_meets_target_for_every_source(spark):
    source_sizes = defaultdict(int)
    for row in read_table_rows("documents"):
        source_sizes[row["source"]] += len(words_of(row["text"]))
    weights = {name: [5, 2, 1][i % 3] for i, name in enumerate(sorted(source_sizes))}
    capped_targets = {}
    for _ in source_sizes:
        uncapped_weight = sum(
            weight for name, weight in weights.items() if name not in capped_targets
        )
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            name: remaining_budget * weight / uncapped_weight
            for name, weight in weights.items()
        } | capped_targets
        capped_targets |= {
            name: 2 * size
            for name, size in source_sizes.items()
            if targets[name] > 2 * size
        }

    result = jobs.source_mix(spark, get_data_dir("sf0.001"))
    totals = result.groupBy("source", "source_size", "target").sum("taken").collect()
    assert len(totals) == len(source_sizes)
    for name, size, target, sampled_words in totals:
        assert (size, target) == (source_sizes[name], pytest.approx(targets[name]))
        assert abs(sampled_words - target) <= 0.5
