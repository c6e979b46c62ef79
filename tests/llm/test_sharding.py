"""Tests that sharding produces exact shard sizes and the distribution of a uniform shuffle."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from salesmart.llm import jobs
from salesmart.llm.sharding import (
    assign_shards,
    communication_matrix,
    sample_hypergeometric,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, read_table_rows
from tests.support import get_data_dir, sort_rows, collect_sorted_rows


def expected_shard_positions(n_rows: int, n_shards: int) -> list[tuple[int, int]]:
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def test_samples_follow_hypergeometric_distribution(spark):
    n_good, n_bad, n_draws = (lit(value).cast("bigint") for value in (6, 4, 7))
    samples_df = spark.range(20_000).select(
        sample_hypergeometric(n_good, n_bad, n_draws, col("id")).alias("k")
    )
    counts = dict(samples_df.groupBy("k").count().collect())
    assert set(counts) == {3, 4, 5, 6}
    for k, count in counts.items():
        expected = math.comb(6, k) * math.comb(4, 7 - k) / math.comb(10, 7)
        assert count / 20_000 == pytest.approx(expected, abs=0.012)


def test_communication_matrix_has_exact_marginals_and_uniform_shuffle_variance(spark):
    df = spark.range(51_203).select((col("id") % 500).alias("partition"))
    matrix = np.array(
        [row.places for row in sorted(communication_matrix(df, 9, 5, 0).collect())]
    )
    assert matrix.sum(axis=0).tolist() == [10_241] * 3 + [10_240] * 2
    assert matrix.sum(axis=1).tolist() == [103] * 203 + [102] * 297 + [0] * 12
    assert matrix[:500].var() == pytest.approx(102.4 * 0.2 * 0.8, rel=0.1)


def test_shards_edge_case_and_duplicate_rows_evenly_regardless_of_partitioning(
    frame, tmp_path
):
    rows = [(doc_id, text, "old", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None,) * 4
    ] * 200
    docs = frame(f"{TEXT_SCHEMA}, shard string, row_key int", *rows)
    sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == ["doc_id", "text", "row_key", "shard", "slot"]
    result = collect_sorted_rows(sharded_df)
    assert [row[:3] for row in result] == sort_rows(
        [(doc_id, text, row_key) for doc_id, text, _, row_key in rows]
    )
    assert sorted(row[3:] for row in result) == expected_shard_positions(len(rows), 4)
    assert collect_sorted_rows(assign_shards(docs.repartition(3), 4)) == result

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [s for file in files for s in pq.read_table(file)["slot"].to_pylist()] == [
        *range(51)
    ]


def test_empty_input_returns_no_rows(frame):
    assert assign_shards(frame(TEXT_SCHEMA), 3).collect() == []


def test_job_shards_every_document_without_python_udfs(spark, capsys):
    result = jobs.shuffled_shards(spark, get_data_dir("sf0.001"))
    result.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    rows = result.collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table_rows("documents")
    }
    assert Counter(row.doc_id for row in rows) == Counter(list(texts))
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(texts), 24
    )
    for row in rows:
        assert row[1:4] == (
            len(texts[row.doc_id]) + 8,
            zlib.crc32(texts[row.doc_id]),
            "rows",
        )
