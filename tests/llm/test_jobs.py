"""Tests for the CLI and for parity between the jobs and their reference SQL."""

import pytest

from salesmart.llm import jobs, jobs_sql
from salesmart.llm.__main__ import JOBS, main
from tests.support import assert_matches_sql, get_data_dir


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP, id="substrings"),
        pytest.param(
            jobs.ngram_jaccard_join, jobs_sql.NGRAM_JACCARD_JOIN, id="jaccard"
        ),
        pytest.param(jobs.exact_top_k, jobs_sql.EXACT_TOP_K, id="top k"),
    ],
)
def test_job_matches_reference_sql(spark, job, sql):
    assert_matches_sql(job(spark, get_data_dir("sf0.01")), get_data_dir("sf0.01"), sql)


def test_cli_writes_result_to_parquet(spark, tmp_path):
    main(
        [
            "bpe_round_trip",
            "--data",
            get_data_dir("sf0.001"),
            "--save",
            f"{tmp_path}/tokens",
        ]
    )
    assert len(JOBS) == 10 and spark.read.parquet(f"{tmp_path}/tokens").count() == 200
