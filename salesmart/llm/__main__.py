"""Run one corpus job and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from salesmart.llm import jobs
from salesmart.runtime import scratch_scope
from salesmart.session import build_session
from salesmart.sources.exports import export_parquet

JOBS = {
    job.__name__: job
    for job in (
        jobs.substring_dedup,
        jobs.language_id,
        jobs.exact_top_k,
        jobs.bpe_round_trip,
        jobs.source_mix,
        jobs.personal_data,
        jobs.shuffled_shards,
        jobs.ngram_jaccard_join,
        jobs.license_scan,
        jobs.approximate_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("salesmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and embeddings"
    )
    parser.add_argument("--save", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        export_parquet(JOBS[args.job](spark, args.data), args.save)


if __name__ == "__main__":
    main()
