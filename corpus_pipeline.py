"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
recomputes at most one stage. Stages handle nulls, duplicate rows and empty tables the same way as
their underlying operators, and drop any columns outside the document schema.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, length, lit, when

from salesmart.functions.columns import count_or_zero
from salesmart.llm import bpe, jaccard, jobs, language, pii
from salesmart.operators.rows import union_by_name
from salesmart.runtime import materialize_result, release_materialized, scratch_scope
from salesmart.session import build_session
from salesmart.sources.warehouse import Warehouse

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Below this score, a text is much more likely to be in another language than in the predicted one.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no trained language model.

    Documents do not need a language label. If there is no labeled training data at all, every text
    containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(*COLUMNS)
    if not (language_models := jobs.train_language_models(docs)):
        return docs.where(language.has_letter("text"))
    predictions_df = language.identify_language(docs, language_models)
    is_known = (col("lang_pred") != language.UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.where(is_known).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% Jaccard similarity on 5-word shingles.

    Identical rows are deduplicated. Null and empty texts match nothing and are kept.
    """
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS), width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for changed texts.

    No rows are dropped. Rows without PII, or with a null or empty text, are unchanged.
    """
    masked_df = pii.mask_personal_data(
        docs.select(*COLUMNS), pii.learn_span_model(docs)
    )
    is_changed = col("masked") != col("text")
    n_chars = when(is_changed, length("masked")).otherwise(col("n_chars"))
    return masked_df.withColumns({"text": col("masked"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the production mix, emitting each zero, one or two times.

    A null source is treated like any other source, duplicate rows count separately, and texts
    without words are dropped.
    """
    return (
        jobs.plan_production_mix(docs.select(*COLUMNS))
        .whole_documents()
        .select(*COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids and flag whether they decode back to the original.

    Returns one row per input row. Null and empty texts have no tokens.
    """
    return bpe.round_trip(docs.select(*COLUMNS), bpe.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        "packed_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, retaining only the final checkpoint."""
    docs = jobs.read_documents(spark, sf_dir)
    for index, (name, stage) in enumerate(STAGES):
        result = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
        if index:
            release_materialized(docs)
        docs = result
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, output_dir: str, run_name: str
) -> dict[str, DataFrame]:
    """Run all stages, write each result as a table in ``output_dir``, and return all results.

    Reusing a ``run_name`` resumes after that run's last completed stage, so use a new name when
    the input documents change.
    """
    if not run_name:
        raise ValueError("A stored run needs a name.")
    warehouse = Warehouse(spark, output_dir)
    results = {}
    docs = jobs.read_documents(spark, data_dir)
    for name, stage in STAGES:
        if not warehouse[name].has(run_name):
            with scratch_scope(spark):
                warehouse[name].replace(stage(spark, docs, data_dir), run_name)
        docs = results[name] = warehouse[name].written_as(run_name)
    return results


def funnel(docs: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """Count rows per ``source`` (including null) in the ``input`` and after each stage."""
    tables = {"input": docs} | results
    combined_df = union_by_name(
        df.select("source", lit(name).alias("stage")) for name, df in tables.items()
    )
    counts_df = combined_df.groupBy("source").pivot("stage", list(tables)).count()
    return counts_df.select(
        "source", *(count_or_zero(name).alias(name) for name in tables)
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Start or resume a stored run, and store and show its ``funnel``."""
    parser = argparse.ArgumentParser("corpus_pipeline", description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the documents")
    parser.add_argument("--output", required=True, help="folder for the stages' tables")
    parser.add_argument(
        "--run", required=True, help="name of the run; repeat it to resume"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    results = run_with_checkpoints(spark, args.data, args.output, args.run)
    funnel_table = Warehouse(spark, args.output)["funnel"]
    funnel_table.replace(
        funnel(jobs.read_documents(spark, args.data), results), args.run
    )
    funnel_table.written_as(args.run).orderBy(desc("input"), "source").show(
        truncate=False
    )


if __name__ == "__main__":
    main()
