"""Jobs that run each corpus operator on its full input table with production settings.

Each job takes a session and the directory containing ``documents.parquet`` and
``embeddings.parquet``. Text outputs are reported as digests so that runs can be compared.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from salesmart.llm import (
    bpe,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    pii,
    sharding,
    substrings,
    voronoi,
)
from salesmart.sources.folders import literal

# Name signatures of the three most common licenses. The license report counts their occurrences.
BASE_SIGNATURES = ("@mit license", "@apache license", "@general public license")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(literal(f"{data_dir}/documents.parquet"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(literal(f"{data_dir}/embeddings.parquet"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% language ID holdout set, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_language_models(docs: DataFrame) -> list[language.LanguageModel]:
    """Train language models on the labelled documents outside the holdout set."""
    return language.learn_languages(docs.where(~is_held_out()))


def with_language(docs: DataFrame) -> DataFrame:
    """Predict each document's language using the models from ``train_language_models``."""
    return language.identify_language(docs, train_language_models(docs))


def plan_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus, with source weights cycling 5, 2, 1 and up to 2 epochs."""
    return mixing.plan_mix(
        docs,
        lambda sources: dict(zip(sources, cycle([5, 2, 1]))),
        budget=1.5,
        max_epochs=2,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20 or more words, returning word counts and a digest of the remainder."""
    cleaned = substrings.remove_repeated_substrings(
        read_documents(spark, data_dir), window=20
    )
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    predictions = with_language(read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), bpe.Vocabulary.load()
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.85 on 4-word shingles."""
    return jaccard.jaccard_join(
        read_documents(spark, data_dir), width=4, threshold=0.85
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th vector, with inputs quantized to 1/1024."""
    embeddings = read_embeddings(spark, data_dir)
    embeddings = embeddings.withColumn("embedding", voronoi.quantize("embedding", 1024))
    return voronoi.top_inner_products(
        embeddings.where(col("vec_id") % 100 == 0), embeddings, k=10
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5 approximate nearest neighbours by cosine similarity for every 50th vector."""
    embeddings = read_embeddings(spark, data_dir)
    return neighbours.nearest_neighbours(
        embeddings.where(col("vec_id") % 50 == 0), embeddings, k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mix uses from each document."""
    return plan_production_mix(read_documents(spark, data_dir)).usage()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of ``certain`` spans, and all spans."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    return pii.find_personal_data(docs, pii.learn_span_model(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position and record size in 24 shuffled shards of equal row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return sharding.assign_shards(records, 24).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_SIGNATURES`` match positions and all its license labels."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    base_matches = F.filter(
        "matches", lambda match: match.signature.isin(*BASE_SIGNATURES)
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches.first_word).cast("bigint").alias("first_word"),
        array_max(base_matches.first_word).cast("bigint").alias("last_word"),
        format_labels(base_matches.label).alias("base_labels"),
        format_labels(concat(base_matches.label, "licenses.label")).alias("labels"),
        coalesce(array_max("licenses.confidence"), lit(0.0)).alias("score"),
    )
