"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the input data directory.
All stages except the last preserve the input columns. Each accepts empty input and handles
nulls, duplicate rows and long texts as documented by its operator in ``sitebook.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sitebook.llm import bpe, jaccard, mixing, quality, secrets
from sitebook.llm.expressions import (
    repartition_if_small,
    null_to_empty,
    pack_row,
    unpack_row,
)
from sitebook.llm.jobs import SOURCE_WEIGHTS, default_vocabulary, limit_arrow_batches
from sitebook.sources.snapshots import table_path
from sitebook.storage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null or empty text counts as too short."""
    return quality.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Keeps the smallest ID in each cluster and one row per duplicate ID. Rows with a null ID or
    no words are always kept.
    """
    limit_arrow_batches(spark)
    return jaccard.deduplicate_by_similarity(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null text remains null.
    """
    packed_df = pack_row(
        docs, clean=secrets.mask_findings(col("text"), secrets.find_secrets("text"))
    )
    row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        masked_length = when(col("clean") != col("row.text"), length("clean"))
        row = row.withField("n_chars", masked_length.otherwise(col("row.n_chars")))
    return unpack_row(packed_df.select(row.alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping documents with no words."""
    return mixing.resample_documents(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as ``token_ids`` and flag whether it round-trips. Null text has no tokens."""
    limit_arrow_batches(spark)
    round_trip = bpe.round_trip("text", default_vocabulary()).alias("trip")
    return docs.select("doc_id", "source", "text", round_trip).select(
        "doc_id",
        "source",
        size("trip.ids").cast("long").alias("n_tokens"),
        col("trip.ids").alias("token_ids"),
        (col("trip.decoded") == null_to_empty("text").cast("binary")).alias(
            "decodes_back"
        ),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet in the shared directory."""
    docs = repartition_if_small(spark.read.parquet(table_path(sf_dir, "documents")))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
