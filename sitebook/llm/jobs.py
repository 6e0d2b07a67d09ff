"""Jobs that run each corpus operator on a full table in a data directory and report per item."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    get,
    isnotnull,
    isnull,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from sitebook.llm import (
    bpe,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    quality,
    secrets,
    urls,
)
from sitebook.llm.chat import format_conversations
from sitebook.llm.chat_audit import audit_windows
from sitebook.llm.expressions import repartition_if_small
from sitebook.sources.snapshots import table_path
from sitebook.storage import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "com", "/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/en/"),
    urls.UrlRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.UrlRule(urls.BLOCK, "net", "/es/"),
    urls.UrlRule(urls.BLOCK, "net", "/fr/"),
)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>|&#?\w+;"


def default_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary in ``rank_file``, by default the multilingual one in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.from_rank_file(
        rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few megabytes, unless it is already configured.

    A default batch of documents takes tens of megabytes, and several times that off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, "4m")


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = default_vocabulary(rank_file)
    documents = _read_table(spark, data_dir, "documents")
    encoded = documents.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles."""
    documents = _read_table(spark, data_dir, "documents")
    return jaccard.cluster_near_duplicates(documents, shingle_words, similarity)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching license, its coverage, and the spans of all matches."""
    documents = _read_table(spark, data_dir, "documents")
    scanned = documents.select("doc_id", licenses.find_licenses("text").alias("found"))
    best_position = array_position("found.score", array_max("found.score"))
    best_match = get("found", best_position.cast("int") - 1)
    return scanned.select(
        "doc_id",
        size("found").cast("long").alias("n_matches"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        _format_spans(col("found"), "license").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on a 75% split, then predict the language of every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    documents = _read_table(spark, data_dir, "documents")
    prediction = language.detect_language(
        "text", language.learn_profiles(documents.filter(~is_held_out))
    )
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    documents = _read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    allocated = mixing.allocate_copies(
        documents, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )
    allocated_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", allocated_words, "source", "copies"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by known pattern, and list the spans of all findings."""
    documents = _read_table(spark, data_dir, "documents")
    scanned = documents.select("doc_id", secrets.find_secrets("text").alias("found"))

    def count_findings(kind: str) -> Column:
        return size(F.filter("found", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    pattern_matches = F.filter(
        "found", lambda finding: finding["kind"] != secrets.ENTROPY
    )
    return scanned.select(
        "doc_id",
        *(
            count_findings(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secrets.SECRET_PATTERNS
        ),
        sha2(_format_spans(pattern_matches, "kind"), 256).alias("base_sha256"),
        _format_spans(col("found"), "kind").alias("spans"),
    )


def chat_report(turns: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Format conversations into windows of BPE tokens and audit their contents."""
    limit_arrow_batches(turns.sparkSession)
    vocabulary = default_vocabulary(rank_file)
    return audit_windows(
        format_conversations(turns, lambda text: size(bpe.encode(text, vocabulary)))
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings and run a k-NN search for those with ids divisible by ``query_every``."""
    vectors = _read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors, k=k), queries, k)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and its results on the two base rules and all rules."""
    documents = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    cascade = quality.plan_cascade(documents, report=_REPORTED_METRICS)
    return quality.apply_cascade(documents, cascade, report=_REPORTED_METRICS).select(
        "doc_id",
        *_REPORTED_METRICS,
        (quality.TOO_SHORT.rejects(col) | quality.REPETITIVE.rejects(col)).alias(
            "base_failed"
        ),
        isnull("rejected_by").alias("kept"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL. A page is labelled bad if the quality rules reject its text."""
    pages = _read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", regexp_replace("html", _MARKUP_PATTERN, " ").alias("text")
    )
    quality_results = quality.apply_cascade(texts, quality.plan_cascade(texts))
    is_bad = when(isnotnull("text"), isnotnull("rejected_by")).alias("is_bad")
    labelled = materialize(quality_results.select("page_id", "url", is_bad))
    return urls.classify_urls(labelled, URL_RULES, col("is_bad")).drop("url", "is_bad")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return repartition_if_small(spark.read.parquet(table_path(data_dir, name)))


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")
