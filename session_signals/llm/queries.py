"""Corpus operators exposed as ``query(spark, folder)`` functions with production settings.

The folder contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic) and ``pages`` (page_id, url, html).
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    substring_index,
    when,
)

from session_signals.llm import byte_bpe, packing, warc
from session_signals.llm.labels import in_fold
from session_signals.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
)
from session_signals.llm.pseudonyms import pseudonymize_text
from session_signals.llm.quality import QualityModel, fit_quality
from session_signals.llm.search import build_index
from session_signals.llm.token_counts import count_tokens
from session_signals.llm.toxicity import ToxicityModel, fit_toxicity
from session_signals.llm.vocabularies import resolve_tokenizer_path
from session_signals.sources.scans import repartition_small_scan
from session_signals.sources.scratch import new_scratch_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Scores at or above this threshold predict label 1.
DECISION_THRESHOLD = 0.7
# (held-out fold, number of folds) for each classifier.
TOXICITY_FOLD = (1, 3)
QUALITY_FOLD = (2, 4)

SECRET_CONFIG_KEY = "spark.sessionSignals.pseudonymSecret"
_INSECURE_DEFAULT_SECRET = "not a secret"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").where(~in_fold(*TOXICITY_FOLD))
    return fit_toxicity(read_documents(spark, folder), labels)


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    labels = read_table(spark, folder, "labels").where(~in_fold(*QUALITY_FOLD))
    return fit_quality(read_table(spark, folder, "documents"), labels)


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's secret, or warn and use a public default that is only fit for testing."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"anyone can undo these pseudonyms: set {SECRET_CONFIG_KEY}", stacklevel=2
        )
    return secret or _INSECURE_DEFAULT_SECRET


def _predict_labels(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    return byte_bpe.encode_documents(read_documents(spark, folder), ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks_path), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of three folds held out."""
    scores = train_toxicity_model(spark, folder).scores(read_documents(spark, folder))
    return _predict_labels(scores, col("score"), in_fold(*TOXICITY_FOLD))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained with one of four folds held out."""
    score = train_quality_model(spark, folder).score("text")
    return _predict_labels(read_documents(spark, folder), score, in_fold(*QUALITY_FOLD))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches, self included, for each document with an id divisible by 20."""
    query_docs = read_table(spark, folder, "documents").where(col("doc_id") % 20 == 0)
    index = build_index(read_documents(spark, folder))
    return index.search(
        query_docs.select(col("doc_id").alias("query_id"), "text"), k=10
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise documents into pieces of at most one sequence, each with a CRC32 of its token ids."""
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the packing plan for 2,048-token sequences. Token ids are dropped before the shuffle."""
    return packing.pack_pieces(
        build_checksummed_pieces(read_documents(spark, folder)).drop("ids")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives, then read them back to report how each page was stored."""
    archive_path = new_scratch_path(spark, "archives")
    warc.write_archives(
        repartition_small_scan(read_table(spark, folder, "pages")), archive_path
    )
    headers = col("headers")
    content_length = col("http_headers")["content-length"].cast("long")
    is_revisit = col("record_type") == "revisit"
    return warc.read_archives(spark, archive_path).select(
        headers[warc.PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        headers[warc.ORIGINAL_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymised text and the count and kinds of the replaced values."""
    result = pseudonymize_text("text", get_pseudonym_secret(spark)).alias("result")
    pseudonymized_df = (
        read_documents(spark, folder)
        .select("doc_id", result)
        .select("doc_id", "result.*")
    )
    return pseudonymized_df.withColumn("n_replaced", size("kinds").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking texts that share 80% of their word bigrams."""
    return find_near_duplicate_groups(
        read_documents(spark, folder), SimilarityConfig(words=2)
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    counts = count_tokens(
        read_documents(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_LENGTH)
