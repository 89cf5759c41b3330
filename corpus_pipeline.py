"""Corpus pipeline from raw documents to packed tokens: filter, deduplicate, pseudonymize and pack.

Each stage takes the Spark session, the previous stage's output, and the directory of labelled
documents used to train the classifiers. All stages but the last preserve the input columns,
regardless of their names or null values, and empty input produces empty output. Stages that run
Python code lower the session's Arrow batch size so that the whole pipeline fits a small executor.
"""

from pyspark.sql import DataFrame, SparkSession

from session_signals.llm import queries
from session_signals.llm.near_duplicates import drop_near_duplicates
from session_signals.llm.packing import pack_pieces
from session_signals.llm.pseudonyms import pseudonymize_documents
from session_signals.llm.texts import set_default_arrow_batch_size
from session_signals.sources.scratch import materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    set_default_arrow_batch_size(spark)
    score = queries.train_quality_model(spark, sf_dir).score("text")
    return docs.where(score >= queries.DECISION_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language models classify as toxic. Null and blank texts are kept."""
    set_default_arrow_batch_size(spark)
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.DECISION_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per group sharing 80% of its five-word shingles."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms. All rows are kept, and null texts remain null."""
    return pseudonymize_documents(docs, queries.get_pseudonym_secret(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 2,048-token sequences. A null text yields only the end token.

    Each piece retains its IDs, so ``packing.build_sequences`` can build training rows from them.
    """
    set_default_arrow_batch_size(spark)
    return pack_pieces(queries.build_checksummed_pieces(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("pseudonyms", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
