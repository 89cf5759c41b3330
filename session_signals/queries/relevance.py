"""Queries that apply, evaluate and tune the keyword relevance filter."""

from pyspark.sql import DataFrame, SparkSession

from session_signals.models import text_models
from session_signals.operators import relevance
from session_signals.operators.scoring import ARTICLE_COLUMNS
from session_signals.queries.tables import Tables
from session_signals.sources.scratch import new_scratch_path


def relevant_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored articles that pass the keyword filter."""
    return Tables(spark, folder).relevant().select(*ARTICLE_COLUMNS)


def keyword_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles matched by each keyword: in total, as the only match, and only mid-word."""
    tables = Tables(spark, folder)
    return relevance.count_keyword_hits(tables.raw(), tables.gate())


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 candidate keywords to add to the filter."""
    tables = Tables(spark, folder)
    return relevance.suggest_keywords(tables.articles(), tables.gate())


def gate_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the keyword filter's precision and recall with substring and word-prefix matching."""
    tables = Tables(spark, folder)
    return relevance.evaluate_keyword_filter(
        tables.raw(), tables.verdicts(), tables.gate()
    )


def learn_relevance_gate(spark: SparkSession, folder: str) -> DataFrame:
    """A gate learned from human verdicts before 2023, beside the keywords on later articles."""
    tables = Tables(spark, folder)
    model_path = new_scratch_path(spark, "relevance-model")
    return text_models.learn_relevance_gate(
        tables.articles(), tables.verdicts(), tables.gate(), model_path
    )
