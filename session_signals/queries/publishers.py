"""Queries for publisher volume, aliases and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from session_signals.models import effects
from session_signals.operators import publishers, sketches
from session_signals.operators.aliases import build_alias_groups, canonical_features
from session_signals.queries.tables import Tables
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.scratch import new_scratch_path


def source_tone_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's article count and sentiment summary statistics."""
    return publishers.tone_profile(Tables(spark, folder).scores())


def source_tone_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each publisher's year-over-year sentiment drift."""
    return publishers.tone_drift(Tables(spark, folder).scores())


def source_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure publisher concentration and the top publisher's share of articles per session."""
    tables = Tables(spark, folder)
    return publishers.source_influence(tables.scores(), tables.calendar())


def session_sentiment_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's mean z-score and its standard error, clustered by publisher."""
    tables = Tables(spark, folder)
    return publishers.session_uncertainty(tables.scores(), tables.calendar())


def source_session_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly estimate publisher and session effects on sentiment."""
    tables = Tables(spark, folder)
    return effects.fit_source_session_effects(tables.scores(), tables.calendar())


def source_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the names and domains that refer to the same publisher."""
    return build_alias_groups(Tables(spark, folder).articles())


def canonical_source_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily features with one shared baseline for all aliases of a publisher."""
    tables = Tables(spark, folder)
    return canonical_features(
        tables.scores(), build_alias_groups(tables.articles()), tables.calendar()
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five approximate quantiles of each publisher's scores."""
    return sketches.score_quantiles(Tables(spark, folder).scores())


def approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly sketches and merge them to estimate distinct publishers per period."""
    sketch_table = ParquetTable(
        spark,
        new_scratch_path(spark, "source-sketches"),
        sketches.SOURCE_SKETCHES_SCHEMA,
    )
    sketch_table.append(sketches.build_source_sketches(Tables(spark, folder).raw()))
    return sketches.estimate_distinct_sources(sketch_table.read())
