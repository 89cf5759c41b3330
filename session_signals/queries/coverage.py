"""Article volume per feed over time."""

from pyspark.sql import DataFrame, SparkSession

from session_signals.operators import coverage
from session_signals.plans.features import export_coverage
from session_signals.queries.tables import Tables
from session_signals.sources.scratch import new_scratch_path


def _count_relevant_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.daily_counts(Tables(spark, folder).relevant())


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the data for the stacked chart of relevant articles per week."""
    tables = Tables(spark, folder)
    csv_path = f"{new_scratch_path(spark, 'coverage')}/weekly_coverage.csv"
    return export_coverage(tables.raw(), tables.gate(), csv_path)


def daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count relevant articles per UTC day and subset, ordered by day."""
    return _count_relevant_per_day(spark, folder).orderBy("day", "subset")


def coverage_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Count relevant articles per UTC day, pivoted to one column per feed."""
    return coverage.daily_pivot(_count_relevant_per_day(spark, folder))


def weekly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled weekly series of relevant article counts, with one column per feed."""
    return coverage.weekly_pivot(_count_relevant_per_day(spark, folder))


def volume_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each subset's daily relevant article count with its trailing four-week baseline."""
    return coverage.volume_spikes(_count_relevant_per_day(spark, folder))


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of three or more consecutive days in which a subset has no articles."""
    return coverage.find_outages(coverage.daily_counts(Tables(spark, folder).raw()))
