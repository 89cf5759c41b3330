"""Queries for daily sentiment features, their intermediate steps and their variants."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from session_signals.config import STUDY_WINDOW
from session_signals.models.topics import topic_features
from session_signals.operators import article_features, features, series
from session_signals.operators.normalization import with_z_scores
from session_signals.operators.robust import robust_features
from session_signals.plans.features import export_features
from session_signals.queries.tables import Tables
from session_signals.sources.scratch import materialize_to_parquet, new_scratch_path

LAST_TRAINING_SESSION = date(2021, 12, 31)


def build_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Export publisher-normalised features per trading session to CSV and return them."""
    tables = Tables(spark, folder)
    csv_path = f"{new_scratch_path(spark, 'features')}/daily_sentiment.csv"
    return export_features(tables.scores(), tables.calendar(), csv_path)


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Map each calendar day to its trading session, for the study window plus two weeks."""
    last_day = STUDY_WINDOW.last_day + timedelta(weeks=2)
    return (
        Tables(spark, folder).calendar().days(spark, STUDY_WINDOW.first_day, last_day)
    )


def assign_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each timestamped score to a trading session."""
    tables = Tables(spark, folder)
    scores_with_session = features.assign_sessions(tables.scores(), tables.calendar())
    return scores_with_session.select("raw_id", "cutoff_day", "session")


def source_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the z-score of each timestamped score against its publisher's full history."""
    return with_z_scores(Tables(spark, folder).scores()).select(
        "raw_id", "source", "sent_z"
    )


def _build_dense_features(tables: Tables) -> DataFrame:
    calendar = tables.calendar()
    return series.fill_missing_sessions(
        features.daily_features(tables.scores(), calendar), calendar
    )


def dense_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return features for every session, zero-filling sessions with no articles."""
    return series.with_sessions_since_news(_build_dense_features(Tables(spark, folder)))


def rolling_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lagged, moving-average and exponentially weighted sentiment for every session."""
    return series.rolling_features(_build_dense_features(Tables(spark, folder)))


def trailing_day_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute market-wide sentiment over a trailing 24-hour window at each score's event time."""
    return series.trailing_day_features(Tables(spark, folder).scores())


def point_in_time_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features with point-in-time baselines to avoid look-ahead bias."""
    tables = Tables(spark, folder)
    return features.point_in_time_features(tables.scores(), tables.calendar())


def frozen_baseline_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save baselines on data through 2021, then apply them to all sessions."""
    tables = Tables(spark, folder)
    scores = tables.scores()
    calendar = tables.calendar()
    training_baselines = features.fit_training_baselines(
        scores, calendar, LAST_TRAINING_SESSION
    )
    baselines = materialize_to_parquet(training_baselines, "baselines")
    split = when(col("session") <= LAST_TRAINING_SESSION, "train").otherwise("test")
    return features.frozen_baseline_features(scores, baselines, calendar).select(
        "session",
        split.alias("split"),
        "news_count",
        "sent_mean",
        "sent_std",
        "sent_sum",
    )


def cutoff_sweep_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features under four cutoff rules, including one that accounts for early closes."""
    tables = Tables(spark, folder)
    return features.cutoff_sweep_features(tables.scores(), tables.calendar())


def subset_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate features by session and subset."""
    tables = Tables(spark, folder)
    return features.subset_features(tables.scores(), tables.calendar())


def market_phase_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate features by session and by the market phase at each article's event time."""
    tables = Tables(spark, folder)
    return features.phase_features(tables.scores(), tables.calendar())


def feed_ablation_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute features with each of the three feeds left out in turn."""
    tables = Tables(spark, folder)
    return features.ablation_features(tables.scores(), tables.calendar())


def period_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate features by week, month, quarter and year."""
    tables = Tables(spark, folder)
    return features.period_features(tables.scores(), tables.calendar())


def robust_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's mean z-score and Huber location estimate."""
    tables = Tables(spark, folder)
    return robust_features(tables.scores(), tables.calendar())


def ticker_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate features by ticker and session."""
    tables = Tables(spark, folder)
    return article_features.ticker_features(
        tables.articles(), tables.scores(), tables.calendar()
    )


def ticker_sentiment_shocks(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each ticker's session sentiment deviates from its trailing-quarter mean."""
    tables = Tables(spark, folder)
    calendar = tables.calendar()
    per_ticker = article_features.ticker_features(
        tables.articles(), tables.scores(), calendar
    )
    return article_features.ticker_shocks(per_ticker, calendar)


def keyword_monthly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate features by month and relevance keyword."""
    tables = Tables(spark, folder)
    return article_features.keyword_features(
        tables.raw(), tables.scores(), tables.gate().keywords, tables.calendar()
    )


def topic_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate features by session and topic, using a topic model fitted on article text."""
    tables = Tables(spark, folder)
    return topic_features(tables.articles(), tables.scores(), tables.calendar())


def repeat_free_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features after deduplicating articles."""
    tables = Tables(spark, folder)
    return article_features.deduplicated_features(
        tables.raw(), tables.scores(), tables.calendar()
    )


def stale_news_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Split session sentiment into fresh articles and stale text seen in an earlier session."""
    tables = Tables(spark, folder)
    raw, scores = tables.raw(), tables.scores()
    return article_features.fresh_and_stale_features(raw, scores, tables.calendar())


def publication_time_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features with backdated articles reassigned to their publication session."""
    tables = Tables(spark, folder)
    raw, scores = tables.raw(), tables.scores()
    return article_features.publication_time_features(raw, scores, tables.calendar())


def session_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's three most positive and three most negative articles."""
    tables = Tables(spark, folder)
    return article_features.select_top_articles(
        tables.raw(), tables.scores(), tables.calendar()
    )


def model_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare per-session sentiment between the base and candidate models."""
    tables = Tables(spark, folder)
    base = tables.model("base").load()
    candidate = tables.model("candidate").load()
    return features.model_change_impact(
        tables.relevant(), base, candidate, tables.calendar()
    )
