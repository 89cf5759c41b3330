"""Queries that combine sentiment features with index prices and returns."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.models import forecast, lexicons
from session_signals.operators import market
from session_signals.operators.backtest import run_backtest
from session_signals.operators.features import (
    assign_sessions,
    daily_features,
    point_in_time_features,
)
from session_signals.queries.tables import Tables
from session_signals.sources.exports import export_csv
from session_signals.sources.scratch import (
    materialize,
    materialize_to_parquet,
    new_scratch_path,
)

log = logging.getLogger(__name__)

LEXICON_TRAINING_WINDOW = StudyWindow(STUDY_WINDOW.first_day, date(2021, 12, 31))
LEXICON_TEST_WINDOW = StudyWindow(date(2022, 1, 1), STUDY_WINDOW.last_day)


def agent_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Export every session's features, price and returns for a trading agent, and return them."""
    tables = Tables(spark, folder)
    calendar = tables.calendar()
    features = daily_features(tables.scores(), calendar)
    observations = market.agent_observations(features, tables.prices(), calendar)
    return export_csv(
        observations, f"{new_scratch_path(spark, 'agent')}/observations.csv", "session"
    )


def source_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lead-lag correlations between each publisher's sentiment and index returns."""
    tables = Tables(spark, folder)
    return market.source_return_correlation(
        tables.scores(), tables.prices(), tables.calendar()
    )


def forecast_next_return(spark: SparkSession, folder: str) -> DataFrame:
    """Predict next-session returns from point-in-time features, saving one model per year."""
    tables = Tables(spark, folder)
    calendar = tables.calendar()
    returns = market.session_returns(tables.prices(), calendar)
    features = point_in_time_features(tables.scores(), calendar)
    observations = materialize(features.join(returns, "session"))
    csv_path = f"{new_scratch_path(spark, 'forecast')}/coefficients.csv"
    coefficients = export_csv(
        forecast.fit_yearly_models(observations), csv_path, "year"
    )
    predictions = forecast.predict_returns(observations, coefficients)
    for metrics in forecast.compute_yearly_rmse(predictions).collect():
        log.info(
            "%d: %d sessions, RMSE %s, against %s for predicting no change", *metrics
        )
    return predictions


def backtest_sentiment_strategy(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a point-in-time sentiment strategy on the index, net of costs, vs. buy-and-hold."""
    tables = Tables(spark, folder)
    calendar = tables.calendar()
    features = point_in_time_features(tables.scores(), calendar)
    return run_backtest(market.agent_observations(features, tables.prices(), calendar))


def learn_return_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save word weights from return direction through 2021, then score later sessions."""
    tables = Tables(spark, folder)
    calendar = tables.calendar()
    articles = assign_sessions(tables.relevant(), calendar)
    returns = market.session_returns(tables.prices(), calendar, LEXICON_TRAINING_WINDOW)
    lexicon = materialize_to_parquet(
        lexicons.fit_return_lexicon(articles, returns), "return-lexicon"
    )
    return lexicons.lexicon_features(
        articles.where(LEXICON_TEST_WINDOW.holds("session")), lexicon
    )


def infer_article_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a word-to-ticker mapping, then infer tickers for untagged articles."""
    articles = lexicons.with_tickers(Tables(spark, folder).articles())
    company_words = materialize_to_parquet(
        lexicons.fit_company_words(articles), "company-words"
    )
    return lexicons.infer_tickers(articles, company_words)
