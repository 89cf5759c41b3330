"""Test feature variants and reports on synthetic data against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from session_signals.config import StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.labels import SENTIMENT_CLASSES
from session_signals.functions.metadata import SOURCE_KEYS, with_metadata, with_sources
from session_signals.models import lexicons
from session_signals.models.classifiers import TokenWeightClassifier
from session_signals.operators import (
    article_features,
    coverage,
    explanations,
    features,
    series,
)
from session_signals.operators.aliases import canonical_features
from session_signals.operators.backtest import run_backtest
from session_signals.operators.publishers import session_uncertainty
from session_signals.operators.score_audits import score_drift
from session_signals.schemas import DATE, DOUBLE, LONG, STRING, schema
from session_signals.sources.lookups import create_local_df
from tests.helpers import (
    assert_same_rows,
    create_raw_df,
    raw_row,
    collect_rows,
    create_scores_df,
    score_row,
    utc,
)

NYSE = TradingCalendar.nyse(2023, 2026)
TUE = date(2024, 1, 2)
WED = date(2024, 1, 3)
THU = date(2024, 1, 4)
DAILY_COUNTS = schema(subset=STRING, day=DATE, n=LONG)
UP_DOWN_CLASSIFIER = TokenWeightClassifier(
    {"up": (6, 0, 0), "down": (0, 12, 0)}, SENTIMENT_CLASSES, 9
)


@pytest.fixture
def scores(spark):
    """Scores from one source with mean 0 and standard deviation 0.5 (z-scores 1, -1 and 0)."""
    rows = [
        score_row(1, 0.5, "2024-01-02T14:00", subset="press"),
        score_row(2, -0.5, "2024-01-03T14:00"),
        score_row(3, 0.0, "2024-01-03T20:45"),
    ]
    return create_scores_df(spark, rows)


def test_publication_time_features_respect_early_close_and_score_timestamp(spark):
    published = {
        1: "2024-11-29T14:30:00-05:00",
        2: "2024-11-29T12:59:59-05:00",
        3: "2024-12-03",
    }
    rows = [
        (raw_id, utc("2025-01-01"), ts, "", "", "Wire", "x")
        for raw_id, ts in published.items()
    ]
    score_times = ["2024-11-29T15:00"] * 3 + ["2024-11-29T19:30"]
    scores = create_scores_df(
        spark,
        [score_row(raw_id, 0.5, ts) for raw_id, ts in enumerate(score_times, start=1)],
    )
    result_df = article_features.publication_time_features(
        create_raw_df(spark, rows), scores, NYSE
    )
    assert sorted(
        collect_rows(result_df, "session", "news_count", "delayed_count")
    ) == [
        (date(2024, 11, 29), 1, 0),
        (date(2024, 12, 2), 2, 2),
        (date(2024, 12, 3), 1, 1),
    ]


def test_rolling_features(scores):
    daily_df = features.daily_features(scores, NYSE)
    filled_df = series.fill_missing_sessions(daily_df, NYSE, StudyWindow(TUE, THU))
    assert_same_rows(
        collect_rows(series.rolling_features(filled_df, spans=[2])),
        [
            (TUE, 1.0, None, 1.0, 0.1),
            (WED, -0.5, 1.0, 0.0, 0.04),
            (THU, 0.0, -0.5, -0.5, 0.036),
        ],
    )


def test_trailing_day_window_excludes_scores_exactly_24_hours_old(scores):
    expected = [(1, 1, 1.0), (2, 1, -1.0), (3, 2, -0.5)]
    assert_same_rows(collect_rows(series.trailing_day_features(scores)), expected)


def test_cutoff_sweep_assigns_scores_after_cutoff_to_next_session(scores):
    sweep_rows = collect_rows(
        features.cutoff_sweep_features(scores, NYSE), "session", "rule", "news_count"
    )
    assert {row[1:] for row in sweep_rows if row[0] == THU} == {
        ("open", 1),
        ("afternoon", 1),
    }
    assert {row[1] for row in sweep_rows if row[2] == 2} == {"close", "actual_close"}


def test_frozen_baseline_ignores_scores_after_training_period(spark, scores):
    extended_df = scores.union(
        create_scores_df(spark, [score_row(4, 1.0, "2024-01-04T15:00")])
    )
    baselines_df = features.fit_training_baselines(extended_df, NYSE, WED)
    result_df = features.frozen_baseline_features(extended_df, baselines_df, NYSE)
    assert_same_rows(
        collect_rows(result_df, "session", "sent_sum"),
        [(TUE, 1.0), (WED, -1.0), (THU, 2.0)],
    )


def test_market_phases(scores):
    assert_same_rows(
        collect_rows(
            features.phase_features(scores, NYSE), "session", "phase", "sent_sum"
        ),
        [
            (TUE, "before_open", 1.0),
            (WED, "before_open", -1.0),
            (WED, "trading_hours", 0.0),
        ],
    )


def test_ablation_recomputes_baseline_without_excluded_subset(scores):
    assert_same_rows(
        collect_rows(features.ablation_features(scores, NYSE, ["press", "forum"])),
        [("press", WED, 2, 0.0, 1.0, 0.0), ("forum", TUE, 1, 0.0, 0.0, 0.0)],
    )


def test_top_and_stale_articles(spark, scores):
    raw_df = create_raw_df(
        spark, [raw_row(1, "story"), raw_row(2, "story"), raw_row(3, "other")]
    )
    assert_same_rows(
        collect_rows(article_features.select_top_articles(raw_df, scores, NYSE)),
        [
            (TUE, "positive", 1, 1, "Wire", 1.0, "story"),
            (WED, "negative", 1, 2, "Wire", -1.0, "story"),
        ],
    )
    assert_same_rows(
        collect_rows(article_features.fresh_and_stale_features(raw_df, scores, NYSE)),
        [(TUE, 1, 1.0, 0, None), (WED, 1, 0.0, 1, -1.0)],
    )


def test_aliases_share_one_baseline(spark):
    rows = [
        score_row(1, 0.5, source="A"),
        score_row(2, -0.5, "2024-01-03T15:00", source="a.com"),
    ]
    aliases_df = create_local_df(
        spark, [("a.com", "A")], schema(name=STRING, canonical=STRING)
    )
    result_df = canonical_features(create_scores_df(spark, rows), aliases_df, NYSE)
    assert_same_rows(
        collect_rows(result_df, "session", "sent_sum"),
        [(TUE, 0.5**0.5), (WED, -(0.5**0.5))],
    )


def test_standard_error_of_two_publishers_is_half_their_difference(spark, scores):
    combined_df = scores.union(
        create_scores_df(spark, [score_row(4, 0.9, source="Once")])
    )
    expected = [(TUE, 2, 2, 0.5, 0.5), (WED, 2, 1, -0.5, None)]
    assert_same_rows(collect_rows(session_uncertainty(combined_df, NYSE)), expected)


def test_ticker_shocks(spark):
    daily_schema = schema(
        ticker=STRING, session=DATE, news_count=LONG, sent_mean=DOUBLE, sent_sum=DOUBLE
    )
    daily_df = create_local_df(
        spark, [("X", TUE, 12, 0.5, 6.0), ("X", THU, 6, 2.0, 12.0)], daily_schema
    )
    shocks = collect_rows(article_features.ticker_shocks(daily_df, NYSE))
    assert_same_rows(shocks, [("X", THU, 6, 2.0, 12, 0.5, 3.0)])


def test_score_drift(spark):
    rows = [score_row(1, 0.5, "2020-06-01"), score_row(2, -0.5, "2021-06-01")]
    drift = collect_rows(score_drift(create_scores_df(spark, rows), bins_per_sign=1))
    assert_same_rows(
        drift, [("forum", 2020, 1, None), ("forum", 2021, 1, 0.8 * math.log(3))]
    )


def test_outages_and_spikes(spark):
    rows = [("a", TUE + timedelta(days), n) for days, n in {0: 56, 3: 6, 7: 7}.items()]
    daily_df = create_local_df(spark, rows, DAILY_COUNTS)
    assert collect_rows(coverage.find_outages(daily_df)) == [
        ("a", date(2024, 1, 6), date(2024, 1, 8), 3)
    ]
    assert_same_rows(
        collect_rows(coverage.volume_spikes(daily_df), "n", "baseline", "is_spike"),
        [(56, 0.0, True), (6, 2.0, False), (7, 62 / 28, True)],
    )


def test_backtest_uses_best_lookback_from_previous_year(spark):
    rows = [
        (date(2023, 12, 28), 3.0, 0.1),
        (date(2023, 12, 29), -1.0, 0.1),
        (TUE, 0.5, -0.2),
        (WED, 1.0, None),
    ]
    daily_df = create_local_df(
        spark, rows, schema(session=DATE, sent_sum=DOUBLE, next_return=DOUBLE)
    )
    assert_same_rows(
        collect_rows(run_backtest(daily_df, lookbacks=(1, 2), cost=0.01)),
        [(TUE, 2, -1, 0.19, 1.19, 0.8), (WED, 2, 1, -0.02, 1.19 * 0.98, 0.8)],
    )


def softmax_confidence(logit, other_logit=0):
    return math.exp(logit) / (math.exp(logit) + math.exp(other_logit) + 1)


def test_sentence_scores_capture_mixed_sentiment(spark):
    raw_df = create_raw_df(spark, [raw_row(1, "Up! ... down."), raw_row(2, None)])
    assert_same_rows(
        collect_rows(explanations.compute_sentence_scores(raw_df, UP_DOWN_CLASSIFIER)),
        [
            (
                1,
                2,
                1,
                1,
                (softmax_confidence(3) - softmax_confidence(6)) / 2,
                -softmax_confidence(4, 2),
            ),
            (2, 0, 0, 0, None, 1 / 3),
        ],
    )


def test_word_influence(spark):
    raw_df = create_raw_df(
        spark, [raw_row(1, "Up, down"), raw_row(2, None), raw_row(3, "...")]
    )
    up = softmax_confidence(6) - softmax_confidence(4, 2)
    down = softmax_confidence(4, 2) + softmax_confidence(3)
    assert_same_rows(
        collect_rows(explanations.word_influence(raw_df, UP_DOWN_CLASSIFIER)),
        [("up", 1, 0, up, up), ("down", 1, 1, -down, down)],
    )


def test_return_lexicon_features(spark):
    rows = [
        (1, TUE, "Rally rally on"),
        (2, TUE, "rally"),
        (3, WED, "on"),
        (4, THU, None),
    ]
    articles_df = create_local_df(
        spark, rows, schema(raw_id=LONG, session=DATE, text=STRING)
    )
    return_rows = [(TUE, 0.1), (WED, 0.0)]
    returns_df = create_local_df(
        spark, return_rows, schema(session=DATE, session_return=DOUBLE)
    )
    lexicon_df = lexicons.fit_return_lexicon(articles_df, returns_df, min_rows=2)
    rally_weight = math.log(3 / 4 * 3)
    on_weight = math.log(2 / 4 * 3 / 2)
    assert_same_rows(
        collect_rows(lexicons.lexicon_features(articles_df, lexicon_df)),
        [
            (TUE, 2, 2, (3 * rally_weight + on_weight) / 4),
            (WED, 1, 1, on_weight),
            (THU, 1, 0, 0.0),
        ],
    )


def test_word_maps_to_ticker_only_when_share_exceeds_half(spark):
    ticker_by_text = {
        "Acme said": "acm",
        "acme ltd said": "ACM",
        "Bolt said": "BLT",
        "acme said": "BLT",
    }
    rows = [
        raw_row(raw_id, text, extra=f'{{"stocks": ["{ticker_by_text[text]}"]}}')
        for raw_id, text in enumerate(ticker_by_text)
    ]
    articles_df = lexicons.with_tickers(
        create_raw_df(spark, [*rows, raw_row(9, "ACME and Bolt said")])
    )
    inferred_df = lexicons.infer_tickers(
        articles_df, lexicons.fit_company_words(articles_df, min_rows=2)
    )
    assert_same_rows(collect_rows(inferred_df), [(9, "ACM", "acme", 2 / 3)])


def test_metadata_cannot_inject_end_of_document_sentinel(spark):
    # The metadata JSON is intentionally malformed.
    raw_df = create_raw_df(
        spark, [raw_row(1, "", extra='{"publisher":"A"},{"end_of_document":1}')]
    )
    assert collect_rows(with_sources(with_metadata(raw_df, SOURCE_KEYS)), "source") == [
        ("unknown",)
    ]
