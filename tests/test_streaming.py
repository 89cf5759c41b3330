"""Tests for the streaming jobs under restarts, crashes and late data, using synthetic files."""

import os
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from session_signals import schemas
from session_signals.config import NEWSPAPER_SUBSET
from session_signals.functions.calendar import TradingCalendar
from session_signals.operators.features import daily_features
from session_signals.operators.relevance import KeywordGate
from session_signals.plans.ingest import load_feeds
from session_signals.plans.maintenance import backfill_year
from session_signals.sources.feeds import stream_feeds
from session_signals.sources.parquet_table import ParquetTable
from session_signals.sources.scans import stream_folder
from session_signals.streaming import bursts, features, monitors
from session_signals.streaming.articles import (
    ingest_stream,
    score_store_stream,
    score_stream,
)
from session_signals.streaming.backlog import LIVE_BACKLOG, backlog_stream
from session_signals.streaming.bursts import (
    BURST_CHANGES,
    burst_stream,
    get_current_bursts,
)
from session_signals.streaming.features import feature_stream, feeds_to_features_stream
from tests.helpers import (
    NAN,
    CountingModel,
    assert_same_rows,
    crash_before_commit,
    feed_row,
    raw_row,
    collect_rows,
    create_scores_df,
    score_row,
    utc,
    write_parquet,
)

GATE = KeywordGate()
NYSE = TradingCalendar.nyse(2010, 2026)


class LandingFolder:
    """A streaming source directory that receives sequentially numbered Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.numbers = count()

    def land(self, *rows):
        return write_parquet(
            self.folder / f"{next(self.numbers)}.parquet", rows, self.schema
        )

    def stream(self):
        if self.schema == schemas.FEED:
            return stream_feeds(
                self.spark, {"forum": str(self.folder)}, files_per_batch=2
            )
        return stream_folder(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "feed", schemas.FEED)


@pytest.fixture
def articles(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "articles", schemas.RAW)


@pytest.fixture
def scores(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "scores", schemas.SCORES)


@pytest.fixture
def output(spark, tmp_path):
    return partial(ParquetTable, spark, str(tmp_path / "output"))


def test_ingests_each_file_exactly_once_including_old_and_batch_loaded_files(
    store, feed
):
    feed.land(feed_row("loaded in batch"))
    load_feeds(store, {"forum": str(feed.folder)})
    feed.land(feed_row("twin"), feed_row("twin"), feed_row("skipped", date="junk"))
    ingest_stream(feed.stream(), store).awaitTermination()
    os.utime(feed.land(feed_row("late", date="2011-01-01")), (1e9, 1e9))
    for _ in range(2):
        ingest_stream(feed.stream(), store).awaitTermination()

    stored_rows = collect_rows(store.raw.read(), "raw_id", "text")
    assert sorted(dict(stored_rows).values()) == [
        "late",
        "loaded in batch",
        "twin",
        "twin",
    ]
    assert len(stored_rows) == 4 and len(store.raw.commits()) == 3


def test_scoring_skips_scored_irrelevant_and_redelivered_articles(
    spark, store, articles
):
    store.scores.append(create_scores_df(spark, [score_row(1, 0.25)]))
    model_spy = CountingModel(spark)
    articles.land(
        raw_row(1, "old"),
        raw_row(2, "gains"),
        raw_row(2, "gains"),
        raw_row(3, "x", subset=NEWSPAPER_SUBSET),
    )
    score_stream(
        articles.stream(), store.scores, GATE, model_spy.model
    ).awaitTermination()
    articles.land(raw_row(2, "gains"), raw_row(4, "losses", time=None))
    score_stream(
        articles.stream(), store.scores, GATE, model_spy.model
    ).awaitTermination()

    assert sorted(collect_rows(store.scores.read(), "raw_id", "sentiment_score")) == [
        (1, 0.25),
        (2, 0.55),
        (4, -0.56),
    ]
    assert model_spy.texts == 2


def test_scoring_resumes_after_store_reload(spark, store, feed):
    model_spy = CountingModel(spark)
    for text in ("gains", "losses"):
        feed.land(feed_row(text))
        load_feeds(store, {"forum": str(feed.folder)})
        score_store_stream(store, GATE, model_spy.model).awaitTermination()
    assert store.scores.read().count() == model_spy.texts == 2


@pytest.mark.parametrize(
    "crashing", ["raw", "scores", "session_cells", "live_features"]
)
def test_pipeline_recovers_from_crash_at_each_step(spark, store, feed, crashing):
    def run_pipeline():
        model = CountingModel(spark).model
        feeds_to_features_stream(
            feed.stream(), store, GATE, model, NYSE
        ).awaitTermination()

    feed.land(
        feed_row("gains"), feed_row("gains"), feed_row("losses", date="2024-01-03")
    )
    run_pipeline()
    feed.land(feed_row("more gains"), feed_row("heavy losses", date="2012-06-01"))
    with crash_before_commit(getattr(store, crashing)):
        run_pipeline()
    run_pipeline()

    assert store.raw.read().count() == store.scores.read().count() == 5
    assert_same_rows(
        collect_rows(store.live_features.read()),
        collect_rows(daily_features(store.scores.read(), NYSE)),
    )


def test_late_scores_update_past_sessions(spark, scores, output):
    rows = [
        score_row(1, 0.8),
        score_row(2, 0.1, "2024-01-03"),
        score_row(3, -0.9, "2011-01-03"),
        score_row(4, NAN),
    ]
    sink = output(schemas.FEATURES)
    for batch_end in (2, 4):
        scores.land(*rows[batch_end - 2 : batch_end])
        feature_stream(scores.stream(), sink, NYSE).awaitTermination()
        expected_df = daily_features(create_scores_df(spark, rows[:batch_end]), NYSE)
        assert_same_rows(collect_rows(sink.read()), collect_rows(expected_df))


def test_coverage_counts_are_preserved_after_crash(feed, output):
    sink = output(monitors.LIVE_COVERAGE)
    feed.land(feed_row("bank", dataset=NEWSPAPER_SUBSET))
    with crash_before_commit(sink):
        monitors.coverage_stream(feed.stream(), sink, GATE).awaitTermination()
    feed.land(feed_row("garden", dataset=NEWSPAPER_SUBSET))
    monitors.coverage_stream(feed.stream(), sink, GATE).awaitTermination()
    assert collect_rows(sink.read()) == [(date(2024, 1, 2), NEWSPAPER_SUBSET, 2, 1)]


def test_baselines_retain_inactive_sources(scores, output):
    sink = output(monitors.LIVE_BASELINES)
    for rows in (
        [score_row(1, 0.5), score_row(2, 0.1, source="Once")],
        [score_row(3, NAN)],
        [score_row(4, -0.5, "2010-01-01")],
    ):
        scores.land(*rows)
        monitors.baseline_stream(scores.stream(), sink).awaitTermination()
    latest_time = utc("2024-01-02T15:00")
    assert_same_rows(
        collect_rows(sink.read()),
        [("Once", 1, 0.1, None, latest_time), ("Wire", 2, 0.0, 0.5**0.5, latest_time)],
    )


def test_late_score_updates_its_four_sliding_windows(scores, output):
    sink = output(monitors.LIVE_MOOD, year_of="window_start")
    scores.land(
        score_row(1, NAN, "2020-01-01T00:00"), score_row(2, 1.0, "2025-01-01T12:00")
    )
    monitors.mood_stream(scores.stream(), sink).awaitTermination()
    scores.land(score_row(3, 0.5, "2020-01-01T00:15"))
    monitors.mood_stream(scores.stream(), sink).awaitTermination()
    assert sorted(
        collect_rows(sink.read(), "window_start", "news_count", "score_mean")
    )[:5] == [
        (utc("2019-12-31T23:15"), 1, None),
        (utc("2019-12-31T23:30"), 2, 0.5),
        (utc("2019-12-31T23:45"), 2, 0.5),
        (utc("2020-01-01T00:00"), 2, 0.5),
        (utc("2020-01-01T00:15"), 1, 0.5),
    ]


def test_scores_match_articles_regardless_of_arrival_order(articles, scores, output):
    sink = output(LIVE_BACKLOG)

    def run_stream():
        backlog_stream(
            articles.stream(), scores.stream(), sink, GATE
        ).awaitTermination()
        return collect_rows(sink.read())

    articles.land(raw_row(1, "a"), raw_row(2, "b"))
    scores.land(score_row(3, 0.0), score_row(99, 0.0))
    assert run_stream() == [("forum", date(2024, 1, 1), 2, 0, 2)]
    articles.land(raw_row(3, "c"), raw_row(4, "untimed", time=None))
    scores.land(score_row(1, None), score_row(4, 0.0))
    with crash_before_commit(sink):
        run_stream()
    assert run_stream() == [("forum", date(2024, 1, 1), 3, 2, 1)]


def test_late_score_merges_bursts_across_year_boundary(scores, output):
    sink = output(BURST_CHANGES)

    def run_stream():
        burst_stream(scores.stream(), sink).awaitTermination()
        return collect_rows(get_current_bursts(sink))

    times = [
        "2019-12-31T23:10",
        "2019-12-31T23:30",
        "2019-12-31T23:30",
        "2020-01-01T00:30",
    ]
    scores.land(*[score_row(n, None, time) for n, time in enumerate(times)])
    assert run_stream() == [("Wire", utc(times[0]), utc(times[1]), 3, None)]
    scores.land(
        score_row(5, 0.5, "2020-01-01T00:00"),
        score_row(6, 1.0, "2020-01-01T01:00:00.000001"),
    )
    with crash_before_commit(sink):
        run_stream()
    assert run_stream() == [("Wire", utc(times[0]), utc(times[3]), 5, 0.5)]


def test_crashed_backfill_leaves_no_orphaned_scores(spark, store, feed):
    feeds = {"forum": str(feed.folder)}
    feed.land(feed_row("gains"))
    load_feeds(store, feeds)
    with crash_before_commit(store.raw):
        backfill_year(store, feeds, 2024)
    backfill_year(store, feeds, 2024)
    score_store_stream(store, GATE, CountingModel(spark).model).awaitTermination()
    assert collect_rows(store.scores.read(), "raw_id") == collect_rows(
        store.raw.read(), "raw_id"
    )


def test_pipeline_processes_articles_loaded_by_ingest_stream(
    spark, store, feed, monkeypatch
):
    monkeypatch.setattr(features, "_MAX_CELL_COMMITS", 1)
    for rows in (
        [feed_row("gains"), feed_row("losses", date="2024-01-03")],
        [feed_row("flat")],
    ):
        feed.land(*rows)
        ingest_stream(feed.stream(), store).awaitTermination()
        model = CountingModel(spark).model
        feeds_to_features_stream(
            feed.stream(), store, GATE, model, NYSE
        ).awaitTermination()
    assert store.raw.read().count() == store.scores.read().count() == 3
    assert store.session_cells.read().count() == 2
    assert_same_rows(
        collect_rows(store.live_features.read()),
        collect_rows(daily_features(store.scores.read(), NYSE)),
    )


def get_state_row_counts(query):
    """Await termination and return the total and updated state row counts of the last batch."""
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    return state.numRowsTotal, state.numRowsUpdated


def test_new_score_updates_single_feature_state_key(spark, scores, output):
    rows = [
        score_row(n, n % 7 / 7, f"2024-01-0{2 + n % 3}", f"S{n % 50}")
        for n in range(301)
    ]
    sink = output(schemas.FEATURES)
    for batch, expected_counts in ((rows[:-1], (50, 50)), (rows[-1:], (50, 1))):
        scores.land(*batch)
        assert (
            get_state_row_counts(feature_stream(scores.stream(), sink, NYSE))
            == expected_counts
        )
    expected_df = daily_features(create_scores_df(spark, rows), NYSE)
    assert_same_rows(collect_rows(sink.read()), collect_rows(expected_df))


def test_backlog_evicts_matched_ids_and_is_idempotent_on_replay(
    articles, scores, output
):
    sink = output(LIVE_BACKLOG)

    def run_stream():
        return get_state_row_counts(
            backlog_stream(articles.stream(), scores.stream(), sink, GATE)
        )

    articles.land(*[raw_row(n << 32, "text") for n in range(40)])
    assert run_stream() == (40, 40)
    scores.land(score_row(0, 0.5))
    assert run_stream() == (39, 0)
    # Simulate a crash after the last batch is written to the sink but before its checkpoint commit.
    for commit_file in Path(sink.root, "_streams/backlog/commits").glob("*1*"):
        commit_file.unlink()
    assert run_stream() == (39, 0)
    assert collect_rows(sink.read()) == [("forum", date(2024, 1, 1), 40, 1, 39)]


def test_new_score_writes_bursts_for_single_period(scores, output, monkeypatch):
    monkeypatch.setattr(bursts, "_MAX_COMMITS", 2)
    sink = output(BURST_CHANGES)
    scores.land(*[score_row(0, 0.5, f"{year}-06-01") for year in range(2010, 2025)] * 3)
    assert get_state_row_counts(burst_stream(scores.stream(), sink)) == (15, 15)
    for news_count, rows_written in ((4, 1), (5, 15)):
        scores.land(score_row(0, 0.5, "2010-06-01"))
        assert get_state_row_counts(burst_stream(scores.stream(), sink)) == (15, 1)
        assert sink.read_commits(sink.commits()[-1:]).count() == rows_written
        assert sorted(collect_rows(get_current_bursts(sink), "news_count")) == [
            (3,)
        ] * 14 + [(news_count,)]


def test_burst_can_span_multiple_periods(scores, output):
    sink = output(BURST_CHANGES)
    times = [utc("2020-01-01") + timedelta(minutes=30 * step) for step in range(10_000)]
    scores.land(*[(n, time, "Wire", "forum", "", 0.5) for n, time in enumerate(times)])
    burst_stream(scores.stream(), sink).awaitTermination()
    assert collect_rows(get_current_bursts(sink)) == [
        ("Wire", times[0], times[-1], 10_000, 0.5)
    ]
