"""Test the CLI in-process against the smallest sample tables."""

import csv
from datetime import date

import pytest

from session_signals.cli import main
from session_signals.queries.tables import FEED_TABLES
from session_signals.queries.upkeep_sql import (
    FEEDS_TO_DAILY_SENTIMENT,
    RUN_CONFIGURED_STUDY,
    UPDATE_DAILY_SENTIMENT,
)
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def feeds(folder):
    return [f"--feed={name}={folder}/{name}.parquet" for name in FEED_TABLES]


@pytest.fixture
def weights(folder):
    return f"--weights={folder}/model_weights.parquet"


@pytest.fixture
def run(store):
    return lambda command, *options: main([command, "--store", store.root, *options])


@pytest.fixture
def adopted(run, folder):
    run(
        "adopt",
        f"--raw={folder}/news_raw.parquet",
        f"--scores={folder}/news_scored.parquet",
    )


def read_exported_features(store):
    with open(store.features_csv) as file:
        _, *rows = csv.reader(file)
    return [
        (date.fromisoformat(day), int(count), *map(float, rest))
        for day, count, *rest in rows
    ]


def test_runs_stages_individually(run, store, folder, feeds, weights, caplog):
    run("ingest", *feeds)
    run("score", weights)
    run("features")
    run("coverage")
    assert_same_rows(
        read_exported_features(store), fetch_sql_rows(FEEDS_TO_DAILY_SENTIMENT, folder)
    )
    with open(store.coverage_csv) as file:
        assert file.readline() == "week_end,subset,label,n,bottom,top\n"
    for message in (
        "rows_read=500",
        "reddit_finance_sp500: ",
        "rows_to_score=",
        "sessions to",
    ):
        assert message in caplog.text


def test_appending_same_batch_is_idempotent(
    run, adopted, store, folder, feeds, weights
):
    for _ in range(2):
        run("run", "--append", *feeds, weights)
    assert_same_rows(
        read_exported_features(store), fetch_sql_rows(UPDATE_DAILY_SENTIMENT, folder)
    )


def test_study_options_propagate_to_every_stage(run, store, folder, feeds, weights):
    options = [
        "--first-day=2008-01-01",
        "--last-day=2026-03-31",
        "--max-text-chars=8000",
        "--publisher-keys",
        "source_domain,source_norm,publisher,publication,source,outlet,news_outlet",
        "--model=candidate",
        "--max-tokens=512",
        "--batch-size=128",
    ]
    run("run", *feeds, weights, *options)
    assert_same_rows(
        read_exported_features(store), fetch_sql_rows(RUN_CONFIGURED_STUDY, folder)
    )


def test_rejects_date_range_outside_calendar_coverage(
    run, store, folder, feeds, weights
):
    for closure_args in ([], [f"--closures={folder}/exchange_closures.parquet"]):
        with pytest.raises(ValueError, match="closures"):
            run("run", *feeds, weights, "--first-day=2001-01-01", *closure_args)
    assert not store.raw.commits()


def test_streaming(run, store, folder, weights):
    run("stream", f"--feed=all={folder}/feed_*.parquet", "--files-per-batch=2", weights)
    assert_same_rows(
        collect_rows(store.live_features.read()),
        fetch_sql_rows(FEEDS_TO_DAILY_SENTIMENT, folder),
    )


def test_maintenance_commands(run, adopted, store, feeds, weights, capsys):
    run("merge", *feeds)
    run("backfill", "--year=2020", *feeds)
    run("quarantine", *feeds)
    run("readmit")
    run("repair", weights)
    run("compact", "--year=2024")
    run("unused")
    assert store.scores.read().join(store.raw.read(), "raw_id", "left_anti").isEmpty()
    unused_paths = capsys.readouterr().out.splitlines()
    assert unused_paths and all(path.startswith(store.root) for path in unused_paths)


def test_feed_option_requires_name(run):
    with pytest.raises(SystemExit):
        run("ingest", "--feed", "nameless.parquet")
