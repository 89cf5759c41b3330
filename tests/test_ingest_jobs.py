"""Test load, resume, reload, merge and backfill jobs on synthetic feed files."""

import logging
import os
import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from session_signals import schemas
from session_signals.config import Cleaning, StudyWindow
from session_signals.operators.feed_audits import subset_summary
from session_signals.operators.relevance import KeywordGate
from session_signals.plans import ingest, maintenance
from session_signals.plans.ingest import (
    LoadReport,
    load_feeds,
    is_load_pending,
    quarantine_feeds,
)
from session_signals.plans.maintenance import (
    backfill_year,
    compact_store,
    merge_feeds,
    reprocess_quarantined,
)
from session_signals.plans.scoring import score_store
from session_signals.schemas import LONG, STRING, schema
from session_signals.sources.store import NewsStore
from tests.helpers import (
    CountingModel,
    crash_before_commit,
    feed_row,
    raw_row,
    collect_rows,
    score_row,
    write_parquet,
)

TEXTS = ["a", "b", "c", "twin", "twin"]


@pytest.fixture
def feed_dir(tmp_path):
    folder = tmp_path / "feed"
    skipped_rows = [
        feed_row("no time", date="junk"),
        feed_row("too old", date="2001-01-01"),
    ]
    write_parquet(
        folder / "1.parquet",
        [feed_row("twin"), feed_row("twin"), *skipped_rows],
        schemas.FEED,
    )
    write_parquet(
        folder / "2 [100%] é.parquet",
        [feed_row("a", date="2020-05-04"), feed_row("b")],
        schemas.FEED,
    )
    write_parquet(folder / "day=3" / "3.parquet", [feed_row("c")], schemas.FEED)
    return folder


@pytest.fixture
def feeds(feed_dir):
    return {"forum": str(feed_dir)}


def stored(store):
    rows = collect_rows(store.raw.read(), "raw_id", "text")
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def texts(store):
    return sorted(stored(store).values())


def test_load_report_accounts_for_all_rows(store, feeds):
    assert load_feeds(store, feeds) == LoadReport(
        finished=True,
        rows_stored=5,
        rows_read=7,
        rows_inserted=5,
        skipped_invalid=1,
        skipped_outside=1,
    )
    assert texts(store) == TEXTS


def test_missing_column_is_read_as_empty(store, tmp_path):
    drifted_schema = schema(votes=LONG, text=STRING, date=STRING)
    path = write_parquet(
        tmp_path / "drifted.parquet", [(3, "a", "2024-01-02")], drifted_schema
    )
    load_feeds(store, {"drifted": path})
    assert collect_rows(store.raw.read(), "text", "extra_fields", "source") == [
        ("a", "", "unknown")
    ]


@pytest.mark.parametrize("commits_before_crash", [0, 1, 2])
def test_crash_between_write_and_commit_causes_no_data_loss_or_duplicates(
    spark, store, feeds, commits_before_crash
):
    with crash_before_commit(store.raw, after=commits_before_crash):
        load_feeds(store, feeds, files_per_chunk=1)
    committed = dict(
        collect_rows(store.raw.read_commits(store.raw.staged()), "raw_id", "text")
    )
    assert len(committed) == 2 * commits_before_crash

    reopened_store = NewsStore(spark, store.root)
    report = load_feeds(reopened_store, feeds, files_per_chunk=2)
    assert texts(reopened_store) == TEXTS
    assert committed.items() <= stored(reopened_store).items()
    assert report.rows_inserted == len(TEXTS) - len(committed)
    assert not is_load_pending(reopened_store.raw)


def test_checkpoint_with_missing_data_files_skips_no_rows(store, feeds):
    assert not load_feeds(store, feeds, files_per_chunk=1, max_chunks=2).finished
    shutil.rmtree(store.raw.data_folder)
    load_feeds(store, feeds)
    assert texts(store) == TEXTS


def test_load_restarts_when_committed_file_changes(store, feeds, feed_dir):
    load_feeds(store, feeds, files_per_chunk=1, max_chunks=1)
    write_parquet(feed_dir / "1.parquet", [feed_row("reissued")], schemas.FEED)
    load_feeds(store, feeds)
    assert texts(store) == ["a", "b", "c", "reissued"]


def test_load_restarts_when_window_changes(store, feeds):
    load_feeds(store, feeds, files_per_chunk=1, max_chunks=1)
    load_feeds(store, feeds, window=StudyWindow(date(2000, 1, 1), date(2025, 12, 31)))
    assert texts(store) == sorted([*TEXTS, "too old"])


def test_load_finishes_when_remaining_files_are_deleted(store, feeds, feed_dir):
    load_feeds(store, feeds, files_per_chunk=2, max_chunks=1)
    (feed_dir / "day=3" / "3.parquet").unlink()
    assert load_feeds(store, feeds).finished
    assert texts(store) == ["a", "b", "twin", "twin"] and not is_load_pending(store.raw)


def test_reload_preserves_ids_and_scores_of_unchanged_files_only(
    spark, store, feeds, feed_dir
):
    counting_model = CountingModel(spark)
    load_feeds(store, feeds)
    score_store(store, KeywordGate(), counting_model.model)
    unchanged = {
        raw_id: text for raw_id, text in stored(store).items() if text != "twin"
    }

    write_parquet(feed_dir / "0.parquet", [feed_row("new")], schemas.FEED)
    write_parquet(feed_dir / "1.parquet", [feed_row("reissued")], schemas.FEED)
    assert load_feeds(store, feeds).rows_stored == 5
    score_store(store, KeywordGate(), counting_model.model)

    assert unchanged.items() <= stored(store).items()
    scored_ids = [raw_id for (raw_id,) in collect_rows(store.scores.read(), "raw_id")]
    assert sorted(scored_ids) == sorted(stored(store))
    assert counting_model.texts == 5 + 2


def test_append_loads_each_file_once(store, feeds, feed_dir):
    load_feeds(store, feeds, append=True)
    assert load_feeds(store, feeds, append=True).rows_read == 0
    write_parquet(feed_dir / "4.parquet", [feed_row("twin")], schemas.FEED)
    assert load_feeds(store, feeds, append=True).rows_inserted == 1
    assert texts(store) == [*TEXTS, "twin"]


def test_load_from_empty_folder_raises_and_preserves_table(store, feeds, tmp_path):
    load_feeds(store, feeds)
    (tmp_path / "nothing").mkdir()
    with pytest.raises(FileNotFoundError):
        load_feeds(store, {"forum": str(tmp_path / "nothing")})
    assert texts(store) == TEXTS


@pytest.mark.parametrize("taken", [[0, 1, 2**32], [-(2**63), 0, 2**63 - 1]])
def test_new_ids_do_not_collide_with_imported_tables(store, feeds, tmp_path, taken):
    store.adopt(
        raw=write_parquet(
            tmp_path / "raw.parquet",
            [raw_row(n, "old") for n in taken[:-1]],
            schemas.RAW,
        ),
        scores=write_parquet(
            tmp_path / "scores.parquet", [score_row(taken[-1], 0.5)], schemas.SCORES
        ),
    )
    load_feeds(store, feeds, append=True)
    new_ids = {raw_id for raw_id, text in stored(store).items() if text != "old"}
    assert len(new_ids) == len(TEXTS) and new_ids.isdisjoint(taken)


def test_quarantine_is_idempotent(store, feeds):
    for _ in range(2):
        quarantine_feeds(store, feeds)
    rejected = collect_rows(store.quarantine.read(), "text", "reason")
    assert sorted(rejected) == [("no time", "bad_date"), ("too old", "before_window")]


def test_reprocessing_inserts_quarantined_rows_once(store, feeds, feed_dir):
    write_parquet(
        feed_dir / "4.parquet",
        [feed_row("pending", date_trading="pending")],
        schemas.FEED,
    )
    load_feeds(store, feeds)
    quarantine_feeds(store, feeds)
    reprocess_quarantined(store)
    assert texts(store) == sorted([*TEXTS, "pending"])
    reprocess_quarantined(store, StudyWindow(date(2000, 1, 1), date(2025, 12, 31)))
    assert texts(store) == sorted([*TEXTS, "pending", "too old"])


def test_compaction_reduces_file_count_and_preserves_rows_and_checkpoint(store, feeds):
    load_feeds(store, feeds, append=True, files_per_chunk=1)
    rows = stored(store)
    files = store.raw.read().inputFiles()
    compact_store(store, 2024)
    assert stored(store) == rows and len(store.raw.read().inputFiles()) < len(files)
    assert load_feeds(store, feeds, append=True).rows_read == 0


def test_merge_inserts_only_occurrences_beyond_stored_count(store, feeds, tmp_path):
    load_feeds(store, feeds)
    rows = [feed_row(" twin\n")] * 3 + [
        feed_row("c"),
        feed_row("c", publisher="Other"),
        feed_row("d"),
    ]
    redelivery = {
        "forum": write_parquet(tmp_path / "again.parquet", rows, schemas.FEED)
    }

    first = merge_feeds(store, redelivery)
    second = merge_feeds(store, redelivery)
    assert (first.rows_inserted, first.rows_already_held) == (3, 3)
    assert (second.rows_inserted, second.rows_already_held, second.commits) == (
        0,
        6,
        [],
    )
    assert texts(store) == sorted([*TEXTS, "twin", "c", "d"])


def test_merge_into_partially_loaded_table_raises(store, feeds):
    load_feeds(store, feeds, files_per_chunk=1, max_chunks=1)
    with pytest.raises(ValueError, match="finish the load first"):
        merge_feeds(store, feeds)


def test_backfill_overwrites_only_target_year_and_is_idempotent(
    spark, store, feeds, tmp_path
):
    load_feeds(store, feeds)
    score_store(store, KeywordGate(), CountingModel(spark).model)
    other_year_rows = {
        raw_id: text for raw_id, text in stored(store).items() if text != "a"
    }
    other_year_files = set(store.raw.read(years=[2024]).inputFiles())
    rows = [
        feed_row("reissued", date="2020-12-31T23:59:59Z"),
        feed_row("ignored", date="2021-01-01"),
    ]
    backfill_feeds = {
        "forum": write_parquet(tmp_path / "2020.parquet", rows, schemas.FEED)
    }

    for _ in range(2):
        backfill_year(store, backfill_feeds, 2020)
        assert texts(store) == ["b", "c", "reissued", "twin", "twin"]
    assert other_year_rows.items() <= stored(store).items()
    assert other_year_files <= set(store.raw.read().inputFiles())
    assert {
        raw_id for (raw_id,) in collect_rows(store.scores.read(), "raw_id")
    } == other_year_rows.keys()


def test_interrupted_reload_leaves_previous_version_readable(store, feeds, feed_dir):
    load_feeds(store, feeds)
    write_parquet(feed_dir / "0.parquet", [feed_row("new")], schemas.FEED)
    load_feeds(store, feeds, files_per_chunk=1, max_chunks=2)
    assert texts(store) == TEXTS and store.raw.unused_folders() == []
    load_feeds(store, feeds)
    assert texts(store) == sorted([*TEXTS, "new"])


@pytest.mark.parametrize("append", [False, True])
def test_load_resumes_mid_file(spark, store, tmp_path, caplog, append):
    rows = [feed_row(f"{n:02d}") for n in range(25)]
    large_feed = {"forum": write_parquet(tmp_path / "huge.parquet", rows, schemas.FEED)}
    with crash_before_commit(store.raw, after=1):
        load_feeds(store, large_feed, append, rows_per_chunk=10)
    with caplog.at_level(logging.INFO, "session_signals"):
        report = load_feeds(
            NewsStore(spark, store.root), large_feed, append, rows_per_chunk=10
        )
    assert report.rows_read == 15 and texts(store) == [text for _, text, _ in rows]
    assert [store.raw.read_commits([c]).count() for c in store.raw.commits()] == [
        10,
        10,
        5,
    ]
    assert (
        f"chunk 1 of 2: this load has stored {10 if append else 20} rows" in caplog.text
    )


def test_large_file_is_split_into_multiple_commits_by_default(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "ROWS_PER_CORE", 1)
    rows = [feed_row("same")] * 2 * spark.sparkContext.defaultParallelism
    load_feeds(
        store, {"forum": write_parquet(tmp_path / "huge.parquet", rows, schemas.FEED)}
    )
    assert len(store.raw.commits()) == 2 and len(stored(store)) == len(rows)


def test_feed_mtime_or_path_change_preserves_ids_and_scores(
    spark, store, feeds, feed_dir, tmp_path
):
    counting_model = CountingModel(spark)
    load_feeds(store, feeds)
    score_store(store, KeywordGate(), counting_model.model)
    before = stored(store)

    os.utime(feed_dir / "1.parquet", (1e9, 1e9))
    assert load_feeds(store, feeds, append=True).rows_read == 0
    copy_dir = shutil.copytree(
        feed_dir, tmp_path / "far" / "away", copy_function=shutil.copyfile
    )
    load_feeds(store, {"forum": f"{copy_dir}/*"})
    score_store(store, KeywordGate(), counting_model.model)
    assert stored(
        store
    ) == before and counting_model.texts == store.scores.read().count() == len(TEXTS)


def test_identical_files_at_different_paths_are_both_loaded(store, feeds, feed_dir):
    shutil.copytree(feed_dir / "day=3", feed_dir / "day=4")
    load_feeds(store, feeds)
    assert texts(store) == sorted([*TEXTS, "c"])


def test_append_after_merge_or_backfill_creates_no_duplicates(
    store, feeds, feed_dir, monkeypatch
):
    monkeypatch.setattr(maintenance, "FILES_PER_CHUNK", 2)
    backfill_year(store, feeds, 2020)
    assert texts(store) == ["a"]
    load_feeds(store, feeds, append=True)
    write_parquet(feed_dir / "again.parquet", [feed_row("b")], schemas.FEED)
    assert merge_feeds(store, {"forum": f"{feed_dir}/again*"}).rows_inserted == 0
    assert load_feeds(store, feeds, append=True).rows_read == 0
    assert texts(store) == TEXTS


def test_reprocessing_skips_rows_from_corrected_or_deleted_files(
    store, feeds, feed_dir
):
    for name in ("corrected", "withdrawn"):
        write_parquet(
            feed_dir / name, [feed_row(name, date_trading="junk")], schemas.FEED
        )
    quarantine_feeds(store, feeds)
    write_parquet(feed_dir / "corrected", [feed_row("corrected")], schemas.FEED)
    (feed_dir / "withdrawn").unlink()
    load_feeds(store, feeds)
    reprocess_quarantined(store)
    assert texts(store) == sorted([*TEXTS, "corrected"])


def test_backfill_from_empty_folder_raises_and_preserves_partition(
    store, feeds, tmp_path
):
    load_feeds(store, feeds)
    (tmp_path / "nothing").mkdir()
    with pytest.raises(FileNotFoundError):
        backfill_year(store, {"forum": str(tmp_path / "nothing")}, 2020)
    assert texts(store) == TEXTS


def test_backfill_does_not_rewrite_other_scores_and_keeps_summary_consistent(
    spark, store, feeds
):
    model = CountingModel(spark).model
    load_feeds(store, feeds)
    score_store(store, KeywordGate(), model)
    backfill_year(store, feeds, 2020)
    assert store.scores.read().count() == 4
    assert store.scores.read_commits(store.scores.commits()[-1:]).isEmpty()
    assert score_store(store, KeywordGate(), model).raw_rows == 1
    summary_df = load_feeds(store, feeds, append=True).summary
    assert collect_rows(summary_df)[1:] == collect_rows(
        subset_summary(store.raw.read())
    )


def test_replaced_score_files_are_no_longer_scanned(spark, store, feeds):
    load_feeds(store, feeds)
    score_store(store, KeywordGate(), CountingModel(spark).model)
    backfill_year(store, feeds, 2020)
    scores_df = store.scores.read()
    assert spark.read.parquet(*scores_df.inputFiles()).count() == scores_df.count() == 4
    assert [Path(folder).name for folder in store.scores.unused_folders()] == [
        "year=2020"
    ]


def test_empty_append_reports_all_subsets_without_scanning_raw_table(
    store, tmp_path, caplog
):
    rows = [feed_row("text", dataset=f"subset {n:03d}") for n in range(121)]
    multi_subset_feed = {
        "forum": write_parquet(tmp_path / "many.parquet", rows, schemas.FEED)
    }
    load_feeds(store, multi_subset_feed)
    with (
        caplog.at_level(logging.INFO, "session_signals"),
        mock.patch.object(store.raw, "_scan", side_effect=AssertionError),
    ):
        report = load_feeds(store, multi_subset_feed, append=True)
    assert (report.rows_stored, report.summary.count()) == (121, 122)
    assert "subset 120: 1 rows from 2024-01-02 to 2024-01-02 in 1 years" in caplog.text


def test_small_load_writes_one_file_per_year_partition(store, feeds):
    load_feeds(store, feeds)
    assert len(store.raw.read().inputFiles()) == 2


def test_max_text_length_and_source_keys_are_configurable(store, tmp_path):
    rows = [feed_row("abcdef", **{"site.name": "Blog"})]
    feeds = {"forum": write_parquet(tmp_path / "one.parquet", rows, schemas.FEED)}
    load_feeds(store, feeds, cleaning=Cleaning(3, ("site.name", "publisher")))
    assert collect_rows(store.raw.read(), "text", "source", "subset") == [
        ("abc", "Blog", "forum")
    ]


def test_compaction_preserves_checkpoints_and_deletes_only_current_run_folders(
    spark, store, feeds
):
    model = CountingModel(spark).model
    load_feeds(store, feeds, append=True, files_per_chunk=2, max_chunks=1)
    reopened_store = NewsStore(spark, store.root)
    load_feeds(reopened_store, feeds, append=True)
    score_store(reopened_store, KeywordGate(), model)
    prev_run_dir, current_run_dir = (
        Path(store.raw.data_folder, c.folder) for c in store.raw.commits()
    )
    rows = stored(store)
    scores = sorted(collect_rows(store.scores.read()))

    assert compact_store(reopened_store) == [str(prev_run_dir)]
    assert prev_run_dir.exists() and not current_run_dir.exists()
    assert (stored(store), sorted(collect_rows(store.scores.read()))) == (rows, scores)
    assert load_feeds(store, feeds, append=True).rows_read == 0
    assert score_store(store, KeywordGate(), model).raw_rows == 0


def test_load_report_counts_chunk_with_no_valid_rows(store, tmp_path):
    path = write_parquet(
        tmp_path / "junk.parquet", [feed_row("x", date="junk")], schemas.FEED
    )
    assert load_feeds(store, {"forum": path}) == LoadReport(
        True, 0, 1, 0, skipped_invalid=1
    )
