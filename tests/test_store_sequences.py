"""Check random store command sequences on synthetic feeds against an in-memory reference model."""

import os
import random
from collections import Counter
from math import ceil

import pytest

from session_signals import schemas
from session_signals.operators.relevance import KeywordGate
from session_signals.plans.ingest import load_feeds, summarize_raw_table
from session_signals.plans.maintenance import backfill_year, compact_store, merge_feeds
from session_signals.plans.scoring import score_store
from session_signals.queries.ingest import ingest_by_volume
from session_signals.queries.ingest_sql import LOADED_ARTICLES_WITHOUT_IDS
from session_signals.queries.tables import Tables
from session_signals.sources.store import NewsStore
from tests.helpers import (
    CountingModel,
    assert_matches_sql,
    feed_row,
    collect_rows,
    write_parquet,
)

COMMANDS = ["reload", "append", "append", "merge", "backfill", "compact", "score"]


class ReferenceStore:
    """In-memory model of feed files, stored articles and the years ingested per file version."""

    def __init__(self):
        self.files = {}
        self.stored = Counter()
        self.taken = set()

    def rows(self):
        return [
            ((*version, row[1]), row)
            for version in self.files.items()
            for row in version[1]
        ]

    def reload(self):
        self.stored, self.taken = Counter(), set()
        self.append()

    def append(self):
        self.stored.update(
            row for ingest_key, row in self.rows() if ingest_key not in self.taken
        )
        self.taken.update(ingest_key for ingest_key, _ in self.rows())

    def merge(self):
        self.stored |= Counter(row for _, row in self.rows())
        self.taken.update(ingest_key for ingest_key, _ in self.rows())

    def backfill(self):
        self.stored = Counter(row for row in self.stored.elements() if row[1] != 2020)
        self.stored.update(row for _, row in self.rows() if row[1] == 2020)
        self.taken.update(
            ingest_key for ingest_key, row in self.rows() if row[1] == 2020
        )


@pytest.mark.parametrize("seed", range(3))
def test_store_matches_reference_model(spark, tmp_path, seed):
    rng = random.Random(seed)
    reference = ReferenceStore()
    feeds = {"forum": str(tmp_path / "feed")}
    jobs = {
        "reload": lambda store: load_feeds(store, feeds, rows_per_chunk=5),
        "append": lambda store: load_feeds(store, feeds, append=True, rows_per_chunk=5),
        "merge": lambda store: merge_feeds(store, feeds),
        "backfill": lambda store: backfill_year(store, feeds, 2020),
        "compact": compact_store,
        "score": lambda store: score_store(
            store, KeywordGate(), CountingModel(spark).model
        ),
    }
    for command in [*rng.sample(COMMANDS, len(COMMANDS)), "score"]:
        filename = rng.choice("abc")
        if filename not in reference.files or rng.random() < 0.5:
            reference.files[filename] = tuple(
                (rng.choice("xy"), rng.choice((2020, 2021))) for _ in "123"
            )
        rows = [
            feed_row(text, date=f"{year}-06-01")
            for text, year in reference.files[filename]
        ]
        path = write_parquet(tmp_path / "feed" / filename, rows, schemas.FEED)
        os.utime(path, (0, rng.randrange(10**9)))

        store = NewsStore(spark, str(tmp_path / "store"))
        jobs[command](store)
        getattr(reference, command, lambda: None)()
        stored_rows = collect_rows(store.raw.read(), "text", "event_time_utc", "raw_id")
        assert (
            Counter((text, time.year) for text, time, _ in stored_rows)
            == reference.stored
        ), command

    assert sorted(collect_rows(store.scores.read(), "raw_id")) == sorted(
        {row[2:] for row in stored_rows}
    )
    assert summarize_raw_table(store).first().row_count == len(stored_rows)


@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
def test_ingest_by_volume_preserves_articles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loaded_df = ingest_by_volume(spark, data_dir)
    assert_matches_sql(
        loaded_df.drop("commit_number"), LOADED_ARTICLES_WITHOUT_IDS, data_dir
    )
    rows_per_commit = dict(collect_rows(loaded_df.groupBy("commit_number").count()))
    max_rows_per_commit = ceil(Tables(spark, data_dir).delivered().count() / 4)
    assert sorted(rows_per_commit) == ([1, 2, 3, 4] if max_rows_per_commit else [])
    assert all(
        row_count <= max_rows_per_commit for row_count in rows_per_commit.values()
    )
