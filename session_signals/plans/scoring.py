"""Jobs that score the relevant articles that have no score yet."""

import logging
import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from session_signals import schemas
from session_signals.models.catalog import Model
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.scoring import (
    ARTICLE_COLUMNS,
    backlog_count_aggs,
    build_score_rows,
    filter_scores_by_id_range,
    scoring_status,
)
from session_signals.operators.skew import join_by_id
from session_signals.plans.counts import ObservedCounts
from session_signals.sources.files import Files
from session_signals.sources.parquet_table import Commit, ParquetTable
from session_signals.sources.scratch import materialize, get_scratch_root
from session_signals.sources.store import NewsStore

log = logging.getLogger(__name__)

MODEL_SCORES_SCHEMA = schemas.schema(schemas.SCORES, model=schemas.STRING)


@dataclass(frozen=True)
class ScoringReport:
    """Backlog counts, keyword filter counts and commits for one scoring run."""

    finished: bool
    already_scored: int
    total_when_done: int
    commits: list[Commit] = field(repr=False)
    raw_rows: int = 0
    rows_to_score: int = 0
    gated_total: int = 0
    gated_relevant: int = 0
    gated_kept: int = 0


def append_scores(
    articles_df: DataFrame, scores_table: ParquetTable, model: Model
) -> Commit:
    """Classify the articles and commit their scores. Raise if the table has another model's."""
    require_same_model(scores_table, model)
    scores_df = build_score_rows(articles_df, model.load()).withColumn(
        "model", lit(model.name)
    )
    return scores_table.append(scores_df, model=model.name)


def require_same_model(scores_table: ParquetTable, model: Model) -> None:
    """Raise if the table has scores from another model, since models use different scales."""
    existing_model = scores_table.last_noted("model")
    if existing_model not in (None, model.name):
        raise ValueError(
            f"{scores_table.root} holds scores of model {existing_model}; use a new table for {model.name}"
        )


def score_store(
    store: NewsStore, keyword_filter: KeywordGate, model: Model
) -> ScoringReport:
    """Run ``score_backlog`` incrementally, so that cost scales with new data and not table size.

    A completed run checkpoints the last raw commit it processed, and the next run starts there.
    After a reload, a keyword filter change or a deletion of scores, all articles are rescanned.
    """
    pending_commits = store.unexamined(keyword_filter.digest)
    report = score_backlog(
        store.raw.read_commits(pending_commits), store.scores, keyword_filter, model
    )
    if pending_commits:
        store.mark_examined(keyword_filter.digest, pending_commits[-1].folder)
    return report


def score_backlog(
    raw_df: DataFrame,
    scores_table: ParquetTable,
    keyword_filter: KeywordGate,
    model: Model,
    min_chunks: int = 1,
    max_chunks: int | None = None,
    ids_may_repeat: bool = False,
) -> ScoringReport:
    """Log the backlog size, then append a score for every relevant article that has none.

    The keyword filter runs once, and only the pending articles' text is shuffled, once. Scores are
    committed in chunks sized to take the whole cluster a few minutes. The committed scores act as
    the checkpoint, so after an interruption, or after reaching ``max_chunks``, repeating the call
    resumes with the remaining articles. An empty backlog loads no model and writes nothing.
    """
    require_same_model(scores_table, model)
    scores_df = scores_table.read()
    has_scores = scores_table.last_folder() is not None
    scores_in_range_df = (
        filter_scores_by_id_range(raw_df, scores_df) if has_scores else scores_df
    )
    status = ObservedCounts(
        scoring_status(raw_df, scores_in_range_df, keyword_filter), backlog_count_aggs()
    )
    pending_ids_df = materialize(status.rows.where("is_waiting").select("raw_id"))
    if ids_may_repeat:
        pending_ids_df = materialize(pending_ids_df.distinct())
    pending_count = pending_ids_df.count()
    already_scored = scores_df.count() if has_scores else 0
    report = ScoringReport(
        True, already_scored, already_scored + pending_count, [], **status.result()
    )
    log.info(
        "backlog: raw_rows=%(raw_rows)d rows_to_score=%(rows_to_score)d "
        "already_scored=%(already_scored)d total_when_done=%(total_when_done)d; "
        "the gate leaves %(gated_kept)d of %(gated_total)d gated articles to score",
        vars(report),
    )
    if not pending_count:
        return report

    num_tasks = raw_df.sparkSession.sparkContext.defaultParallelism
    chunk_count = max(
        min_chunks, math.ceil(pending_count / (num_tasks * model.rows_per_task))
    )
    backlog_df = join_by_id(
        raw_df.select(*ARTICLE_COLUMNS), pending_ids_df, chunk_count * num_tasks
    )
    if ids_may_repeat:
        backlog_df = backlog_df.dropDuplicates(["raw_id"])
    with _stage_chunks(backlog_df, chunk_count) as chunks:
        start_time = time.monotonic()
        for chunk_num, read_chunk in enumerate(chunks[:max_chunks], start=1):
            report.commits.append(append_scores(read_chunk(), scores_table, model))
            minutes_left = (
                (time.monotonic() - start_time)
                / chunk_num
                * (len(chunks) - chunk_num)
                / 60
            )
            log.info(
                "committed chunk %d of %d, %.0f min left",
                chunk_num,
                len(chunks),
                minutes_left,
            )
    return replace(report, finished=len(report.commits) == len(chunks))


@contextmanager
def _stage_chunks(
    rows: DataFrame, chunk_count: int
) -> Iterator[list[Callable[[], DataFrame]]]:
    """Yield a reader for each chunk. Multiple chunks are first staged as one file per task."""
    if chunk_count == 1:
        yield [lambda: rows]
        return
    spark = rows.sparkSession
    files = Files(spark)
    with files.temporary_folder(get_scratch_root(spark)) as temp_dir:
        staging_dir = f"{temp_dir}/backlog"
        rows.write.parquet(staging_dir)
        part_files = [f"{staging_dir}/{name}" for name in files.names(staging_dir)]
        read_parquet = spark.read.schema(rows.schema).parquet
        offsets = range(min(chunk_count, len(part_files)))
        yield [
            partial(read_parquet, *part_files[offset::chunk_count])
            for offset in offsets
        ]
