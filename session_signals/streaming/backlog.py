"""Track the scoring backlog by matching the article stream against the score stream.

A score can arrive arbitrarily long before or after its article, so a stream-stream join could never
evict state. Instead, keyed state holds an ID only while it is unmatched. Each micro-batch touches
only the ID ranges it has rows for and emits count deltas.
"""

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    shiftright,
    trunc,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from session_signals.functions.times import utc_date
from session_signals.operators.normalization import drop_null_event_times
from session_signals.operators.relevance import KeywordGate
from session_signals.schemas import DATE, LONG, STRING, schema
from session_signals.sources.parquet_table import ParquetTable
from session_signals.streaming.runner import publish_changes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LIVE_BACKLOG = schema(
    subset=STRING,
    month_start=DATE,
    relevant_count=LONG,
    scored_count=LONG,
    waiting_count=LONG,
)

# Each key covers 4,096 consecutive IDs, which bounds its state. A null subset marks a score event.
_ID_BITS_PER_KEY = 12
_UNMATCHED_STATE_SCHEMA = "raw_id array<long>, subset array<string>, month array<int>"
_COUNT_DELTA_SCHEMA = "subset string, month int, relevant_count long, scored_count long"
_EVENT_COLUMNS = ["raw_id", "subset", "month"]


def _match_articles_to_scores(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Match a key's new and buffered events, keep unmatched ones in state and emit count deltas."""
    events = [batch[_EVENT_COLUMNS].assign(relevant_count=1) for batch in batches]
    if state.exists:
        events.append(
            pd.DataFrame(dict(zip(_EVENT_COLUMNS, state.get))).assign(relevant_count=0)
        )
    events = pd.concat(events, ignore_index=True)
    is_score = events.subset.isna()
    score_ids = events.raw_id[is_score]
    article_ids = events.raw_id[~is_score]
    is_matched = events.raw_id.isin(score_ids) & events.raw_id.isin(article_ids)

    if is_matched.all():
        state.remove()
    else:
        state.update(
            tuple(events[name][~is_matched].tolist() for name in _EVENT_COLUMNS)
        )
    article_events = events.assign(scored_count=is_matched)[~is_score].drop(
        columns="raw_id"
    )
    if len(article_events):
        yield article_events.groupby(["subset", "month"], as_index=False).sum()


def backlog_stream(
    articles_df: DataFrame,
    scores_df: DataFrame,
    output_table: ParquetTable,
    keyword_filter: KeywordGate,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``LIVE_BACKLOG``: relevant, scored and waiting counts per subset and UTC month.

    IDs must be unique within each input stream.
    """
    month = unix_date(trunc(utc_date("event_time_utc"), "month")).alias("month")
    deltas_df = (
        drop_null_event_times(articles_df)
        .where(keyword_filter.passes())
        .select("raw_id", "subset", month)
        .union(scores_df.select("raw_id", lit(None), lit(0)))
        .withColumn("key", shiftright("raw_id", _ID_BITS_PER_KEY))
        .groupBy("key")
        .applyInPandasWithState(
            _match_articles_to_scores,
            _COUNT_DELTA_SCHEMA,
            _UNMATCHED_STATE_SCHEMA,
            "update",
            "NoTimeout",
        )
    )

    def update_totals(
        batch_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> None:
        totals_df = (
            batch_df.withColumn("month_start", date_from_unix_date("month"))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy("subset", "month_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("relevant_count", "scored_count")
                ]
            )
            .withColumn("waiting_count", col("relevant_count") - col("scored_count"))
        )
        output_table.replace(totals_df, batch=batch_id)

    return publish_changes("backlog", deltas_df, output_table, update_totals, interval)
