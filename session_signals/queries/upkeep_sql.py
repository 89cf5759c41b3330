"""DuckDB reference queries for ``queries.upkeep``, excluding newly generated ids."""

from session_signals.queries.shared_sql import (
    ARTICLES,
    FEEDS,
    IS_RELEVANT,
    IS_UNSCORED,
    RAW,
    RELEVANT,
    SCORES,
    select_accepted_articles,
    classify_articles,
    daily_features,
)

_RELEVANT_FEED_ARTICLES = f"(SELECT * FROM {ARTICLES} WHERE {IS_RELEVANT})"

_PENDING_ARTICLES = f"""(
    SELECT event_time_utc, source, text FROM {_RELEVANT_FEED_ARTICLES}
    UNION ALL SELECT event_time_utc, source, text FROM {RELEVANT} WHERE {IS_UNSCORED}
)"""

_OLD_AND_NEW_SCORES = f"""(
    SELECT event_time_utc, source, sentiment_score FROM {SCORES}
    UNION ALL SELECT event_time_utc, source, sentiment_score FROM {classify_articles(_PENDING_ARTICLES)}
)"""

_IS_STALE = """(stored.event_time_utc IS DISTINCT FROM article.event_time_utc
    OR stored.source <> article.source OR stored.subset <> article.subset)"""

_HAS_NO_SCORE = "(stored.sentiment_score IS NULL OR isnan(stored.sentiment_score))"

FEEDS_TO_DAILY_SENTIMENT = daily_features(classify_articles(_RELEVANT_FEED_ARTICLES))

_DOMAIN_FIRST_PUBLISHER_KEYS = """['source_domain', 'source_norm', 'publisher', 'publication', 'source', 'outlet',
    'news_outlet']"""
_LONG_STUDY_ARTICLES = f"(FROM {select_accepted_articles(FEEDS, 8000, _DOMAIN_FIRST_PUBLISHER_KEYS)} WHERE {IS_RELEVANT})"

RUN_CONFIGURED_STUDY = (
    daily_features(classify_articles(_LONG_STUDY_ARTICLES, "candidate", 512))
    .replace("2010-01-01", "2008-01-01")
    .replace("2025-12-31", "2026-03-31")
)

UPDATE_DAILY_SENTIMENT = daily_features(_OLD_AND_NEW_SCORES)

MERGED_ARTICLES_WITHOUT_IDS = f"""
WITH delivered AS (
    SELECT *, row_number() OVER (PARTITION BY date_utc, text, extra_fields) AS copy FROM {ARTICLES}
)
SELECT * EXCLUDE (feed, copy) FROM delivered WHERE copy > (
    SELECT count(*) FROM news_raw AS stored
    WHERE stored.date_utc IS NOT DISTINCT FROM delivered.date_utc
      AND coalesce(stored.text, '') = delivered.text
      AND stored.extra_fields IS NOT DISTINCT FROM delivered.extra_fields
)
"""

RELOADED_SCORES_WITHOUT_IDS = f"""
SELECT event_time_utc, text, source, subset, sentiment_label, sentiment_score,
    if(feed = 'feed_headlines', 2, 1) AS scored_in
FROM {classify_articles(_RELEVANT_FEED_ARTICLES)}
"""

BACKFILLED_ARTICLES_WITHOUT_IDS = f"""
SELECT event_time_utc, text, source, subset, false AS is_new, NOT ({IS_UNSCORED}) AS has_score
FROM {RAW} WHERE year(event_time_utc) IS DISTINCT FROM 2020
UNION ALL SELECT event_time_utc, text, source, subset, true, false
FROM {ARTICLES} WHERE year(event_time_utc) = 2020
"""

SCORE_LINK_AUDIT = f"""
SELECT * FROM (
    SELECT stored.raw_id, stored.source, stored.subset, CASE
        WHEN article.raw_id IS NULL THEN 'orphan'
        WHEN {_IS_STALE} THEN 'stale'
        WHEN NOT relevant THEN 'irrelevant'
        WHEN {_HAS_NO_SCORE} THEN 'no_score' END AS problem
    FROM {SCORES} AS stored
    LEFT JOIN (SELECT *, {IS_RELEVANT} AS relevant FROM {RAW}) AS article USING (raw_id)
) WHERE problem IS NOT NULL
"""

REPAIR_SCORE_STORE = f"""
SELECT raw_id, event_time_utc, source, subset,
    if(action = 'kept', stored_label, sentiment_label) AS sentiment_label,
    if(action = 'kept', stored_score, sentiment_score) AS sentiment_score, action
FROM (
    SELECT article.*, stored.sentiment_label AS stored_label,
        stored.sentiment_score AS stored_score,
        CASE WHEN stored.raw_id IS NULL THEN 'inserted'
            WHEN {_IS_STALE} OR {_HAS_NO_SCORE} THEN 'updated' ELSE 'kept' END AS action
    FROM {classify_articles(RELEVANT)} AS article LEFT JOIN {SCORES} AS stored USING (raw_id)
)
"""

UPSERT_DAILY_SENTIMENT = f"""
SELECT latest.*, earlier.news_count AS previous_count, earlier.sent_mean AS previous_mean
FROM ({daily_features(SCORES)}) AS latest
LEFT JOIN ({daily_features(f"(FROM {SCORES} WHERE event_time_utc < '2025-01-01')")}) AS earlier
USING (session)
"""
