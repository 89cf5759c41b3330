"""DuckDB reference SQL for ``queries.ingest``."""

from session_signals.queries.shared_sql import (
    ARTICLES,
    FEEDS,
    RAW,
    SESSIONS,
    cutoff_day,
    parse_timestamp,
    parse_feed_rows,
    with_metadata_fields,
)

_RESOLVED_FEEDS = parse_feed_rows(FEEDS)
_DATE_RANGE = "min(event_time_utc)::DATE AS earliest_date, max(event_time_utc)::DATE AS latest_date"

LOADED_ARTICLES_WITHOUT_IDS = f"SELECT * EXCLUDE (feed) FROM {ARTICLES}"

INGEST_RELOAD = f"""
SELECT subset, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
    earliest_date, latest_date
FROM (SELECT subset, count(*) AS rows_before FROM news_raw GROUP BY subset)
FULL JOIN (SELECT subset, count(*) AS rows_after, {_DATE_RANGE} FROM {ARTICLES} GROUP BY subset)
USING (subset)
"""

QUARANTINE_REJECTED_ROWS = f"""
SELECT feed, date, text, extra_fields, CASE
    WHEN event_time_utc < '2010-01-01' THEN 'before_window'
    WHEN event_time_utc IS NOT NULL THEN 'after_window'
    WHEN time_field = 'date_trading' THEN 'bad_date_trading'
    WHEN date IS NULL OR date = '' THEN 'missing_date'
    ELSE 'bad_date' END AS reason
FROM {_RESOLVED_FEEDS} WHERE status <> 'accepted'
"""

READMIT_QUARANTINED_ROWS = f"""
SELECT published AS event_time_utc, date AS date_utc, left(clean_text, 4000) AS text, source, subset
FROM (SELECT *, {parse_timestamp("date")} AS published FROM {_RESOLVED_FEEDS})
WHERE status = 'invalid_time' AND published BETWEEN '2010-01-01' AND '2025-12-31 23:59:59'
"""

FEED_ROW_COUNTS = f"""
SELECT 'feed_headlines' AS feed, count(*) AS row_count FROM feed_headlines
UNION ALL SELECT 'feed_newspaper', count(*) FROM feed_newspaper
UNION ALL SELECT 'feed_forum', count(*) FROM feed_forum
UNION ALL SELECT 'total', count(*) FROM {FEEDS}
"""

RESOLVE_EVENT_TIMES = (
    f"SELECT feed, date, time_field, event_time_utc, status FROM {_RESOLVED_FEEDS}"
)

RESOLVE_SOURCES = f"""
SELECT feed, subset, source, source_key, count(*) AS row_count FROM {_RESOLVED_FEEDS} GROUP BY ALL
"""

NORMALIZE_TEXTS = f"""
SELECT feed, date, left(clean_text, 4000) AS text, length(clean_text) AS clean_length,
    length(clean_text) > 4000 AS truncated
FROM {_RESOLVED_FEEDS}
"""

METADATA_KEY_PROFILE = f"""
WITH described AS (FROM {with_metadata_fields(FEEDS)}), found AS (
    SELECT feed, member, CASE types[list_position(members, member)]
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
    FROM (SELECT *, unnest(list_distinct(members)) AS member FROM described)
    UNION ALL SELECT feed, '', 'unreadable' FROM described WHERE document IS NULL
)
SELECT feed, member, json_type, count(*) AS row_count, count(*) / any_value(feed_rows) AS share
FROM found JOIN (SELECT feed, count(*) AS feed_rows FROM described GROUP BY feed) USING (feed)
GROUP BY feed, member, json_type
"""

INGEST_AUDIT = f"""
SELECT count(*) AS rows_read,
    count(*) FILTER (status = 'accepted') AS rows_inserted,
    count(*) FILTER (status = 'invalid_time') AS skipped_invalid,
    count(*) FILTER (status = 'outside_window') AS skipped_outside,
    count(*) FILTER (status <> 'accepted') AS rows_skipped,
    (SELECT count(*) FROM news_raw) AS already_stored,
    (SELECT count(*) FROM news_raw) + count(*) FILTER (status = 'accepted') AS total_stored
FROM {_RESOLVED_FEEDS}
"""

SUBSET_SUMMARY = f"""
SELECT subset, count(*) AS row_count, {_DATE_RANGE},
    count(DISTINCT year(event_time_utc)) AS num_years
FROM {RAW} GROUP BY subset ORDER BY subset
"""

CORPUS_SUMMARY = f"SELECT count(*) AS row_count, {_DATE_RANGE} FROM {RAW}"

TRADING_DATE_SHIFTS = f"""
WITH days AS (
    SELECT subset, {cutoff_day("event_time_utc")} AS event_day,
        {cutoff_day("published")} AS published_day
    FROM (SELECT *, {parse_timestamp("date_utc")} AS published FROM {RAW})
    WHERE event_time_utc IS NOT NULL AND published IS NOT NULL
)
SELECT subset, (counted.session_number - allowed.session_number)::INT AS shift,
    count(*) AS row_count
FROM days
ASOF JOIN {SESSIONS} AS counted ON event_day <= counted.session
ASOF JOIN {SESSIONS} AS allowed ON published_day <= allowed.session
GROUP BY ALL
"""
