"""DuckDB reference SQL for ``queries.relevance``."""

from session_signals.queries.shared_sql import HAS_KEYWORD, NYT_SUBSET, RELEVANT

_KEYWORD_MATCHES = f"""(
    SELECT raw_id, keyword, count(*) OVER (PARTITION BY raw_id) AS keywords_found,
        regexp_matches(lower(text), '(^|[^a-z0-9])' || regexp_escape(keyword)) AS starts_word
    FROM news_raw JOIN gate_keywords ON contains(lower(text), keyword)
    WHERE subset = {NYT_SUBSET}
)"""

RELEVANT_ARTICLES = (
    f"SELECT raw_id, event_time_utc, source, subset, text FROM {RELEVANT}"
)

KEYWORD_HITS = f"""
SELECT keyword, count(raw_id) AS hit_count, count(*) FILTER (keywords_found = 1) AS sole_count,
    count(*) FILTER (NOT starts_word) AS inside_count
FROM gate_keywords LEFT JOIN {_KEYWORD_MATCHES} USING (keyword) GROUP BY keyword
"""

KEYWORD_CANDIDATES = f"""
WITH tokens AS (
    SELECT raw_id, kept, lower(unnest(regexp_extract_all(text, '[A-Za-z]{{3,}}'))) AS token
    FROM (SELECT *, {HAS_KEYWORD} AS kept FROM news_raw WHERE subset = {NYT_SUBSET})
), counts AS (
    SELECT token, count(DISTINCT raw_id) FILTER (kept) AS kept_count,
        count(DISTINCT raw_id) FILTER (NOT kept) AS dropped_count,
        kept_count / (kept_count + dropped_count) AS kept_share
    FROM tokens GROUP BY token
)
SELECT token, row_number() OVER (ORDER BY kept_share DESC, kept_count DESC, token)::INT AS position,
    kept_count, dropped_count, kept_share
FROM counts WHERE kept_count >= 5 AND dropped_count >= 1 QUALIFY position <= 100
"""

GATE_ACCURACY = f"""
WITH judged AS (
    SELECT is_finance, raw_id IN (SELECT raw_id FROM {_KEYWORD_MATCHES}) AS anywhere,
        raw_id IN (SELECT raw_id FROM {_KEYWORD_MATCHES} WHERE starts_word) AS at_word_start
    FROM news_raw JOIN reviewed_labels USING (raw_id) WHERE subset = {NYT_SUBSET}
), decided AS (
    SELECT rule, is_finance, if(rule = 'substring', anywhere, at_word_start) AS kept
    FROM (VALUES ('substring'), ('word_start')) AS rules(rule) LEFT JOIN judged ON true
)
SELECT rule, count(*) FILTER (kept AND is_finance) AS kept_finance,
    count(*) FILTER (kept AND NOT is_finance) AS kept_other,
    count(*) FILTER (NOT kept AND is_finance) AS dropped_finance,
    count(*) FILTER (NOT kept AND NOT is_finance) AS dropped_other,
    kept_finance / nullif(kept_finance + kept_other, 0) AS gate_precision,
    kept_finance / nullif(kept_finance + dropped_finance, 0) AS gate_recall
FROM decided GROUP BY rule
"""
