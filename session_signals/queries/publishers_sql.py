"""DuckDB reference SQL for ``queries.publishers``."""

from session_signals.queries.shared_sql import (
    IN_WINDOW,
    PUBLISHER_KEYS,
    RAW,
    SCORES,
    VALID_SCORE,
    Z_SCORES,
    daily_features,
    extract_string_field,
    with_metadata_fields,
)

_TIMESTAMPED_SCORES = (
    f"(SELECT *, {VALID_SCORE} AS score FROM {SCORES} WHERE event_time_utc IS NOT NULL)"
)

SOURCE_TONE_PROFILE = f"""
SELECT source, count(*) AS row_count, count(score) AS score_count,
    count(*) FILTER (score > 0) AS positive_count, count(*) FILTER (score < 0) AS negative_count,
    avg(score) AS score_mean, stddev_samp(score) AS score_std, median(score) AS score_median,
    count(DISTINCT score) < 2 AS is_silenced
FROM {_TIMESTAMPED_SCORES} GROUP BY source
"""

SOURCE_TONE_DRIFT = f"""
WITH years AS (
    SELECT source, year(event_time_utc)::INT AS event_year, count(*) AS score_count,
        avg(score) AS score_mean, avg(z) AS drift
    FROM {Z_SCORES} WHERE score IS NOT NULL GROUP BY ALL
)
SELECT own.source, own.event_year, own.score_count, own.score_mean,
    own.score_mean - earlier.score_mean AS yearly_change, own.drift
FROM years AS own LEFT JOIN years AS earlier
    ON earlier.source = own.source AND earlier.event_year = own.event_year - 1
"""

SOURCE_INFLUENCE = f"""
WITH sources AS (
    SELECT session, source, count(*) AS n, sum(z) AS z_sum,
        n / sum(n) OVER (PARTITION BY session) AS share,
        row_number() OVER (PARTITION BY session ORDER BY n DESC, source) = 1 AS is_top
    FROM {Z_SCORES} WHERE {IN_WINDOW} GROUP BY session, source
)
SELECT session, count(*) AS source_count, any_value(source) FILTER (is_top) AS top_source,
    max(share) AS top_share, sum(share * share) AS concentration,
    sum(z_sum) FILTER (NOT is_top) / sum(n) FILTER (NOT is_top) AS mean_without_top,
    avg(z_sum / n) AS balanced_mean
FROM sources GROUP BY session
"""

SESSION_SENTIMENT_UNCERTAINTY = f"""
WITH sources AS (
    SELECT session, sent_mean, count(*) AS n, sum(z - sent_mean) AS residual
    FROM (SELECT *, avg(z) OVER (PARTITION BY session) AS sent_mean FROM {Z_SCORES})
    WHERE {IN_WINDOW} GROUP BY session, sent_mean, source
)
SELECT session, sum(n)::BIGINT AS news_count, count(*) AS source_count, sent_mean,
    sqrt(sum(residual * residual) * count(*) / nullif(count(*) - 1, 0)) / sum(n) AS standard_error
FROM sources GROUP BY session, sent_mean
"""

SOURCE_ALIAS_GROUPS = f"""
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT raw_id, {extract_string_field("member")} AS name
    FROM (SELECT *, unnest({PUBLISHER_KEYS}) AS member FROM {with_metadata_fields("news_raw")})
    WHERE name IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT one.name, other.name AS neighbour FROM uses one JOIN uses other USING (raw_id)
), reach(name, reached) AS (
    SELECT name, neighbour FROM links
    UNION SELECT reach.name, neighbour FROM reach JOIN links ON links.name = reached
), counts AS (SELECT name, count(*) AS row_count FROM uses GROUP BY name)
SELECT own.name, own.row_count,
    first(other.name ORDER BY other.row_count DESC, other.name) AS canonical,
    count(*) AS group_size
FROM counts own JOIN reach USING (name) JOIN counts other ON other.name = reached
GROUP BY own.name, own.row_count
"""

CANONICAL_SOURCE_SENTIMENT = daily_features(f"""(
    SELECT event_time_utc, coalesce(canonical, source) AS source, sentiment_score
    FROM {SCORES} LEFT JOIN ({SOURCE_ALIAS_GROUPS}) ON name = source
)""")

EXACT_DISTINCT_SOURCES = f"""
SELECT subset, period, count(*) AS row_count, count(DISTINCT source) AS sources
FROM (
    SELECT *, unnest([strftime(event_time_utc, '%Y-%m'), strftime(event_time_utc, '%Y'), 'all'])
        AS period
    FROM {RAW} WHERE event_time_utc IS NOT NULL
)
GROUP BY ALL
"""
