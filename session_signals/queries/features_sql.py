"""DuckDB reference SQL for ``queries.features``."""

from session_signals.queries.shared_sql import (
    IN_WINDOW,
    RAW,
    RELEVANT,
    SCORES,
    SESSIONS,
    TICKERS,
    Z_SCORE_AGGREGATES,
    Z_SCORES,
    classify_articles,
    cutoff_day,
    daily_features,
    to_exchange_time,
    parse_timestamp,
    with_session,
    with_z_score,
)

_SCORES_WITH_SESSION = with_session(SCORES)
_TEXTS = "(SELECT raw_id, text FROM news_raw)"

BUILD_DAILY_SENTIMENT = daily_features(SCORES)

TRADING_CALENDAR = f"""
SELECT day, day = session AS is_session, session
FROM (
    SELECT moment::DATE AS day
    FROM generate_series(DATE '2010-01-01', DATE '2026-01-14', INTERVAL 1 DAY) AS days(moment)
) ASOF JOIN {SESSIONS} ON day <= session
"""

ASSIGN_SESSIONS = f"SELECT raw_id, cutoff_day, session FROM {_SCORES_WITH_SESSION}"

SOURCE_ZSCORES = f"SELECT raw_id, source, z AS sent_z FROM {Z_SCORES}"

DENSE_DAILY_SENTIMENT = f"""
SELECT session, coalesce(news_count, 0) AS news_count, coalesce(sent_mean, 0) AS sent_mean,
    coalesce(sent_std, 0) AS sent_std, coalesce(sent_sum, 0) AS sent_sum,
    (session_number - max(if(news_count > 0, session_number, NULL)) OVER (ORDER BY session))::INT
        AS sessions_since_news
FROM {SESSIONS} LEFT JOIN ({BUILD_DAILY_SENTIMENT}) USING (session) WHERE {IN_WINDOW}
"""

ROLLING_SENTIMENT = f"""
SELECT session, sent_mean, lag(sent_mean) OVER so_far AS previous_mean,
    coalesce(sum(sent_sum) OVER last_5 / nullif(sum(news_count) OVER last_5, 0), 0) AS mean_5,
    coalesce(sum(sent_sum) OVER last_21 / nullif(sum(news_count) OVER last_21, 0), 0) AS mean_21,
    0.1 * pow(0.9, step) * sum(sent_mean / pow(0.9, step)) OVER so_far AS decayed_mean
FROM (SELECT *, row_number() OVER (ORDER BY session) AS step FROM ({DENSE_DAILY_SENTIMENT}))
WINDOW so_far AS (ORDER BY session), last_5 AS (ORDER BY session ROWS 4 PRECEDING),
    last_21 AS (ORDER BY session ROWS 20 PRECEDING)
"""

TRAILING_DAY_SENTIMENT = f"""
SELECT raw_id, count(*) OVER last_day AS window_count, avg(z) OVER last_day AS window_mean
FROM {Z_SCORES}
WINDOW last_day AS (ORDER BY epoch_us(event_time_utc) RANGE 86399999999 PRECEDING)
"""

POINT_IN_TIME_SENTIMENT = f"""
SELECT session, {Z_SCORE_AGGREGATES} FROM {with_z_score(_SCORES_WITH_SESSION, order="ORDER BY session")}
WHERE {IN_WINDOW} GROUP BY session
"""

FROZEN_BASELINE_SENTIMENT = f"""
SELECT session, if(session <= '2021-12-31', 'train', 'test') AS split, {Z_SCORE_AGGREGATES}
FROM {with_z_score(_SCORES_WITH_SESSION, baseline="if(session <= '2021-12-31', score, NULL)")}
WHERE {IN_WINDOW} GROUP BY session
"""

CUTOFF_SWEEP_SENTIMENT = f"""
WITH cutoffs AS (
    SELECT z, event_time_utc, unnest(['open', 'afternoon', 'close', 'actual_close']) AS rule,
        unnest([TIME '09:30:00', TIME '15:30:00', TIME '16:00:00',
            if(NOT full_day, TIME '13:00:00', TIME '16:00:00')]) AS cutoff
    FROM {Z_SCORES}
    LEFT JOIN exchange_closures ON closure_date = {to_exchange_time("event_time_utc")}::DATE
)
SELECT rule, session, {Z_SCORE_AGGREGATES}
FROM (SELECT *, {cutoff_day("event_time_utc", "cutoff")} AS day FROM cutoffs)
ASOF JOIN {SESSIONS} ON day <= session
WHERE {IN_WINDOW} GROUP BY rule, session
"""

SUBSET_DAILY_SENTIMENT = f"""
SELECT session, subset, {Z_SCORE_AGGREGATES},
    count(*) FILTER (score > 0) AS positive_count, count(*) FILTER (score < 0) AS negative_count
FROM {Z_SCORES} WHERE {IN_WINDOW} GROUP BY session, subset
"""

MARKET_PHASE_SENTIMENT = f"""
SELECT session, CASE
    WHEN event_time_utc::TIME = '00:00:00' THEN 'date_only'
    WHEN isodow(wall_clock) > 5 OR full_day THEN 'closed_day'
    WHEN wall_clock::TIME < '09:30:00' THEN 'before_open'
    WHEN hour(wall_clock) < if(NOT full_day, 13, 16) THEN 'trading_hours'
    ELSE 'after_close' END AS phase, {Z_SCORE_AGGREGATES}
FROM (SELECT *, {to_exchange_time("event_time_utc")} AS wall_clock FROM {Z_SCORES})
LEFT JOIN exchange_closures ON closure_date = wall_clock::DATE
WHERE {IN_WINDOW} GROUP BY session, phase
"""

FEED_ABLATION_SENTIMENT = " UNION ALL ".join(
    f"""SELECT '{subset}' AS left_out, *
    FROM ({daily_features(f"(FROM {SCORES} WHERE subset <> '{subset}')")})"""
    for subset in (
        "sp500_daily_headlines",
        "nyt_articles_2000_present",
        "reddit_finance_sp500",
    )
)

PERIOD_SENTIMENT = f"""
SELECT grain, date_trunc(grain, session)::DATE AS period_start, {Z_SCORE_AGGREGATES}
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM {Z_SCORES})
WHERE {IN_WINDOW} GROUP BY grain, period_start
"""

TICKER_DAILY_SENTIMENT = f"""
SELECT ticker, session, {Z_SCORE_AGGREGATES} FROM {Z_SCORES} JOIN {TICKERS} USING (raw_id)
WHERE {IN_WINDOW} GROUP BY ticker, session
"""

TICKER_SENTIMENT_SHOCKS = f"""
WITH daily AS MATERIALIZED (FROM ({TICKER_DAILY_SENTIMENT}) JOIN {SESSIONS} USING (session))
SELECT own.ticker, own.session, own.news_count, own.sent_mean,
    sum(earlier.news_count)::BIGINT AS usual_count,
    sum(earlier.sent_sum) / usual_count AS usual_mean,
    (own.sent_mean - usual_mean) / sqrt(1 / own.news_count + 1 / usual_count) AS surprise
FROM daily AS own JOIN daily AS earlier ON earlier.ticker = own.ticker
    AND earlier.session_number BETWEEN own.session_number - 63 AND own.session_number - 1
GROUP BY own.ticker, own.session, own.news_count, own.sent_mean HAVING usual_count >= 10
"""

KEYWORD_MONTHLY_SENTIMENT = f"""
SELECT keyword, date_trunc('month', session)::DATE AS month_start, {Z_SCORE_AGGREGATES}
FROM {Z_SCORES} JOIN {_TEXTS} USING (raw_id) JOIN gate_keywords ON contains(lower(text), keyword)
WHERE {IN_WINDOW} GROUP BY keyword, month_start
"""

REPEAT_FREE_SENTIMENT = f"""
WITH marked AS (
    SELECT *, coalesce(text, '') = ''
        OR raw_id = min(raw_id) OVER (PARTITION BY source, session, text) AS kept,
        count(*) OVER (PARTITION BY session) AS session_rows
    FROM {_SCORES_WITH_SESSION} LEFT JOIN {_TEXTS} USING (raw_id)
)
SELECT session, {Z_SCORE_AGGREGATES}, any_value(session_rows) - count(*) AS removed_count
FROM {with_z_score("(FROM marked WHERE kept)")} WHERE {IN_WINDOW} GROUP BY session
"""

STALE_NEWS_SENTIMENT = f"""
SELECT session, count(*) FILTER (NOT stale) AS fresh_count, avg(z) FILTER (NOT stale) AS fresh_mean,
    count(*) FILTER (stale) AS stale_count, avg(z) FILTER (stale) AS stale_mean
FROM (
    SELECT *, coalesce(text, '') <> '' AND session > min(session) OVER (PARTITION BY text) AS stale
    FROM {Z_SCORES} LEFT JOIN {_TEXTS} USING (raw_id)
)
WHERE {IN_WINDOW} GROUP BY session
"""

PUBLICATION_TIME_SENTIMENT = f"""
WITH public AS (
    SELECT z, session AS claimed, greatest(event_time_utc, published) AS since
    FROM {Z_SCORES}
    LEFT JOIN (SELECT raw_id, {parse_timestamp("date_utc")} AS published FROM {RAW}) USING (raw_id)
), moved AS (
    SELECT z, claimed,
        {cutoff_day("since", "if(NOT full_day, TIME '13:00:00', TIME '16:00:00')")} AS day
    FROM public LEFT JOIN exchange_closures ON closure_date = {to_exchange_time("since")}::DATE
)
SELECT session, {Z_SCORE_AGGREGATES}, count(*) FILTER (session > claimed) AS delayed_count
FROM moved ASOF JOIN {SESSIONS} ON day <= session WHERE {IN_WINDOW} GROUP BY session
"""

SESSION_TOP_ARTICLES = f"""
SELECT session, if(z > 0, 'positive', 'negative') AS side,
    row_number() OVER (PARTITION BY session, z > 0 ORDER BY abs(round(z, 6)) DESC, raw_id)::INT
        AS position,
    raw_id, source, z AS sent_z, text
FROM {Z_SCORES} LEFT JOIN {_TEXTS} USING (raw_id)
WHERE {IN_WINDOW} AND round(z, 6) <> 0 QUALIFY position <= 3
"""

MODEL_CHANGE_IMPACT = f"""
SELECT session, count(*) AS news_count,
    count(*) FILTER (base.sentiment_label <> candidate.sentiment_label) AS changed_count,
    avg(base.z) AS base_mean, avg(candidate.z) AS candidate_mean
FROM {with_z_score(with_session(classify_articles(RELEVANT)))} AS base
JOIN {with_z_score(with_session(classify_articles(RELEVANT, "candidate")))} AS candidate USING (raw_id, session)
WHERE {IN_WINDOW} GROUP BY session
"""
