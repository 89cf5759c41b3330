"""DuckDB reference SQL for ``queries.market``."""

from session_signals.queries.features_sql import (
    DENSE_DAILY_SENTIMENT,
    POINT_IN_TIME_SENTIMENT,
)
from session_signals.queries.shared_sql import (
    IN_WINDOW,
    RELEVANT,
    SCORES,
    SESSIONS,
    TICKERS,
    WORDS,
    with_session,
)

_RETURNS = f"""(
    SELECT session, session_number, close_price,
        close_price / lag(close_price) OVER (ORDER BY session) - 1 AS session_return,
        lead(close_price) OVER (ORDER BY session) / close_price - 1 AS next_return
    FROM {SESSIONS}
    LEFT JOIN (FROM index_prices WHERE close_price > 0 AND NOT isnan(close_price))
        ON trade_date = session
)"""

_UNSCORED_RELEVANT = f"(SELECT *, NULL::DOUBLE AS sentiment_score FROM {RELEVANT})"

AGENT_OBSERVATIONS = f"""
SELECT * EXCLUDE (sessions_since_news, session_number)
FROM ({DENSE_DAILY_SENTIMENT}) JOIN {_RETURNS} USING (session)
"""

SOURCE_RETURN_CORRELATION = f"""
WITH tones AS (
    SELECT source, session_number, avg(score) AS tone, unnest([-1, 0, 1, 5]) AS lead_sessions
    FROM {with_session(SCORES)} WHERE score IS NOT NULL AND {IN_WINDOW}
    GROUP BY source, session_number
)
SELECT source, lead_sessions, count(*) AS pair_count,
    CASE WHEN stddev_samp(tone) >= 1e-6 AND stddev_samp(session_return) >= 1e-6
        THEN corr(tone, session_return) END AS correlation
FROM tones JOIN {_RETURNS} AS later ON later.session_number = tones.session_number + lead_sessions
WHERE session_return IS NOT NULL GROUP BY source, lead_sessions HAVING count(*) >= 10
"""

BACKTEST_SENTIMENT_STRATEGY = f"""
WITH days AS MATERIALIZED (
    SELECT session, session_number, coalesce(next_return, 0) AS gain, coalesce(sent_sum, 0) AS tone
    FROM {_RETURNS} LEFT JOIN ({POINT_IN_TIME_SENTIMENT}) USING (session) WHERE {IN_WINDOW}
), rules AS (
    SELECT today.session, today.gain, lookback, sign(round(sum(past.tone), 6))::INT AS position
    FROM (SELECT *, unnest([1, 5, 21, 63]) AS lookback FROM days) AS today JOIN days AS past
        ON past.session_number BETWEEN today.session_number - lookback + 1 AND today.session_number
    GROUP BY ALL
), earnings AS (
    SELECT *, position * gain - 0.0005 * abs(
        position - lag(position, 1, 0) OVER (PARTITION BY lookback ORDER BY session)) AS earned
    FROM rules
), choices AS (
    SELECT followed_in, lookback
    FROM range(2011, 2026) AS years(followed_in) JOIN earnings ON year(session) < followed_in
    GROUP BY followed_in, lookback
    QUALIFY rank() OVER (PARTITION BY followed_in ORDER BY round(sum(earned), 6) DESC, lookback) = 1
), followed AS (
    SELECT *, position * gain
        - 0.0005 * abs(position - lag(position, 1, 0) OVER (ORDER BY session)) AS net_return
    FROM rules JOIN choices USING (lookback) WHERE year(session) = followed_in
)
SELECT session, lookback, position, net_return,
    product(1 + net_return) OVER (ORDER BY session) AS equity,
    product(1 + gain) OVER (ORDER BY session) AS hold_equity
FROM followed
"""

LEARN_RETURN_LEXICON = f"""
WITH articles AS MATERIALIZED (SELECT raw_id, session FROM {with_session(_UNSCORED_RELEVANT)}),
training AS MATERIALIZED (
    SELECT raw_id, session_return > 0 AS up FROM articles JOIN {_RETURNS} USING (session)
    WHERE session BETWEEN '2010-01-01' AND '2021-12-31' AND session_return IS NOT NULL
), lexicon AS (
    SELECT word, ln((count(*) FILTER (up) + 1) / (SELECT count(*) + 2 FROM training WHERE up))
        - ln((count(*) FILTER (NOT up) + 1) / (SELECT count(*) + 2 FROM training WHERE NOT up))
        AS weight
    FROM training JOIN {WORDS} USING (raw_id) GROUP BY word HAVING count(*) >= 20
), tones AS (
    SELECT raw_id, avg(weight) AS tone FROM {WORDS} JOIN lexicon USING (word) GROUP BY raw_id
)
SELECT session, count(*) AS news_count, count(tone) AS matched_count,
    avg(coalesce(tone, 0)) AS lexicon_mean
FROM articles LEFT JOIN tones USING (raw_id)
WHERE session BETWEEN '2022-01-01' AND '2025-12-31' GROUP BY session
"""

INFER_ARTICLE_TICKERS = f"""
WITH tags AS MATERIALIZED (FROM {TICKERS}), words AS MATERIALIZED (FROM {WORDS}), uses AS (
    SELECT word, count(*) AS tagged FROM words SEMI JOIN tags USING (raw_id) GROUP BY word
), names AS (
    SELECT word, ticker, count(*) / any_value(tagged) AS share
    FROM words JOIN tags USING (raw_id) JOIN uses USING (word)
    GROUP BY word, ticker HAVING count(*) >= 5 AND share > 0.5
)
SELECT raw_id, ticker, word, share FROM words JOIN names USING (word) ANTI JOIN tags USING (raw_id)
QUALIFY row_number() OVER (PARTITION BY raw_id, ticker ORDER BY share DESC, word) = 1
"""
