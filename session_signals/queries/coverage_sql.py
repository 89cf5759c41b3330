"""DuckDB reference SQL for the queries in ``queries.coverage``."""

from session_signals.queries.shared_sql import RAW, RELEVANT

_DATED_ARTICLES = f"""(
    SELECT subset, event_time_utc::DATE AS day FROM {RELEVANT} WHERE event_time_utc IS NOT NULL
)"""

_FEED_COLUMNS = """count(*) FILTER (subset = 'sp500_daily_headlines') AS sp500_daily_headlines,
    count(*) FILTER (subset = 'nyt_articles_2000_present') AS nyt_articles_2000_present,
    count(*) FILTER (subset = 'reddit_finance_sp500') AS reddit_finance_sp500"""

DAILY_COVERAGE = f"SELECT day, subset, count(*) AS n FROM {_DATED_ARTICLES} GROUP BY ALL ORDER BY ALL"

COVERAGE_PIVOT = f"SELECT day, {_FEED_COLUMNS} FROM {_DATED_ARTICLES} GROUP BY day"

WEEKLY_COVERAGE = f"""
WITH articles AS (SELECT subset, day + (7 - isodow(day))::INT AS week_end FROM {_DATED_ARTICLES}), weeks AS (
    SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM articles
)
SELECT week_end, {_FEED_COLUMNS} FROM weeks LEFT JOIN articles USING (week_end) GROUP BY week_end
"""

COVERAGE_REPORT = f"""
WITH bars AS (
    SELECT week_end, unnest([1, 2, 3]) AS position,
        unnest(['sp500_daily_headlines', 'nyt_articles_2000_present', 'reddit_finance_sp500'])
            AS subset,
        unnest(['S&P 500 Daily Headlines', 'New York Times Articles', 'Reddit Finance SP500'])
            AS label,
        unnest([sp500_daily_headlines, nyt_articles_2000_present, reddit_finance_sp500]) AS n
    FROM ({WEEKLY_COVERAGE})
)
SELECT week_end, subset, label, n, (sum(n) OVER stack - n)::BIGINT AS bottom,
    (sum(n) OVER stack)::BIGINT AS top
FROM bars WHERE subset IN (SELECT subset FROM bars WHERE n > 0)
WINDOW stack AS (PARTITION BY week_end ORDER BY position)
"""

VOLUME_SPIKES = f"""
WITH daily AS ({DAILY_COVERAGE})
SELECT today.subset, today.day, today.n, coalesce(sum(earlier.n), 0) / 28 AS baseline,
    today.n >= 5 AND today.n > 3 * baseline AS is_spike
FROM daily AS today LEFT JOIN daily AS earlier
    ON earlier.subset = today.subset AND earlier.day BETWEEN today.day - 28 AND today.day - 1
GROUP BY today.subset, today.day, today.n
"""

FEED_OUTAGES = f"""
SELECT subset, lag(day) OVER (PARTITION BY subset ORDER BY day) + 1 AS first_day,
    day - 1 AS last_day, (last_day - first_day + 1)::INT AS day_count
FROM (
    SELECT DISTINCT subset, event_time_utc::DATE AS day FROM {RAW} WHERE event_time_utc IS NOT NULL
)
QUALIFY day_count >= 3
"""
