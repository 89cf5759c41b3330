"""Shared SQL fragments for the DuckDB reference queries, written for simplicity over scale."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
NYT_SUBSET = "'nyt_articles_2000_present'"
IN_WINDOW = "session BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'"
VALID_SCORE = "CASE WHEN NOT isnan(sentiment_score) THEN sentiment_score END"
HAS_KEYWORD = (
    "EXISTS (SELECT 1 FROM gate_keywords WHERE contains(lower(text), keyword))"
)
IS_RELEVANT = f"(subset <> {NYT_SUBSET} OR {HAS_KEYWORD})"
IS_UNSCORED = "raw_id NOT IN (SELECT raw_id FROM news_scored)"
SCORE_COLUMNS = (
    "raw_id, event_time_utc, source, subset, sentiment_label, sentiment_score"
)

LABEL_CLASS = """CASE WHEN contains(lower(sentiment_label), 'pos') THEN 'positive'
    WHEN contains(lower(sentiment_label), 'neg') THEN 'negative' ELSE 'neutral' END"""

Z_SCORE_AGGREGATES = """count(*) AS news_count, avg(z) AS sent_mean,
    coalesce(stddev_samp(z), 0) AS sent_std, sum(z) AS sent_sum"""

# Convert stored timestamps to naive UTC so that results do not depend on DuckDB's time zone.
RAW = "(SELECT * REPLACE (timezone('UTC', event_time_utc) AS event_time_utc) FROM news_raw)"
SCORES = "(SELECT * REPLACE (timezone('UTC', event_time_utc) AS event_time_utc) FROM news_scored)"
RELEVANT = f"(SELECT * FROM {RAW} WHERE {IS_RELEVANT})"

SESSIONS = """(
    SELECT day::DATE AS session, row_number() OVER (ORDER BY day) AS session_number
    FROM range(TIMESTAMP '1960-01-01', TIMESTAMP '2101-01-01', INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) <= 5
      AND day::DATE NOT IN (SELECT closure_date FROM exchange_closures WHERE full_day)
)"""

FEEDS = """(
    SELECT 'feed_headlines' AS feed, date, text, extra_fields FROM feed_headlines
    UNION ALL SELECT 'feed_newspaper', date, text, extra_fields FROM feed_newspaper
    UNION ALL SELECT 'feed_forum', date, text, extra_fields FROM feed_forum
)"""

PUBLISHER_KEYS = """['publisher', 'publication', 'source', 'source_norm', 'outlet',
    'source_domain', 'news_outlet']"""


def to_exchange_time(timestamp: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {timestamp}))"


def cutoff_day(timestamp: str, cutoff: str = "TIME '16:00:00'") -> str:
    return f"({to_exchange_time(timestamp)}::DATE + ({to_exchange_time(timestamp)}::TIME >= {cutoff})::INT)"


def with_session(scores: str) -> str:
    """Add ``score``, ``cutoff_day``, ``session`` and ``session_number``, dropping null times."""
    return f"""(
        SELECT * FROM (
            SELECT *, {VALID_SCORE} AS score, {cutoff_day("event_time_utc")} AS cutoff_day
            FROM {scores} WHERE event_time_utc IS NOT NULL
        ) ASOF JOIN {SESSIONS} ON cutoff_day <= session
    )"""


def with_z_score(relation: str, baseline: str = "score", order: str = "") -> str:
    """Add ``z`` to ``with_session`` rows, standardizing against ``baseline`` within each source."""
    return f"""(
        SELECT *, coalesce(CASE WHEN min({baseline}) OVER own < max({baseline}) OVER own
            THEN (score - avg({baseline}) OVER own) / stddev_samp({baseline}) OVER own END, 0) AS z
        FROM {relation} WINDOW own AS (PARTITION BY source {order})
    )"""


def daily_features(scores: str) -> str:
    z_scores = with_z_score(with_session(scores))
    return f"SELECT session, {Z_SCORE_AGGREGATES} FROM {z_scores} WHERE {IN_WINDOW} GROUP BY session"


Z_SCORES = with_z_score(with_session(SCORES))


def parse_timestamp(text: str) -> str:
    normalized = f"upper(trim({text}, ' '))"
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({normalized}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN timezone('UTC', TRY_CAST({normalized} AS TIMESTAMPTZ))
        WHEN regexp_full_match({normalized}, '{date_pattern}({time_pattern})?') THEN TRY_CAST({normalized} AS TIMESTAMP)
        WHEN regexp_full_match({normalized}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({normalized}, '%m/%d/%Y')
        WHEN regexp_full_match({normalized}, '[A-Z]{{3}} \d\d?, \d{{4}}')
            THEN try_strptime({normalized}, '%b %d, %Y')
        WHEN regexp_full_match({normalized}, '\d{{8}}') THEN try_strptime({normalized}, '%Y%m%d')
    END"""


def with_metadata_fields(relation: str) -> str:
    """Add the JSON metadata's keys (``members``), ``types`` and values (``contents``), reversed."""
    return f"""(
        SELECT *, list_reverse(json_keys(document)) AS members,
            list_reverse(json_type(document, '$.*')) AS types,
            list_reverse(json_extract_string(document, '$.*')) AS contents
        FROM (
            SELECT *, CASE WHEN json_valid(extra_fields) THEN
                CASE WHEN json_type(extra_fields) = 'OBJECT' THEN extra_fields END END AS document
            FROM {relation}
        )
    )"""


TICKERS = f"""(
    SELECT DISTINCT raw_id, upper(trim(json_extract_string(element, '$'), ' ')) AS ticker
    FROM (
        SELECT raw_id,
            unnest(json_extract(contents[list_position(members, 'stocks')], '$[*]')) AS element
        FROM {with_metadata_fields("news_raw")} WHERE types[list_position(members, 'stocks')] = 'ARRAY'
    )
    WHERE json_type(element) = 'VARCHAR' AND ticker <> ''
)"""

WORDS = """(
    SELECT DISTINCT raw_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word
    FROM news_raw
)"""


def extract_string_field(key: str) -> str:
    position = f"list_position(members, {key})"
    stripped = f"regexp_replace(contents[{position}], '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"
    return f"CASE WHEN types[{position}] = 'VARCHAR' THEN nullif({stripped}, '') END"


def parse_feed_rows(feeds: str, publisher_keys: str = PUBLISHER_KEYS) -> str:
    """Parse feed rows, adding all columns derived during ingestion."""
    return f"""(
        WITH trading AS (
            SELECT *, types[list_position(members, 'date_trading')] AS trading_type,
                contents[list_position(members, 'date_trading')] AS trading_date,
                list_filter(list_append({publisher_keys}, 'dataset'),
                    lambda member: {extract_string_field("member")} IS NOT NULL)[1] AS named_by
            FROM {with_metadata_fields(feeds)}
        ), chosen AS (
            SELECT *, coalesce(CASE WHEN trading_type = 'VARCHAR' THEN trading_date <> ''
                ELSE trading_date NOT IN ('false', '[]', '{{}}')
                    AND TRY_CAST(trading_date AS DOUBLE) IS DISTINCT FROM 0
                END, false) AS by_trading,
                if(by_trading, if(trading_type = 'VARCHAR', trading_date, NULL), date) AS time_text
            FROM trading
        )
        SELECT feed, date, text, extra_fields, if(by_trading, 'date_trading', 'date') AS time_field,
            {parse_timestamp("time_text")} AS event_time_utc,
            CASE WHEN event_time_utc IS NULL THEN 'invalid_time'
                WHEN event_time_utc BETWEEN '2010-01-01' AND '2025-12-31 23:59:59' THEN 'accepted'
                ELSE 'outside_window' END AS status,
            trim(regexp_replace(coalesce(text, ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ') AS clean_text,
            coalesce({extract_string_field("named_by")}, 'unknown') AS source,
            coalesce(named_by, 'none') AS source_key,
            coalesce({extract_string_field("'dataset'")}, 'unknown') AS subset
        FROM chosen
    )"""


def select_accepted_articles(
    feeds: str, max_chars: int = 4000, publisher_keys: str = PUBLISHER_KEYS
) -> str:
    """Select the articles accepted by ingestion, without ids."""
    return f"""(
        SELECT event_time_utc, date AS date_utc, left(clean_text, {max_chars}) AS text,
            extra_fields, source, subset, feed
        FROM {parse_feed_rows(feeds, publisher_keys)} WHERE status = 'accepted'
    )"""


ARTICLES = select_accepted_articles(FEEDS)


def classify_articles(articles: str, model: str = "base", max_tokens: int = 256) -> str:
    """Add ``sentiment_label``, ``confidence`` and ``sentiment_score`` to the articles."""
    return f"""(
        WITH articles AS MATERIALIZED (SELECT * FROM {articles}), tokens AS (
            SELECT body, unnest(list_prepend('[CLS]', list_transform(
                regexp_extract_all(body, '[A-Za-z0-9]+'), lambda run: lower(run)))[:{max_tokens}])
                AS token
            FROM (SELECT DISTINCT coalesce(text, '') AS body FROM articles)
        ), logits AS (
            SELECT body, avg(coalesce(w_positive, 0)) AS up, avg(coalesce(w_negative, 0)) AS down,
                avg(coalesce(w_neutral, 0)) AS flat
            FROM tokens LEFT JOIN (FROM model_weights WHERE model = '{model}') USING (token)
            GROUP BY body
        )
        SELECT articles.*,
            CASE greatest(up, down, flat) WHEN up THEN 'positive' WHEN down THEN 'negative'
                ELSE 'neutral' END AS sentiment_label,
            exp(greatest(up, down, flat)) / (exp(up) + exp(down) + exp(flat)) AS confidence,
            CASE sentiment_label WHEN 'positive' THEN confidence WHEN 'negative' THEN -confidence
                ELSE 0 END AS sentiment_score
        FROM articles JOIN logits ON body = coalesce(text, '')
    )"""
