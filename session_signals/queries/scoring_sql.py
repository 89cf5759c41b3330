"""DuckDB reference queries for ``queries.scoring``."""

from session_signals.queries.shared_sql import (
    HAS_KEYWORD,
    IS_RELEVANT,
    IS_UNSCORED,
    LABEL_CLASS,
    NYT_SUBSET,
    RAW,
    RELEVANT,
    SCORE_COLUMNS,
    SCORES,
    VALID_SCORE,
    classify_articles,
)

_BACKLOG = f"(SELECT * FROM {RELEVANT} WHERE {IS_UNSCORED})"

SCORE_NEWS = f"SELECT {SCORE_COLUMNS} FROM {classify_articles(_BACKLOG)}"

SCORE_RESUME = f"SELECT {SCORE_COLUMNS} FROM {classify_articles(RELEVANT)}"

RESCORE_WITH_NEW_MODEL = f"""
SELECT {SCORE_COLUMNS}, 'candidate' AS model, previous_label
FROM {classify_articles(RELEVANT, "candidate")}
LEFT JOIN (SELECT raw_id, sentiment_label AS previous_label FROM news_scored) USING (raw_id)
"""

CLASSIFY_ARTICLES = f"""
SELECT raw_id, sentiment_label, confidence, sentiment_score FROM {classify_articles("news_raw")}
"""

_SENTENCES = f"""(
    FROM (
        SELECT raw_id, unnest(regexp_split_to_array(text, '[.!?] ')) AS text FROM {RELEVANT}
    ) WHERE regexp_matches(text, '[A-Za-z0-9]')
)"""

SCORE_SENTENCES = f"""
SELECT raw_id, count(part.text) AS sentence_count,
    count(*) FILTER (part.sentiment_label = 'positive') AS positive_count,
    count(*) FILTER (part.sentiment_label = 'negative') AS negative_count,
    avg(part.sentiment_score) AS sentence_mean, any_value(whole.sentiment_score) AS article_score
FROM {classify_articles(RELEVANT)} AS whole LEFT JOIN {classify_articles(_SENTENCES)} AS part USING (raw_id)
GROUP BY raw_id
"""

_LEAVE_ONE_WORD_OUT = f"""(
    SELECT raw_id, removed,
        array_to_string(list_filter(words, lambda word: word <> removed), ' ') AS text
    FROM (
        SELECT raw_id, words, unnest(list_distinct(words)) AS removed FROM (
            SELECT raw_id, list_transform(
                regexp_extract_all(text, '[A-Za-z0-9]+'), lambda run: lower(run))[:255] AS words
            FROM {RELEVANT}
        )
    )
)"""

WORD_INFLUENCE = f"""
SELECT removed AS token, count(*) AS article_count,
    count(*) FILTER (whole.sentiment_label <> rest.sentiment_label) AS flip_count,
    avg(whole.sentiment_score - rest.sentiment_score) AS mean_effect,
    avg(abs(whole.sentiment_score - rest.sentiment_score)) AS mean_abs_effect
FROM {classify_articles(RELEVANT)} AS whole JOIN {classify_articles(_LEAVE_ONE_WORD_OUT)} AS rest USING (raw_id)
GROUP BY removed
"""

UNSCORED_ARTICLES = f"""
SELECT raw_id, event_time_utc, source, subset, text, {IS_RELEVANT} AS is_relevant
FROM {RAW} WHERE {IS_UNSCORED}
"""

RELEVANCE_REPORT = f"""
SELECT count(*) AS gated_total, count(*) FILTER (relevant) AS gated_relevant,
    count(*) FILTER (relevant AND unscored) AS gated_kept,
    100 * gated_kept / nullif(gated_total, 0) AS kept_pct
FROM (
    SELECT {HAS_KEYWORD} AS relevant, {IS_UNSCORED} AS unscored
    FROM news_raw WHERE subset = {NYT_SUBSET}
)
"""

SCORING_BACKLOG = f"""
SELECT *, already_scored + rows_to_score AS total_when_done FROM (
    SELECT (SELECT count(*) FROM news_raw) AS raw_rows,
        (SELECT count(*) FROM {_BACKLOG}) AS rows_to_score,
        (SELECT count(*) FROM news_scored) AS already_scored
)
"""

EXACT_BACKLOG_TONE = f"""
SELECT subset, count(*) AS backlog_count,
    avg((sentiment_label = 'positive')::INT) AS positive_share,
    avg((sentiment_label = 'negative')::INT) AS negative_share, avg(sentiment_score) AS score_mean
FROM {classify_articles(_BACKLOG)} GROUP BY subset
"""

LABEL_SIGN_AUDIT = f"""
SELECT subset, sentiment_label, label_sign, count(*) AS row_count,
    count(*) FILTER (score IS NULL) AS missing_count,
    count(*) FILTER (sign(score) <> label_sign) AS mismatch_count
FROM (
    SELECT *, {VALID_SCORE} AS score,
        CASE {LABEL_CLASS} WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END AS label_sign
    FROM news_scored
)
GROUP BY subset, sentiment_label, label_sign
"""

CLASSIFIER_ACCURACY = f"""
SELECT subset, label, count(*) FILTER (gold_label = label) AS gold_count,
    count(*) FILTER (predicted = label) AS predicted_count,
    count(*) FILTER (gold_label = label AND predicted = label) AS correct_count,
    correct_count / nullif(predicted_count, 0) AS label_precision,
    correct_count / nullif(gold_count, 0) AS label_recall,
    2 * correct_count / nullif(gold_count + predicted_count, 0) AS f1
FROM (
    SELECT subset, gold_label, {LABEL_CLASS} AS predicted,
        unnest(['positive', 'negative', 'neutral']) AS label
    FROM news_scored JOIN reviewed_labels USING (raw_id) WHERE gold_label IS NOT NULL
)
GROUP BY subset, label
"""

SCORE_DISTRIBUTION_DRIFT = f"""
WITH shares AS (
    SELECT subset, year(event_time_utc)::INT AS event_year, bin, count(*) AS score_count,
        (count(*) FILTER (sign(score) * ceil(abs(score) * 5) = bin) + 0.5) / (count(*) + 5.5)
            AS share
    FROM (SELECT *, {VALID_SCORE} AS score, unnest(range(-5, 6)) AS bin FROM {SCORES})
    WHERE event_time_utc IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)
SELECT own.subset, own.event_year, own.score_count,
    sum((own.share - earlier.share) * ln(own.share / earlier.share)) AS stability_index
FROM shares AS own LEFT JOIN shares AS earlier ON earlier.subset = own.subset
    AND earlier.bin = own.bin AND earlier.event_year = own.event_year - 1
GROUP BY ALL
"""

EXACT_TERM_COUNTS = f"""
WITH labelled AS (
    SELECT raw_id, text, {LABEL_CLASS} AS label, count(*) OVER (PARTITION BY label) AS label_rows
    FROM news_scored JOIN news_raw USING (raw_id)
)
SELECT label, token, label_rows, count(DISTINCT raw_id) AS articles
FROM (SELECT *, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS token FROM labelled)
GROUP BY ALL
"""
