"""Features that join the scores to their raw articles.

Each function projects an article down to what it needs (tickers, keywords, a digest) before
joining on the unique ``raw_id``, so texts and metadata are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_keys,
    min_by,
    row_number,
    sha2,
    size,
    sqrt,
    trunc,
    unhex,
    when,
)

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions import metadata
from session_signals.functions.calendar import TradingCalendar
from session_signals.functions.evaluation import evaluate_once
from session_signals.functions.keywords import keywords_in
from session_signals.functions.times import parse_timestamp
from session_signals.operators.features import assign_sessions
from session_signals.operators.normalization import (
    aggregate_cell_features,
    aggregate_score_cells,
    with_pooled_baselines,
    with_z_scores,
    z_feature_aggs,
)
from session_signals.operators.skew import broadcast_if_small, join_lookup
from session_signals.sources.scratch import materialize

_RANKING_DECIMALS = 6


def session_z_scores(
    scores: DataFrame, calendar: TradingCalendar, window: StudyWindow = STUDY_WINDOW
) -> DataFrame:
    """Add ``session`` and ``sent_z`` to the scores and filter to sessions in the study window."""
    return assign_sessions(with_z_scores(scores), calendar).where(
        window.holds("session")
    )


def ticker_features(
    raw: DataFrame,
    scores: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features per ticker and session. An article counts fully for each of its tickers."""
    may_contain_array = col("extra_fields").contains("[")
    mentions = (
        metadata.with_metadata(raw.where(may_contain_array), ["stocks"])
        .select("raw_id", evaluate_once(metadata.extract_tickers()).alias("tickers"))
        .where(size("tickers") > 0)
    )
    return (
        session_z_scores(scores, calendar, window)
        .join(mentions, "raw_id")
        .withColumn("ticker", explode("tickers"))
        .groupBy("ticker", "session")
        .agg(*z_feature_aggs())
    )


def ticker_shocks(
    ticker_features_df: DataFrame,
    calendar: TradingCalendar,
    lookback: int = 63,
    min_articles: int = 10,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Measure how far each ``ticker_features`` row deviates from the ticker's trailing mean.

    ``surprise`` is the difference of the two means in standard errors, given that z has unit
    variance. Rows with fewer than ``min_articles`` in the ``lookback`` sessions are dropped.
    """
    # The study window bounds both the broadcast size and the number of rows per ticker.
    sessions = calendar.sessions(
        ticker_features_df.sparkSession, window.first_day, window.last_day
    )
    session_index = sessions.withColumn(
        "position", row_number().over(Window.orderBy("session"))
    )
    lookback_window = (
        Window.partitionBy("ticker").orderBy("position").rangeBetween(-lookback, -1)
    )
    lookback_count = F.sum("news_count").over(lookback_window)
    std_error = sqrt(1 / col("news_count") + 1 / col("usual_count"))
    return (
        ticker_features_df.join(broadcast(session_index), "session")
        .select(
            "ticker",
            "session",
            "news_count",
            "sent_mean",
            lookback_count.alias("usual_count"),
            (F.sum("sent_sum").over(lookback_window) / lookback_count).alias(
                "usual_mean"
            ),
        )
        .where(col("usual_count") >= min_articles)
        .withColumn("surprise", (col("sent_mean") - col("usual_mean")) / std_error)
    )


def keyword_features(
    raw: DataFrame,
    scores: DataFrame,
    keywords: Sequence[str],
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features per keyword and month. An article counts once per keyword in its text."""
    matched_keywords = map_keys(keywords_in(col("text"), keywords))
    mentions = raw.select(
        "raw_id", evaluate_once(matched_keywords).alias("keywords")
    ).where(size("keywords") > 0)
    return (
        session_z_scores(scores, calendar, window)
        .join(mentions, "raw_id")
        .withColumn("keyword", explode("keywords"))
        .groupBy("keyword", trunc("session", "month").alias("month_start"))
        .agg(*z_feature_aggs())
    )


def publication_time_features(
    raw: DataFrame,
    scores: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features without counting an article for a session that closed before publication.

    A supplier's trading date can precede publication, and a session can close early. An article is
    public from the later of its publication time and its score's event time. If its session had
    actually closed by then, it is reassigned to the next session that had not, and is counted in
    that session's ``delayed_count``.
    """
    publish_times = raw.select(
        "raw_id", parse_timestamp(col("date_utc")).alias("published")
    )
    earliest_session = calendar.session_from(calendar.actual_cutoff_day("public_from"))
    reassigned = (
        assign_sessions(scores, calendar)
        .join(publish_times, "raw_id", "left")
        .withColumn("public_from", greatest("published", "event_time_utc"))
        .withColumn("first_allowed", evaluate_once(earliest_session))
        .withColumn("is_delayed", col("first_allowed") > col("session"))
        .withColumn("session", greatest("session", "first_allowed"))
    )
    cells = with_pooled_baselines(
        aggregate_score_cells(reassigned, "session", delays=count_if("is_delayed"))
    )
    features = aggregate_cell_features(cells, "session", delayed_count=F.sum("delays"))
    return features.where(window.holds("session"))


def _hash_texts(raw: DataFrame) -> DataFrame:
    """Return ``raw_id`` and the SHA-256 ``digest`` of each text that is not null or empty."""
    digest = unhex(sha2("text", 256)).alias("digest")
    return raw.where(col("text") != "").select("raw_id", digest)


def fresh_and_stale_features(
    raw: DataFrame,
    scores: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute the count and mean z-score of fresh and of stale articles per session.

    An article is stale if a scored article in an earlier session, from any source, has the same
    text.
    """
    z_scores = with_z_scores(scores).select(
        "raw_id", calendar.session().alias("session"), "sent_z"
    )
    # Fall back to raw_id for scores without a text, so that null digests don't form a hot key.
    story_key = coalesce("digest", col("raw_id").cast("string").cast("binary")).alias(
        "story"
    )
    keyed_scores = materialize(
        z_scores.join(_hash_texts(raw), "raw_id", "left").select(
            story_key, "session", "sent_z"
        )
    )
    duplicate_stories = (
        keyed_scores.groupBy("story")
        .agg(count("*").alias("copies"), F.min("session").alias("first_session"))
        .where(col("copies") > 1)
    )
    is_stale = coalesce(col("session") > col("first_session"), lit(False))
    fresh_z = when(~is_stale, col("sent_z"))
    stale_z = when(is_stale, col("sent_z"))
    return (
        join_lookup(
            keyed_scores.where(window.holds("session")),
            duplicate_stories,
            "story",
            weight="copies",
        )
        .groupBy("session")
        .agg(
            count(fresh_z).alias("fresh_count"),
            avg(fresh_z).alias("fresh_mean"),
            count(stale_z).alias("stale_count"),
            avg(stale_z).alias("stale_mean"),
        )
    )


def deduplicated_features(
    raw: DataFrame,
    scores: DataFrame,
    calendar: TradingCalendar,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Compute features after deduplicating texts per source and session, keeping the lowest id.

    Scores without a text are never treated as duplicates. Duplicates collapse in a partial
    aggregate, so even a very large group reaches the shuffle as one row per task.
    """
    fallback_key = when(col("digest").isNull(), col("raw_id"))
    deduplicated = (
        assign_sessions(scores, calendar)
        .join(_hash_texts(raw), "raw_id", "left")
        .groupBy("source", "session", "digest", fallback_key.alias("own_id"))
        .agg(
            min_by("sentiment_score", "raw_id").alias("sentiment_score"),
            (count("*") - 1).alias("copies"),
        )
    )
    cells = with_pooled_baselines(
        aggregate_score_cells(deduplicated, "session", copies=F.sum("copies"))
    )
    features = aggregate_cell_features(cells, "session", removed_count=F.sum("copies"))
    return features.where(window.holds("session"))


def select_top_articles(
    raw: DataFrame,
    scores: DataFrame,
    calendar: TradingCalendar,
    top_n: int = 3,
    window: StudyWindow = STUDY_WINDOW,
) -> DataFrame:
    """Return each session's ``top_n`` most positive and most negative articles, with their text.

    Articles are ranked by z rounded to six decimals and then by id, so floating-point noise cannot
    reorder them. Spark applies the rank limit in every task before the shuffle, which limits skew
    from high-volume sessions.
    """
    rounded_z = col("strength")
    rank_window = Window.partitionBy("session", "side").orderBy(
        F.abs(rounded_z).desc(), "raw_id"
    )
    top_articles = materialize(
        session_z_scores(scores, calendar, window)
        .withColumn("strength", evaluate_once(F.round("sent_z", _RANKING_DECIMALS)))
        .where(rounded_z != 0)
        .withColumn("side", when(rounded_z > 0, "positive").otherwise("negative"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .select("session", "side", "position", "raw_id", "source", "sent_z")
    )
    top_ids = broadcast_if_small(top_articles.select("raw_id"))
    texts = raw.select("raw_id", "text").join(top_ids, "raw_id", "left_semi")
    return top_articles.join(texts, "raw_id", "left").select(
        *top_articles.columns, "text"
    )
