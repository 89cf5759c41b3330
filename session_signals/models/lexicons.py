"""Count-based lexicons that associate words with positive session returns or company tickers.

A word is a lowercased sequence of ASCII letters, counted once per article. Both lexicons grow with
the vocabulary, so they remain DataFrames and are never collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    map_from_entries,
    size,
    struct,
)

from session_signals.functions import metadata
from session_signals.functions.evaluation import evaluate_once
from session_signals.functions.text import distinct_words
from session_signals.operators.skew import join_lookup
from session_signals.sources.scratch import materialize


def _words() -> Column:
    return distinct_words(coalesce("text", lit("")))


def _explode_with_null(values: Column) -> Column:
    """Explode an array with an extra null element, so the null group counts all input rows."""
    return explode(array_append(values, lit(None).cast("string")))


def fit_return_lexicon(
    articles: DataFrame, returns: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Return the ``weight`` and article count (``rows``) of words in at least ``min_rows`` articles.

    The weight is the log ratio of the word's document frequency in positive-return sessions to that
    in other sessions, with add-one smoothing. Sessions without a ``session_return`` are excluded.
    """
    directions = returns.select(
        "session", (col("session_return") > 0).alias("rose")
    ).dropna()
    counts = materialize(
        # Safe to broadcast: there is only one row per session.
        articles.join(broadcast(directions), "session")
        .select("rose", _explode_with_null(_words()).alias("word"))
        .groupBy("word")
        .agg(count_if("rose").alias("up"), count_if(~col("rose")).alias("down"))
    )
    up = col("up")
    down = col("down")
    is_total = col("word").isNull()
    total_up, total_down = counts.where(is_total).select(up, down).first() or (0, 0)
    weight = log(((up + 1) / (total_up + 2)) / ((down + 1) / (total_down + 2)))
    frequent_words = counts.where(~is_total & (up + down >= min_rows))
    return frequent_words.select(
        "word", weight.alias("weight"), (up + down).alias("rows")
    )


def lexicon_features(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Average the articles' mean word weights per session. Articles with no match count as 0."""
    words = articles.select("raw_id", "session", explode_outer(_words()).alias("word"))
    # Use the ID as the join key for articles with no words: it never matches and avoids a hot key.
    words = words.withColumn("word", coalesce("word", col("raw_id").cast("string")))
    return (
        join_lookup(words, lexicon, "word", weight="rows")
        .groupBy("raw_id", "session")
        .agg(avg("weight").alias("tone"))
        .groupBy("session")
        .agg(
            count("*").alias("news_count"),
            count("tone").alias("matched_count"),
            avg(coalesce("tone", lit(0.0))).alias("lexicon_mean"),
        )
    )


def with_tickers(raw: DataFrame) -> DataFrame:
    """Return ``raw_id``, ``text`` and the metadata's ``tickers`` (an empty array if it has none)."""
    tickers = evaluate_once(coalesce(metadata.extract_tickers(), array())).alias(
        "tickers"
    )
    return metadata.with_metadata(raw, ["stocks"]).select("raw_id", "text", tickers)


def fit_company_words(
    articles: DataFrame, min_rows: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Learn word-to-ticker associations for words in at least ``min_rows`` tagged articles.

    ``rows`` is the word's article count. ``names`` maps each ticker to its share of those articles,
    provided it tags at least ``min_rows`` of them and the share exceeds ``min_share``. Words with no
    associated ticker are kept so that joins can identify hot keys.
    """
    counts = materialize(
        articles.where(size("tickers") > 0)
        .select("tickers", explode(_words()).alias("word"))
        .select("word", _explode_with_null(col("tickers")).alias("ticker"))
        .groupBy("word", "ticker")
        .count()
        .where(col("count") >= min_rows)
    )
    is_total = col("ticker").isNull()
    word_counts = counts.where(is_total).select("word", col("count").alias("rows"))
    ticker_shares = (
        counts.where(~is_total)
        .join(word_counts, "word")
        .withColumn("share", col("count") / col("rows"))
        .where(col("share") > min_share)
        .groupBy("word")
        .agg(map_from_entries(collect_list(struct("ticker", "share"))).alias("names"))
    )
    return word_counts.join(ticker_shares, "word", "left")


def infer_tickers(articles: DataFrame, company_words: DataFrame) -> DataFrame:
    """Infer tickers for untagged articles.

    Returns one row per ``raw_id`` and ``ticker``, with the ``word`` that has the highest ``share``.
    """
    untagged = articles.where(size("tickers") == 0)
    words = untagged.select("raw_id", explode(_words()).alias("word"))
    top_word = F.min(struct(-col("share"), "word"))["word"]
    return (
        join_lookup(words, company_words, "word", weight="rows")
        .select("raw_id", "word", explode("names").alias("ticker", "share"))
        .groupBy("raw_id", "ticker")
        .agg(top_word.alias("word"), F.max("share").alias("share"))
    )
