"""Find unscored articles and run a sentiment classifier over them."""

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, lit, try_divide

from session_signals import schemas
from session_signals.functions.labels import signed_score
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.skew import join_by_id
from session_signals.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a batch of texts to their top labels and confidences. Must be picklable.
Classifier = Callable[[list[str]], tuple[Sequence[str], Sequence[float]]]

ARTICLE_COLUMNS = ("raw_id", "event_time_utc", "source", "subset", "text")
PREDICTION_TYPE = "struct<sentiment_label:string,confidence:double>"


def predict_batch(classifier: Classifier, texts: list[str]) -> pa.StructArray:
    """Classify a batch of texts into ``PREDICTION_TYPE`` structs. Intended to run on executors."""
    labels, confidences = classifier(texts) if texts else ([], [])
    return pa.StructArray.from_arrays(
        [
            pa.array(labels, pa.string()).fill_null(""),
            pa.array(confidences, pa.float64()).fill_null(0.0),
        ],
        names=["sentiment_label", "confidence"],
    )


def classify(articles: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``sentiment_label``, ``confidence`` and the signed ``sentiment_score``.

    Only the text column is sent to the Python workers, in Arrow batches. Null texts and labels
    default to an empty string, and null confidences to 0.
    """

    @arrow_udf(PREDICTION_TYPE)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield predict_batch(
                classifier, texts.fill_null("").to_numpy(False).tolist()
            )

    return (
        articles.withColumn("prediction", predict("text"))
        .select(*articles.columns, "prediction.*")
        .withColumn("sentiment_score", signed_score("sentiment_label", "confidence"))
    )


def build_score_rows(articles: DataFrame, classifier: Classifier) -> DataFrame:
    """Classify articles and return rows matching the score table schema."""
    return classify(articles.select(*ARTICLE_COLUMNS), classifier).select(
        *schemas.SCORES.names
    )


def find_unscored_articles(raw: DataFrame, scores: DataFrame) -> DataFrame:
    """Return articles whose ``raw_id`` is not in the score table. A null score counts as scored.

    The anti join uses only ids, so scored articles are dropped before any text is shuffled.
    """
    unscored_ids = (
        raw.select("raw_id")
        .join(scores.select("raw_id"), "raw_id", "left_anti")
        .distinct()
    )
    return join_by_id(raw, materialize(unscored_ids))


def filter_scores_by_id_range(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter scores to the articles' ``raw_id`` range, outside of which none can match.

    New files get the highest ids, so for new articles Parquet statistics prune nearly all scores.
    """
    min_id, max_id = articles.agg(F.min("raw_id"), F.max("raw_id")).first()
    return scores.where(col("raw_id").between(min_id, max_id))


def scoring_status(
    raw: DataFrame, scores: DataFrame, keyword_filter: KeywordGate
) -> DataFrame:
    """Flag each article with ``is_gated``, ``is_relevant`` and ``is_waiting`` (needs a score).

    The keyword filter is evaluated before the join, so ids and flags are shuffled but no text.
    """
    flags = raw.select(
        "raw_id",
        "subset",
        keyword_filter.applies().alias("is_gated"),
        keyword_filter.passes().alias("is_relevant"),
    )
    scored_ids = scores.select("raw_id", lit(True).alias("is_scored"))
    return (
        flags.join(scored_ids, "raw_id", "left")
        .withColumn("is_waiting", col("is_relevant") & col("is_scored").isNull())
        .drop("is_scored")
    )


def backlog_count_aggs() -> list[Column]:
    """Return aggregate expressions over ``scoring_status`` that size the next scoring run."""
    is_gated = col("is_gated")
    return [
        count("raw_id").alias("raw_rows"),
        count_if("is_waiting").alias("rows_to_score"),
        count_if(is_gated).alias("gated_total"),
        count_if(is_gated & col("is_relevant")).alias("gated_relevant"),
        count_if(is_gated & col("is_waiting")).alias("gated_kept"),
    ]


def relevance_report(
    raw: DataFrame, scores: DataFrame, keyword_filter: KeywordGate
) -> DataFrame:
    """Return a one-row summary of how much of the filtered subset is relevant and unscored."""
    kept_pct = try_divide(100 * col("gated_kept"), col("gated_total"))
    return (
        scoring_status(raw.where(keyword_filter.applies()), scores, keyword_filter)
        .agg(*backlog_count_aggs())
        .select(
            "gated_total", "gated_relevant", "gated_kept", kept_pct.alias("kept_pct")
        )
    )


def scoring_backlog(
    raw: DataFrame, scores: DataFrame, keyword_filter: KeywordGate
) -> DataFrame:
    """Return one row counting raw articles, pending articles, and current and projected scores."""
    score_markers = scores.select(lit(True).alias("is_score"))
    return (
        scoring_status(raw, scores, keyword_filter)
        .unionByName(score_markers, allowMissingColumns=True)
        .agg(*backlog_count_aggs(), count("is_score").alias("already_scored"))
        .select("raw_rows", "rows_to_score", "already_scored")
        .withColumn("total_when_done", col("already_scored") + col("rows_to_score"))
    )
