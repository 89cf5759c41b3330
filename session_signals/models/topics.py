"""Cluster scored articles into topics and compute session features per topic."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
)

from session_signals.config import STUDY_WINDOW, StudyWindow
from session_signals.functions.calendar import TradingCalendar
from session_signals.operators.article_features import session_z_scores
from session_signals.operators.normalization import z_feature_aggs
from session_signals.operators.skew import join_by_id
from session_signals.sources.scratch import materialize

log = logging.getLogger(__name__)

NO_TOPIC = -1
MAX_ITERATIONS = 15

_NUM_HASH_FEATURES = 2**16
_TERMS_PER_TOPIC = 6


def _words(text_col: str) -> Column:
    """Tokenize text into distinct lowercase words in any script, excluding English stop words."""
    tokens = regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{M}]+"), 0
    )
    return array_except(tokens, lit(StopWordsRemover.loadDefaultStopWords("english")))


def _with_normalized_tf_idf(articles: DataFrame) -> DataFrame:
    """Add a ``features`` column with the hashed, L2-normalized TF-IDF vector of ``words``."""
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="present",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    # Add one empty document so that a word present in every article still has a non-zero IDF.
    empty_doc = articles.sparkSession.range(1, numPartitions=1).select(array())
    tf_idf_model = Pipeline(stages=stages).fit(
        articles.select("words").union(empty_doc)
    )
    return tf_idf_model.transform(articles).drop("present", "weighted")


def _extract_topic_terms(clustered: DataFrame) -> dict[int, str]:
    """Return each cluster's top terms: words that are frequent in it and rare in other clusters."""
    cluster_share = col("count") / F.sum("count").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("prediction").orderBy(desc("typicality"), "word")
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    terms = (
        clustered.select("prediction", explode("words").alias("word"))
        .groupBy("prediction", "word")
        .count()
        .withColumn("typicality", col("count") * cluster_share)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= _TERMS_PER_TOPIC)
        .groupBy("prediction")
        .agg(array_join(ranked_words, " "))
    )
    return dict(terms.collect())


def with_topics(
    articles: DataFrame,
    topic_count: int = 12,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Replace ``text`` with a ``topic`` ID and the ``topic_terms`` that describe it.

    Topics are spherical k-means clusters of TF-IDF vectors, which suit headline-length texts better
    than a topic mixture model. Feature hashing uses every word without collecting a vocabulary.
    Topic 0 is the largest. Only articles with no words are assigned ``NO_TOPIC``.
    """
    passthrough_cols = articles.drop("text").columns
    tokenized = materialize(
        articles.select(*passthrough_cols, _words("text").alias("words"))
    )
    has_words = size("words") > 0
    unassigned = tokenized.where(~has_words).select(
        *passthrough_cols, lit(NO_TOPIC).alias("topic"), lit("").alias("topic_terms")
    )
    if tokenized.where(has_words).isEmpty():
        return unassigned

    vectors = materialize(_with_normalized_tf_idf(tokenized.where(has_words)))
    k_means = KMeans(
        k=topic_count, seed=seed, maxIter=max_iterations, distanceMeasure="cosine"
    )
    model = k_means.fit(vectors)
    iterations = model.summary.numIter
    sizes = model.summary.clusterSizes
    status = (
        "converged" if iterations < max_iterations else "stopped without converging"
    )
    log.info("the topics %s after %d iterations", status, iterations)

    clustered = model.transform(vectors)
    terms = _extract_topic_terms(clustered)
    clusters_by_size = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    topic = (array_position(lit(clusters_by_size), col("prediction")) - 1).cast("int")
    topic_terms = lit([terms.get(cluster, "") for cluster in clusters_by_size])
    assigned = clustered.select(
        *passthrough_cols, topic.alias("topic"), topic_terms[topic].alias("topic_terms")
    )
    return assigned.unionByName(unassigned)


def topic_features(
    raw: DataFrame,
    scores: DataFrame,
    calendar: TradingCalendar,
    topic_count: int = 12,
    window: StudyWindow = STUDY_WINDOW,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute features per session and topic. Across topics, they roll up to the daily features."""
    z_scores = session_z_scores(scores, calendar, window).select(
        "raw_id", "session", "sent_z"
    )
    z_scores = materialize(z_scores)
    unmatched_scores = z_scores.join(raw.select("raw_id"), "raw_id", "left_anti")
    articles = join_by_id(raw.select("raw_id", "text"), z_scores)
    articles = articles.unionByName(unmatched_scores, allowMissingColumns=True).drop(
        "raw_id"
    )
    topics = with_topics(articles, topic_count, max_iterations=max_iterations)
    return topics.groupBy("session", "topic", "topic_terms").agg(*z_feature_aggs())
