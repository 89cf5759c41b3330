"""Model-agnostic score explanations, computed by classifying parts of each article."""

import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    split,
    try_divide,
)

from session_signals.config import MAX_TOKENS
from session_signals.functions.labels import label_class, signed_score
from session_signals.operators.scoring import PREDICTION_TYPE, Classifier, predict_batch

# Keep batches small, because each article is classified once per distinct word.
_ARTICLES_PER_CALL = 100


def compute_sentence_scores(articles: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute sentence counts by sentiment, mean sentence score and article score per ``raw_id``.

    A sentence ends at a full stop, exclamation or question mark followed by a space, and must
    contain an ASCII letter or digit. Sentences stay in an array column, so there is no shuffle.
    """

    @arrow_udf(f"array<{PREDICTION_TYPE}>")
    def predict_each(text_lists: pa.Array) -> pa.Array:
        offsets = text_lists.offsets.to_numpy()
        predictions = predict_batch(classifier, text_lists.flatten().to_pylist())
        return pa.ListArray.from_arrays(offsets - offsets[0], predictions)

    def to_score(pred: Column) -> Column:
        return signed_score(pred["sentiment_label"], pred["confidence"])

    def count_sentences(sentiment: str) -> Column:
        matches = F.filter(
            sentence_preds,
            lambda pred: label_class(pred["sentiment_label"]) == sentiment,
        )
        return size(matches).cast("long").alias(f"{sentiment}_count")

    text = coalesce("text", lit(""))
    sentences = F.filter(
        split(text, "(?<=[.!?]) "), lambda segment: segment.rlike("[A-Za-z0-9]")
    )
    sentence_preds = F.slice("answers", 2, size("answers"))
    score_sum = aggregate(
        sentence_preds, lit(0.0), lambda acc, pred: acc + to_score(pred)
    )
    return articles.withColumn(
        "answers", predict_each(array_prepend(sentences, text))
    ).select(
        "raw_id",
        size(sentence_preds).cast("long").alias("sentence_count"),
        count_sentences("positive"),
        count_sentences("negative"),
        try_divide(score_sum, size(sentence_preds)).alias("sentence_mean"),
        to_score(col("answers")[0]).alias("article_score"),
    )


def word_influence(
    articles: DataFrame, classifier: Classifier, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Compute the leave-one-out score change and label flip count for each ``token``.

    Articles are tokenized into lower-cased runs of ASCII letters and digits and truncated to fit
    ``max_tokens``, including the start token. The ablated texts are built and classified inside
    each task, so only partial aggregates per token are shuffled.
    """

    def ablate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            text for batch in batches for text in batch["text"].to_pylist() if text
        )
        for chunk in batched(texts, _ARTICLES_PER_CALL):
            full_texts = []
            article_indices = []
            tokens = []
            ablated_texts = []
            for text in chunk:
                words = (
                    " ".join(re.findall("[A-Za-z0-9]+", text)[: max_tokens - 1])
                    .lower()
                    .split()
                )
                for token in dict.fromkeys(words):
                    article_indices.append(len(full_texts))
                    tokens.append(token)
                    ablated_texts.append(
                        " ".join([word for word in words if word != token])
                    )
                full_texts.append(" ".join(words))
            if tokens:
                full_preds = predict_batch(classifier, full_texts)
                ablated_preds = predict_batch(classifier, ablated_texts)
                yield pa.record_batch(
                    [tokens, full_preds.take(article_indices), ablated_preds],
                    ["token", "old", "new"],
                )

    full_score, ablated_score = (
        signed_score(f"{n}.sentiment_label", f"{n}.confidence") for n in ("old", "new")
    )
    is_flipped = col("old.sentiment_label") != col("new.sentiment_label")
    return (
        articles.select("text")
        .mapInArrow(
            ablate_tokens, f"token string, old {PREDICTION_TYPE}, new {PREDICTION_TYPE}"
        )
        .select(
            "token",
            is_flipped.alias("flips"),
            (full_score - ablated_score).alias("effect"),
        )
        .groupBy("token")
        .agg(
            count("*").alias("article_count"),
            count_if("flips").alias("flip_count"),
            avg("effect").alias("mean_effect"),
            avg(F.abs("effect")).alias("mean_abs_effect"),
        )
    )
