"""The keyword filter that selects finance-related articles, and reports for tuning it."""

import hashlib
import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from session_signals import schemas
from session_signals.config import FINANCE_KEYWORDS, NEWSPAPER_SUBSET
from session_signals.functions.keywords import contains_any, keywords_in
from session_signals.functions.text import distinct_words
from session_signals.sources.lookups import collect_bounded, create_local_df

MAX_KEYWORDS = 5_000


@dataclass(frozen=True)
class KeywordGate:
    """Require a keyword in the text of articles in ``subset``. All other articles pass."""

    keywords: tuple[str, ...] = FINANCE_KEYWORDS
    subset: str = NEWSPAPER_SUBSET

    @classmethod
    def from_keywords(cls, keywords: DataFrame) -> Self:
        """Build a filter from a table with one lower-case ``keyword`` per row."""
        rows = collect_bounded(
            keywords.select("keyword"), MAX_KEYWORDS, "gate keywords"
        )
        return cls(tuple(sorted({row.keyword for row in rows})))

    @property
    def digest(self) -> str:
        """A hash of the subset and keywords, independent of keyword order."""
        definition = json.dumps([self.subset, sorted(self.keywords)])
        return hashlib.blake2b(definition.encode(), digest_size=12).hexdigest()

    def applies(self) -> Column:
        return col("subset") == self.subset

    def has_keyword(self, at_word_start: bool = False) -> Column:
        return contains_any(col("text"), self.keywords, at_word_start)

    def passes(self) -> Column:
        """Return whether an article is relevant. Only texts in ``subset`` are searched."""
        subset_text = when(self.applies(), col("text"))
        return ~self.applies() | contains_any(subset_text, self.keywords)


def count_keyword_hits(raw: DataFrame, keyword_filter: KeywordGate) -> DataFrame:
    """Count each keyword's matches in the filtered subset.

    Reports the articles it matches in total, as the only matching keyword, and only mid-word.
    """
    is_only_match = (size("found") == 1).alias("is_sole")
    hits = (
        raw.where(keyword_filter.applies())
        .select(keywords_in(col("text"), keyword_filter.keywords).alias("found"))
        # Use explode_outer so that Spark does not repeat the search in an inferred filter.
        .select(is_only_match, explode_outer("found").alias("keyword", "starts_word"))
        .groupBy("keyword")
        .agg(
            count("*").alias("hit_count"),
            count_if("is_sole").alias("sole_count"),
            count_if(~col("starts_word")).alias("inside_count"),
        )
    )
    keywords = create_local_df(
        raw.sparkSession,
        [(word,) for word in keyword_filter.keywords],
        schemas.KEYWORDS,
    )
    return keywords.join(hits, "keyword", "left").fillna(0)


def suggest_keywords(
    raw: DataFrame, keyword_filter: KeywordGate, top_n: int = 100, min_kept: int = 5
) -> DataFrame:
    """Return the ``top_n`` words most typical of kept articles that also occur in dropped ones."""
    sort_order = [desc("kept_share"), desc("kept_count"), asc("token")]
    kept_count = col("kept_count")
    dropped_count = col("dropped_count")
    return (
        raw.where(keyword_filter.applies())
        .withColumn("kept", keyword_filter.has_keyword())
        .select(
            "kept", explode(distinct_words(col("text"), min_letters=3)).alias("token")
        )
        .groupBy("token")
        .agg(
            count_if("kept").alias("kept_count"),
            count_if(~col("kept")).alias("dropped_count"),
        )
        .where((kept_count >= min_kept) & (dropped_count >= 1))
        .withColumn("kept_share", kept_count / (kept_count + dropped_count))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
        .select("token", "position", "kept_count", "dropped_count", "kept_share")
    )


def evaluate_filter_rules(labeled_df: DataFrame, *rule_cols: str) -> DataFrame:
    """Evaluate boolean rule columns against ``is_finance``.

    Returns one row per rule with its confusion matrix counts, precision and recall.
    """
    is_finance = col("is_finance")

    def build_confusion_matrix(rule_col: str) -> Column:
        is_kept = col(rule_col)
        return struct(
            lit(rule_col).alias("rule"),
            count_if(is_kept & is_finance).alias("kept_finance"),
            count_if(is_kept & ~is_finance).alias("kept_other"),
            count_if(~is_kept & is_finance).alias("dropped_finance"),
            count_if(~is_kept & ~is_finance).alias("dropped_other"),
        )

    true_positives = col("kept_finance")
    return (
        labeled_df.agg(array(*map(build_confusion_matrix, rule_cols)).alias("rules"))
        .select(inline("rules"))
        .withColumn(
            "gate_precision",
            try_divide(true_positives, true_positives + col("kept_other")),
        )
        .withColumn(
            "gate_recall",
            try_divide(true_positives, true_positives + col("dropped_finance")),
        )
    )


def evaluate_keyword_filter(
    raw: DataFrame, annotations: DataFrame, keyword_filter: KeywordGate
) -> DataFrame:
    """Evaluate substring and word-start matching against human annotations.

    Keywords are matched before the join, so no article text is shuffled.
    """
    predictions = raw.where(keyword_filter.applies()).select(
        "raw_id",
        keyword_filter.has_keyword().alias("substring"),
        keyword_filter.has_keyword(at_word_start=True).alias("word_start"),
    )
    labeled_df = predictions.join(
        annotations.where(col("is_finance").isNotNull()), "raw_id"
    )
    return evaluate_filter_rules(labeled_df, "substring", "word_start")
