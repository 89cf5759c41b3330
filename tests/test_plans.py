"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from session_signals.operators.features import daily_features
from session_signals.operators.ingest import select_accepted_articles, with_event_times
from session_signals.operators.scoring import find_unscored_articles
from session_signals.operators.skew import BROADCAST_LIMIT_SETTING
from session_signals.queries import (
    coverage,
    features,
    market,
    relevance,
    scoring,
    upkeep,
)
from session_signals.queries.tables import Tables
from tests.helpers import settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.fixture
def explain(spark, as_if_large, capsys):
    def get_plan(df, mode="formatted"):
        capsys.readouterr()
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def find_plan_nodes(plan, operator):
    return re.findall(rf"^\(\d+\) {operator}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def test_ingest_parses_metadata_once_without_shuffle_or_python_udf(
    spark, odd_tables, explain
):
    articles_df = select_accepted_articles(
        with_event_times(Tables(spark, odd_tables).delivered())
    )
    plan = explain(articles_df)
    assert plan.count("from_json(") == 1
    assert not find_plan_nodes(plan, "Exchange") and "Python" not in plan
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(articles_df, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_daily_features_use_single_pruned_scan_and_no_join(spark, odd_tables, explain):
    tables = Tables(spark, odd_tables)
    plan = explain(daily_features(tables.scores(), tables.calendar()))
    [scan] = find_plan_nodes(plan, "Scan parquet")
    assert (
        "struct<event_time_utc:timestamp,source:string,sentiment_score:double>" in scan
    )
    assert "IsNotNull(event_time_utc)" in scan
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query", [features.subset_daily_sentiment, market.source_return_correlation]
)
def test_session_expression_is_not_inlined_into_filters(
    spark, odd_tables, explain, query
):
    assert "from_utc_timestamp" not in "".join(
        find_plan_nodes(explain(query(spark, odd_tables)), "Filter")
    )


@pytest.mark.parametrize(
    "query",
    [
        coverage.weekly_coverage,
        features.keyword_monthly_sentiment,
        features.model_change_impact,
        features.publication_time_sentiment,
        features.repeat_free_sentiment,
        features.ticker_daily_sentiment,
        relevance.gate_accuracy,
        relevance.keyword_candidates,
        relevance.keyword_hits,
        scoring.classify_articles,
        scoring.relevance_report,
        scoring.scoring_backlog,
        upkeep.score_link_audit,
    ],
)
def test_article_text_is_not_shuffled_and_udfs_run_once(
    spark, odd_tables, explain, query
):
    plan = explain(query(spark, odd_tables))
    assert not re.search(
        r"\b(text|extra_fields)#", "".join(find_plan_nodes(plan, "Exchange"))
    )
    udf_call_ids = re.findall(
        r"\)#(\d+)", "".join(find_plan_nodes(plan, "ArrowEvalPython"))
    )
    assert len(udf_call_ids) == len(set(udf_call_ids))
    assert "BatchEvalPython" not in plan


def test_only_unscored_article_text_is_shuffled(spark, explain):
    raw_df = spark.range(1_000).select(
        col("id").alias("raw_id"), F.hex("id").alias("text")
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        unscored_df = find_unscored_articles(raw_df, raw_df.where("raw_id % 10 > 0"))
    plan = explain(unscored_df)
    [bitmap_join] = find_plan_nodes(plan, "BroadcastHashJoin")
    assert "LeftSemi" in bitmap_join and not find_plan_nodes(plan, "Sort")
    assert sorted(unscored_df.collect()) == [(n, f"{n:X}") for n in range(0, 1_000, 10)]
