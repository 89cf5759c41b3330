"""Compare every query that can be expressed in SQL with its DuckDB reference statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from session_signals.queries import (
    coverage,
    coverage_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    publishers,
    publishers_sql,
    relevance,
    relevance_sql,
    scoring,
    scoring_sql,
    upkeep,
    upkeep_sql,
)
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    NON_UTC_ZONE_SETTINGS,
    assert_matches_sql,
    settings,
)

MODULES = [
    (ingest, ingest_sql),
    (relevance, relevance_sql),
    (scoring, scoring_sql),
    (features, features_sql),
    (coverage, coverage_sql),
    (publishers, publishers_sql),
    (market, market_sql),
    (upkeep, upkeep_sql),
]

STATEMENTS = {
    getattr(query_module, name.lower()): statement
    for query_module, sql_module in MODULES
    for name, statement in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
} | {
    ingest.ingest_news: ingest_sql.LOADED_ARTICLES_WITHOUT_IDS,
    ingest.ingest_resume: ingest_sql.LOADED_ARTICLES_WITHOUT_IDS,
    upkeep.merge_redelivered_feeds: upkeep_sql.MERGED_ARTICLES_WITHOUT_IDS,
    upkeep.reload_keeping_scores: upkeep_sql.RELOADED_SCORES_WITHOUT_IDS,
    upkeep.backfill_year: upkeep_sql.BACKFILLED_ARTICLES_WITHOUT_IDS,
}

QUERIES_REQUIRING_SCORES = {
    features.build_daily_sentiment,
    upkeep.feeds_to_daily_sentiment,
    upkeep.run_configured_study,
    upkeep.update_daily_sentiment,
}


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def outcomes(request, spark):
    """Check the selected queries concurrently, because one small query leaves most cores idle."""
    fixture_name = request.param
    data_dir = request.getfixturevalue(fixture_name)

    def check_query(query):
        if fixture_name == "empty_tables" and query in QUERIES_REQUIRING_SCORES:
            with pytest.raises(ValueError, match="no score has an event time"):
                query(spark, data_dir)
        else:
            assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)

    items = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in items)
    selected_queries = [
        case["query"] for case in cases if case["outcomes"] == fixture_name
    ]
    spark_conf = (
        LARGE_DATA_SETTINGS | NON_UTC_ZONE_SETTINGS
        if fixture_name == "odd_tables"
        else {}
    )
    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(check_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(outcomes, query):
    outcomes[query].result()
