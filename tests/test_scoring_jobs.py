"""Tests for the keyword filter, classifiers and scoring jobs, using synthetic articles."""

import logging
import math
import re
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from session_signals import schemas
from session_signals.config import NEWSPAPER_SUBSET
from session_signals.functions.labels import SENTIMENT_CLASSES, signed_score
from session_signals.models.catalog import token_weight_model
from session_signals.models.classifiers import TokenWeightClassifier
from session_signals.operators.relevance import KeywordGate
from session_signals.operators.scoring import classify
from session_signals.plans.maintenance import repair_scores
from session_signals.plans.scoring import score_backlog, score_store
from session_signals.schemas import DOUBLE, STRING, schema
from session_signals.sources.lookups import create_empty_df, create_local_df
from tests.helpers import (
    NAN,
    CountingModel,
    crash_before_commit,
    create_raw_df,
    raw_row,
    collect_rows,
    create_scores_df,
    score_row,
    write_parquet,
)

GATE = KeywordGate()


def get_scored_ids(store):
    return sorted(raw_id for (raw_id,) in collect_rows(store.scores.read(), "raw_id"))


def test_keyword_filter_matches_literal_substrings_in_newspaper_articles(spark):
    matching = [
        "STOCKS fall",
        "Crispy recipes",
        "A window opens",
        "The Fed meets",
        "the S&P",
        "İPO",
    ]
    non_matching = [
        "Blame the Fed.",
        "Meet the CEO",
        "A super day",
        "Garden show",
        "",
        None,
    ]
    rows = [
        raw_row(0, text, subset=subset)
        for text in matching + non_matching
        for subset in (NEWSPAPER_SUBSET, "x")
    ]
    for subset, text, passes in collect_rows(
        create_raw_df(spark, rows), "subset", "text", GATE.passes()
    ):
        assert passes is (subset == "x" or text in matching), text


def test_empty_keyword_filter_drops_entire_filtered_subset(spark):
    raw_df = create_raw_df(
        spark, [raw_row(1, "stock", subset=NEWSPAPER_SUBSET), raw_row(2, "stock")]
    )
    assert collect_rows(raw_df.where(KeywordGate(()).passes()), "raw_id") == [(2,)]


def test_keyword_filter_matches_every_keyword_in_long_list(spark):
    keyword_filter = KeywordGate(tuple(f"<{number}>" for number in range(1000)))
    rows = [raw_row(n, f"a <{n}> b", subset=NEWSPAPER_SUBSET) for n in range(1100)]
    matched_ids = collect_rows(
        create_raw_df(spark, rows).where(keyword_filter.passes()), "raw_id"
    )
    assert sorted(matched_ids) == [(n,) for n in range(1000)]


def test_signed_score_takes_sign_from_label(spark):
    expected = (
        dict.fromkeys(["positive", "POS", "neg_pos"], 0.9)
        | dict.fromkeys(["negative", "Neg"], -0.9)
        | dict.fromkeys(["neutral", "LABEL_0", "", None], 0.0)
    )
    df = create_local_df(
        spark, [(label, 0.9) for label in expected], schema(label=STRING, sure=DOUBLE)
    )
    assert dict(collect_rows(df, "label", signed_score("label", "sure"))) == expected


def test_token_weight_classifier_handles_ties_unknown_words_and_token_limit():
    classifier = TokenWeightClassifier(
        {"up": (3, 0, 0), "down": (0, 3, 0), "[CLS]": (0, 0, 1)}, SENTIMENT_CLASSES, 4
    )
    labels, confidences = classifier(
        ["", "Down,éUP!", " down unheard ", "x y down up up up"]
    )
    assert labels == ["neutral", "positive", "negative", "negative"]
    assert confidences[2] == pytest.approx(math.e / (1 + math.e + math.exp(1 / 3)))


def test_unknown_model_name_raises(spark):
    with pytest.raises(ValueError, match="no model named base"):
        token_weight_model(create_empty_df(spark, schemas.WEIGHTS), "base").load()


def test_null_predictions_score_zero(spark):
    classified_df = classify(
        create_raw_df(spark, [raw_row(1, None)]), lambda texts: ([None], [None])
    )
    assert collect_rows(
        classified_df, "sentiment_label", "confidence", "sentiment_score"
    ) == [("", 0.0, 0.0)]


def test_scores_only_backlog_and_rerun_is_noop(spark, store):
    raw_df = create_raw_df(
        spark,
        [
            raw_row(1, "scored before"),
            raw_row(2, "gains", time=None),
            raw_row(3, "bank losses", subset=NEWSPAPER_SUBSET),
            raw_row(4, "garden show", subset=NEWSPAPER_SUBSET),
        ],
    )
    store.scores.append(
        create_scores_df(spark, [score_row(1, None), score_row(99, 0.25)])
    )
    model_spy = CountingModel(spark)

    report = score_backlog(raw_df, store.scores, GATE, model_spy.model)
    assert (report.raw_rows, report.rows_to_score) == (4, 2)
    assert (report.already_scored, report.total_when_done) == (2, 4)
    assert (report.gated_total, report.gated_kept) == (2, 1)
    assert dict(collect_rows(store.scores.read(), "raw_id", "sentiment_score")) == {
        1: None,
        2: 0.55,
        3: -0.61,
        99: 0.25,
    }

    rerun_report = score_backlog(raw_df, store.scores, GATE, model_spy.model)
    assert (rerun_report.raw_rows, rerun_report.commits, rerun_report.finished) == (
        4,
        [],
        True,
    )
    assert (model_spy.loads, model_spy.texts) == (1, 2)


def test_crash_loses_at_most_one_chunk(spark, store, as_if_large):
    raw_df = create_raw_df(spark, [raw_row(n, "same text") for n in range(60)])
    with crash_before_commit(store.scores, after=2):
        score_backlog(
            raw_df, store.scores, GATE, CountingModel(spark).model, min_chunks=4
        )
    committed_count = len(get_scored_ids(store))
    assert 0 < committed_count < 60

    model_spy = CountingModel(spark)
    score_backlog(raw_df, store.scores, GATE, model_spy.model, min_chunks=4)
    assert get_scored_ids(store) == list(range(60))
    assert model_spy.texts == 60 - committed_count


def test_incremental_run_scans_only_potentially_changed_rows(spark, store):
    def append_raw(*rows):
        store.raw.append(create_raw_df(spark, rows).withColumn("feed", lit("any")))

    def score_and_count_scanned(keyword_filter=GATE):
        return score_store(store, keyword_filter, CountingModel(spark).model).raw_rows

    append_raw(raw_row(1, "a"), raw_row(2, "garden show", subset=NEWSPAPER_SUBSET))
    assert (score_and_count_scanned(), score_and_count_scanned()) == (2, 0)
    append_raw(raw_row(3, "b"))
    with crash_before_commit(store.scores):
        score_and_count_scanned()
    assert (score_and_count_scanned(), get_scored_ids(store)) == (1, [1, 3])
    store.keep_scores(store.scores.read().where("raw_id = 3"))
    assert (score_and_count_scanned(), get_scored_ids(store)) == (3, [1, 3])
    assert (
        score_and_count_scanned(KeywordGate(("garden",))),
        get_scored_ids(store),
    ) == (3, [1, 2, 3])


def test_table_rejects_scores_from_different_model(spark, store):
    raw_df = create_raw_df(spark, [raw_row(1, "a"), raw_row(2, "b")])
    score_backlog(raw_df, store.scores, GATE, CountingModel(spark, "first").model)
    store.keep_scores(store.scores.read().where("raw_id = 1"))
    with pytest.raises(ValueError, match="holds scores of model first"):
        score_backlog(raw_df, store.scores, GATE, CountingModel(spark, "second").model)
    assert get_scored_ids(store) == [1]


def test_interrupted_repair_preserves_valid_scores(spark, store, tmp_path):
    articles = [
        raw_row(1, "sound"),
        raw_row(2, "stale"),
        raw_row(3, "empty"),
        raw_row(4, "missing"),
    ]
    scores = [
        score_row(1, 0.25),
        score_row(2, 0.5, source="Other"),
        score_row(3, NAN),
        score_row(9, 0.5),
    ]
    store.adopt(
        write_parquet(tmp_path / "raw.parquet", articles, schemas.RAW),
        write_parquet(tmp_path / "scores.parquet", scores, schemas.SCORES),
    )
    with pytest.raises(Exception, match="made-up failure"):
        repair_scores(store, GATE, CountingModel(spark, poison="missing").model)
    assert collect_rows(store.scores.read()) == scores[:1]

    model_spy = CountingModel(spark)
    repair_scores(store, GATE, model_spy.model)
    assert get_scored_ids(store) == [1, 2, 3, 4] and model_spy.texts == 3
    assert {
        action
        for _, action in collect_rows(repair_scores(store, GATE, model_spy.model))
    } == {"kept"}


def test_large_backlog_is_logged_first_then_filtered_and_shuffled_once(
    spark, store, tmp_path, as_if_large, capsys, caplog
):
    rows = [raw_row(n, "bank gains", subset=NEWSPAPER_SUBSET) for n in range(20)]
    store.adopt(write_parquet(tmp_path / "raw.parquet", rows, schemas.RAW))

    def explain(scores_df, **_):
        assert "rows_to_score=20" in caplog.text
        scores_df.explain("formatted")

    with (
        caplog.at_level(logging.INFO, "session_signals"),
        mock.patch.object(store.scores, "append", explain),
    ):
        score_backlog(store.raw.read(), store.scores, GATE, CountingModel(spark).model)
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+).*?\n(.*?)\n\n", capsys.readouterr().out, re.M | re.S
    )
    nodes_with_text = [name for name, details in plan_nodes if "text#" in details]
    assert [
        nodes_with_text.count(name) for name in ("Exchange", "ArrowEvalPython", "Sort")
    ] == [1, 1, 0]


def test_batch_size_does_not_affect_predictions():
    weights = {"up": (3, 0, 0), "down": (0, 3, 0)}
    texts = ["up", "down x", "", "up", "down"]
    unbatched, batched = (
        TokenWeightClassifier(weights, SENTIMENT_CLASSES, 9, size)(texts)
        for size in (None, 2)
    )
    assert unbatched == batched
