"""Test fitted models against brute-force reference solutions or on held-out articles."""

import logging
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from session_signals import schemas
from session_signals.models.calibration import calibrate_scores, fit_calibration
from session_signals.models.text_models import fit_text_model, with_probabilities
from session_signals.models.topics import NO_TOPIC, with_topics
from session_signals.operators.robust import HUBER_DELTA, compute_huber_locations
from session_signals.queries.features import (
    robust_daily_sentiment,
    topic_daily_sentiment,
)
from session_signals.queries.features_sql import (
    BUILD_DAILY_SENTIMENT,
    POINT_IN_TIME_SENTIMENT,
)
from session_signals.queries.market import forecast_next_return
from session_signals.queries.market_sql import AGENT_OBSERVATIONS
from session_signals.queries.publishers import source_session_effects
from session_signals.queries.relevance import learn_relevance_gate
from session_signals.queries.scoring import calibrate_confidence, distil_classifier
from session_signals.queries.shared_sql import (
    IN_WINDOW,
    LABEL_CLASS,
    NYT_SUBSET,
    RAW,
    RELEVANT,
    Z_SCORES,
)
from session_signals.schemas import DOUBLE, LONG, STRING, schema
from session_signals.sources.lookups import create_empty_df, create_local_df
from tests.helpers import (
    NAN,
    assert_same_rows,
    collect_rows,
    create_scores_df,
    score_row,
    fetch_sql_rows,
)

SINCE_2023_FILTER = "event_time_utc >= '2023-01-01'"


@pytest.fixture(params=["sf0.01", "odd_tables", "empty_tables"])
def folder(request, data_dir):
    if request.param.startswith("sf"):
        return f"{data_dir}/{request.param}"
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def huber_by_bisection(values):
    def find_boundary(threshold):
        low, high = min(values) - 2, max(values) + 2
        for _ in range(50):
            mid = (low + high) / 2
            clipped_sum = sum(
                max(-HUBER_DELTA, min(HUBER_DELTA, value - mid)) for value in values
            )
            low, high = (mid, high) if clipped_sum > threshold else (low, mid)
        return low

    return (find_boundary(1e-11) + find_boundary(-1e-11)) / 2


def test_robust_features(spark, folder):
    sessions = fetch_sql_rows(
        f"SELECT session, list(z) FROM {Z_SCORES} WHERE {IN_WINDOW} GROUP BY 1", folder
    )
    assert_same_rows(
        collect_rows(robust_daily_sentiment(spark, folder)),
        [
            (session, len(z), sum(z) / len(z), huber_by_bisection(z))
            for session, z in sessions
        ],
    )


def test_huber_locations_with_flat_regions_and_coincident_knots(spark, as_if_large):
    rng = random.Random(0)
    candidates = [-9.0, -HUBER_DELTA, 0.0, 0.1, HUBER_DELTA, 2 * HUBER_DELTA, 7.0, 40.0]
    groups = [rng.choices(candidates, k=rng.randint(1, 8)) for _ in range(300)] + [
        [-5.0, 9.0] * 200
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    locations_df = compute_huber_locations(
        create_local_df(spark, rows, schema(key=LONG, x=DOUBLE)), "key", "x"
    )
    assert_same_rows(
        collect_rows(locations_df, "key", "centre"),
        list(enumerate(map(huber_by_bisection, groups))),
    )


def test_effects_solve_normal_equations(spark, folder):
    rows = fetch_sql_rows(
        f"SELECT source, session::VARCHAR, score FROM {Z_SCORES} WHERE score NOT NULL",
        folder,
    )
    counts = Counter(
        key
        for source, session, _ in rows
        for key in (("source", source), ("session", session))
    )
    index_by_key = {key: n for n, key in enumerate(counts)}
    normal_matrix = 10 * np.eye(len(counts))
    rhs = np.zeros(len(counts))
    mean = sum(score for *_, score in rows) / max(len(rows), 1)
    for source, session, score in rows:
        indices = [index_by_key["source", source], index_by_key["session", session]]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += score - mean
    effects = np.linalg.solve(normal_matrix, rhs).tolist()
    assert_same_rows(
        collect_rows(source_session_effects(spark, folder)),
        [(*key, counts[key], effect) for key, effect in zip(counts, effects)],
    )


def pool_adjacent_violators(outcomes):
    blocks = []
    for confidence in sorted(outcomes):
        blocks.append([sum(outcomes[confidence]), len(outcomes[confidence]), 1])
        while (
            len(blocks) > 1
            and blocks[-2][0] * blocks[-1][1] > blocks[-1][0] * blocks[-2][1]
        ):
            blocks[-2:] = [[a + b for a, b in zip(*blocks[-2:])]]
    return sorted(outcomes), [
        correct / total for correct, total, size in blocks for _ in range(size)
    ]


def test_calibration(spark, folder):
    rows = fetch_sql_rows(
        """SELECT raw_id, if(isnan(sentiment_score), NULL, sentiment_score), gold_label
        FROM news_scored LEFT JOIN reviewed_labels USING (raw_id)""",
        folder,
    )
    outcomes = defaultdict(list)
    for _, score, gold_label in rows:
        if score and gold_label:
            outcomes[abs(score)].append(
                gold_label == ("positive" if score > 0 else "negative")
            )
    mapping = pool_adjacent_violators(outcomes)
    assert_same_rows(
        collect_rows(calibrate_confidence(spark, folder)),
        [
            (raw_id, score and float(np.sign(score) * np.interp(abs(score), *mapping)))
            for raw_id, score, _ in rows
        ],
    )


def test_calibration_without_reviewed_labels_preserves_scores(spark):
    scores_df = create_scores_df(
        spark,
        [score_row(n, score) for n, score in enumerate([0.3, -1.0, 0.0, NAN, None])],
    )
    mapping = fit_calibration(scores_df, create_empty_df(spark, schemas.VERDICTS))
    assert_same_rows(
        collect_rows(calibrate_scores(scores_df, mapping)),
        list(enumerate([0.3, -1.0, 0.0, None, None])),
    )


def test_forecast(spark, folder):
    rows = fetch_sql_rows(
        f"""SELECT session, [1, own.sent_mean, own.sent_std, ln(own.news_count)], next_return
        FROM ({POINT_IN_TIME_SENTIMENT}) own JOIN ({AGENT_OBSERVATIONS}) USING (session)""",
        folder,
    )
    expected = []
    for year in {session.year for session, *_ in rows}:
        training = [
            (x, y) for session, x, y in rows if session.year < year and y is not None
        ]
        if len(training) >= 10:
            design = np.vstack([[x for x, _ in training], np.eye(4)[1:]])
            weights = np.linalg.lstsq(design, [y for _, y in training] + [0, 0, 0])[0]
            expected += [
                (day, len(training), float(weights @ x), y)
                for day, x, y in rows
                if day.year == year
            ]
    assert_same_rows(collect_rows(forecast_next_return(spark, folder)), expected)


def test_distilled_classifier_beats_majority_class_baseline(spark, data_dir, caplog):
    folder = f"{data_dir}/sf0.01"
    with caplog.at_level(logging.INFO, "session_signals"):
        rows = collect_rows(distil_classifier(spark, folder))
    labelled = [(teacher, predicted) for _, teacher, predicted, _ in rows if teacher]
    majority_count = max(Counter(teacher for teacher, _ in labelled).values())
    match_count = sum(teacher == predicted for teacher, predicted in labelled)
    assert match_count > majority_count + 0.15 * len(labelled)
    assert f"of {len(labelled)} later articles" in caplog.text


def test_distilled_classifier_labels_all_held_out_articles(spark, odd_tables):
    rows = collect_rows(distil_classifier(spark, odd_tables))
    teacher_sql = f"(SELECT raw_id, {LABEL_CLASS} AS label FROM news_scored)"
    expected_sql = f"SELECT raw_id, label FROM {RAW} LEFT JOIN {teacher_sql} USING (raw_id) WHERE {SINCE_2023_FILTER}"
    assert_same_rows(
        [row[:2] for row in rows], fetch_sql_rows(expected_sql, odd_tables)
    )
    assert all(
        label in ("positive", "negative", "neutral") and 0.33 < confidence <= 1
        for *_, label, confidence in rows
    )


def test_relevance_model_matches_or_beats_keyword_filter(spark, data_dir):
    predictions = learn_relevance_gate(spark, f"{data_dir}/sf0.01").dropna().collect()

    def f1_score(column):
        true_positives = sum(row[column] and row.is_finance for row in predictions)
        return (
            2
            * true_positives
            / sum(row[column] + row.is_finance for row in predictions)
        )

    assert f1_score("learned_keep") >= max(0.6, f1_score("keyword_keep"))


def test_relevance_model_classifies_all_held_out_nyt_articles(spark, odd_tables):
    rows = collect_rows(learn_relevance_gate(spark, odd_tables))
    expected_sql = f"""SELECT raw_id, raw_id IN (SELECT raw_id FROM {RELEVANT}), is_finance
        FROM {RAW} LEFT JOIN reviewed_labels USING (raw_id)
        WHERE {SINCE_2023_FILTER} AND subset = {NYT_SUBSET}"""
    assert_same_rows(
        [(row[0], *row[3:]) for row in rows], fetch_sql_rows(expected_sql, odd_tables)
    )
    assert all(0 <= prob <= 1 and keep == (prob >= 0.5) for _, prob, keep, *_ in rows)


def test_text_model_without_training_data_predicts_uniform_probabilities(
    spark, tmp_path
):
    fit_text_model(
        create_empty_df(spark, schema(text=STRING, label=LONG)),
        2,
        str(tmp_path / "model"),
    )
    articles_df = create_local_df(spark, [("anything",), (None,)], schema(text=STRING))
    predictions_df = with_probabilities(articles_df, str(tmp_path / "model"))
    assert collect_rows(predictions_df, "probabilities") == [([0.5, 0.5],)] * 2


def test_topics_separate_synthetic_themes(spark):
    rng = random.Random(0)
    themes = {
        "oil": "crude barrel refinery tanker drilling",
        "food": "recipe oven saffron pastry lentil",
    }
    sizes = {"oil": 90, "food": 50}
    rows = [
        (name, " ".join(rng.sample(words.split(), 4)))
        for name, words in themes.items()
        for _ in range(sizes[name])
    ]
    rows += [("none", None), ("none", "the 42"), ("none", "It is")]
    topics = collect_rows(
        with_topics(
            create_local_df(spark, rows, schema(theme=STRING, text=STRING)),
            topic_count=2,
        )
    )
    assert Counter(row[:2] for row in topics) == {
        ("oil", 0): 90,
        ("food", 1): 50,
        ("none", NO_TOPIC): 3,
    }
    assert all(
        set(terms.split()) == set(themes.get(theme, "").split())
        for theme, _, terms in topics
    )


def test_articles_with_only_rare_words_are_assigned_topics(spark, caplog):
    digit_to_letter = str.maketrans("0123456789", "абвгдежзик")
    rows = [(str(number).translate(digit_to_letter),) for number in range(60_000)]
    with caplog.at_level(logging.INFO, "session_signals"):
        topics_df = with_topics(
            create_local_df(spark, rows, schema(text=STRING)), 3, max_iterations=1
        )
    assert topics_df.where(topics_df.topic != NO_TOPIC).count() == len(rows)
    assert "stopped without converging after 1 iterations" in caplog.text


def test_topic_features_sum_to_daily_features(spark, folder):
    totals_df = (
        topic_daily_sentiment(spark, folder)
        .groupBy("session")
        .sum("news_count", "sent_sum")
    )
    expected_sql = (
        f"SELECT session, news_count, sent_sum FROM ({BUILD_DAILY_SENTIMENT})"
    )
    assert_same_rows(collect_rows(totals_df), fetch_sql_rows(expected_sql, folder))
