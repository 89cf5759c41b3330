"""Tests for the toxicity and quality classifiers on held-out documents."""

import math
import pickle
import random
import zlib
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest

from session_signals.llm import queries
from session_signals.llm.labels import in_fold, join_labels
from session_signals.llm.quality import TrainingConfig, fit_quality
from session_signals.llm.toxicity import ToxicityModel, fit_toxicity
from session_signals.schemas import LONG, schema
from session_signals.sources.lookups import create_local_df
from tests.helpers import assert_same_rows, collect_rows, write_parquet
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
)

LABELS = schema(doc_id=LONG, quality=LONG, toxic=LONG)
# Nonsense words that stand in for toxic terms.
INSULTS = ["grobnik", "zarf", "blorpish"]
FAST_TRAINING = TrainingConfig(
    documents_per_shard=100, epochs=2, min_steps=1_000, bucket_bits=14
)


def generate_labeled_corpus(count):
    """Generate rows and labels. Every fifth document is toxic and every fourth is low quality."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(count):
        words = generate_words(rng, rng.randint(60, 200))
        is_toxic = doc_id % 5 == 0
        is_low_quality = doc_id % 4 == 0
        if is_low_quality:
            words = rng.choice(
                [[f"{word.upper()}!!" for word in words], sorted(words[:9] * 15)]
            )
        for _ in range(len(words) // 30 if is_toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return rows, labels


ROWS, TRUTH = generate_labeled_corpus(400)


def scores(model, spark, rows):
    if isinstance(model, ToxicityModel):
        return collect_rows(model.scores(create_documents_df(spark, rows)))
    return collect_rows(create_documents_df(spark, rows), "doc_id", model.score("text"))


@pytest.fixture(scope="module")
def toxicity(spark):
    edge_case_labels = [(doc_id, 0, 0) for doc_id, _ in EDGE_CASE_ROWS]
    labels_df = create_local_df(spark, TRUTH[:300] + edge_case_labels, LABELS)
    return fit_toxicity(create_documents_df(spark, ROWS + EDGE_CASE_ROWS), labels_df)


@pytest.fixture(scope="module")
def quality(spark):
    edge_case_labels = [(doc_id, 1, 0) for doc_id, _ in EDGE_CASE_ROWS]
    labels_df = create_local_df(spark, TRUTH[:300] + edge_case_labels, LABELS)
    return fit_quality(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        labels_df,
        training=FAST_TRAINING,
    )


@pytest.mark.parametrize(("name", "column"), [("quality", 1), ("toxicity", 2)])
def test_classifies_held_out_documents(spark, request, name, column):
    held_out = scores(request.getfixturevalue(name), spark, ROWS[300:])
    assert (
        sum((score >= 0.7) != TRUTH[doc_id][column] for doc_id, score in held_out) <= 2
    )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_score_depends_only_on_text_and_handles_edge_cases(spark, request, name):
    model = request.getfixturevalue(name)
    isolated_scores = scores(model, spark, EDGE_CASE_ROWS)
    mixed_scores = scores(model, spark, ROWS[:50] + EDGE_CASE_ROWS[::-1])
    assert_same_rows(
        [row for row in mixed_scores if row[0] not in range(50)], isolated_scores
    )
    assert len(isolated_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in isolated_scores
    )
    assert [dict(isolated_scores)[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]
    assert scores(model, spark, []) == []


def test_long_text_is_scored_without_truncation(spark, toxicity, quality):
    rng = random.Random(1)
    clean_text = " ".join(generate_words(rng, 200_000))
    toxic_text = " ".join(f"{word} zarf" for word in generate_words(rng, 10_000))
    all_caps_text = " ".join(
        f"{word.upper()}!!" for word in generate_words(rng, 200_000)
    )
    rows = list(
        enumerate(
            [clean_text, f"{clean_text} {toxic_text}", f"{clean_text} {all_caps_text}"]
        )
    )
    toxicity_scores, quality_scores = (
        dict(scores(model, spark, rows)) for model in (toxicity, quality)
    )
    assert (
        toxicity_scores[0] < 0.7 <= toxicity_scores[1]
        and quality_scores[2] < 0.7 <= quality_scores[0]
    )


def test_language_model_probabilities_sum_to_one(spark, toxicity):
    texts = [text.lower().replace("!", "") for _, text in ROWS[:300]]
    vocabulary = sorted({word for text in texts for word in text.split()})
    rows = [(0, "ta"), *[(1, f"ta {word}") for word in vocabulary]]
    likelihoods_df = toxicity.log_likelihoods(create_documents_df(spark, rows))
    means = [(row["doc_id"], row) for row in likelihoods_df.collect()]
    for name in ("ordinary", "toxic"):
        (prefix_log_prob,) = (mean[name] for is_bigram, mean in means if not is_bigram)
        total = sum(
            math.exp(2 * mean[name] - prefix_log_prob)
            for is_bigram, mean in means
            if is_bigram
        )
        assert 0.99 < total <= 1 + 1e-5


@pytest.mark.parametrize("limit", [0, 300])
def test_broadcast_respects_size_limit_and_preserves_scores(
    spark, toxicity, as_if_large, limit
):
    docs_df = create_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    labels_df = create_local_df(
        spark, TRUTH[:300] + [(doc_id, 0, 0) for doc_id, _ in EDGE_CASE_ROWS], LABELS
    )
    model = fit_toxicity(docs_df, labels_df, hot_ngrams=limit)
    assert (
        min(1, limit)
        <= max(len(lookup.keys) for lookup in model.hot.value.values())
        <= limit
    )
    assert_same_rows(
        collect_rows(model.log_likelihoods(docs_df)),
        collect_rows(toxicity.log_likelihoods(docs_df)),
    )
    assert (model.slope, model.intercept) == pytest.approx(
        (toxicity.slope, toxicity.intercept)
    )


def get_shuffle_file_sizes(spark):
    """Return the local session's shuffle file sizes, skipping files Spark deletes concurrently."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def test_rare_bigram_join_preserves_scores_and_cleans_up_shuffle_files(
    spark, toxicity, as_if_large
):
    docs_df = create_documents_df(spark, ROWS + EDGE_CASE_ROWS)
    labels_df = create_local_df(
        spark, TRUTH[:300] + [(doc_id, 0, 0) for doc_id, _ in EDGE_CASE_ROWS], LABELS
    )
    existing_files = get_shuffle_file_sizes(spark)
    model = fit_toxicity(docs_df, labels_df, hot_ngrams=2_000)
    likelihoods = collect_rows(model.log_likelihoods(docs_df))
    leftover_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
    assert leftover_bytes < sum(len(text) for _, text in ROWS) / 10
    assert [key for key, lookup in model.hot.value.items() if lookup.others.any()] == [
        "pair"
    ]
    assert_same_rows(likelihoods, collect_rows(toxicity.log_likelihoods(docs_df)))


def test_broadcast_is_compressed_when_pickled(toxicity):
    lookup = toxicity.hot.value["pair"]
    serialized = pickle.dumps(lookup)
    assert len(serialized) < (lookup.keys.nbytes + lookup.values.nbytes) / 2
    assert (pickle.loads(serialized).values == lookup.values).all()


def test_learns_rare_toxic_phrase_among_millions_of_bigrams(spark):
    # Synthetic corpus with 12 million bigram occurrences, of which three are the toxic phrase.
    filler = " ".join(f"w{number}" for number in range(3_000))
    docs_df = spark.range(4_100, numPartitions=8).selectExpr(
        "id as doc_id", f"if(id in (1, 3, 5), 'grobnik zarf', '{filler}') as text"
    )
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 as toxic")
    model = fit_toxicity(docs_df, labels_df, deviations=1.0)
    test_df = create_documents_df(spark, [(0, "grobnik zarf"), (1, "never seen")])
    seen, unseen = sorted(model.log_likelihoods(test_df).collect())
    assert seen["toxic"] > seen["ordinary"] > unseen["ordinary"] + 1


def test_drop_toxic_distinguishes_rows_with_duplicate_ids(spark, toxicity):
    non_toxic_rows = [(doc_id, ROWS[301][1]) for doc_id in (1, 1, None)] + [(1, None)]
    docs_df = create_documents_df(
        spark, [*non_toxic_rows, (1, ROWS[305][1]), (None, ROWS[305][1])]
    )
    docs_df = docs_df.withColumnRenamed("label", "tag")
    filtered_df = toxicity.drop_toxic(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(collect_rows(filtered_df, "doc_id", "text"), non_toxic_rows)


def test_empty_training_set_yields_default_scores(spark):
    empty_dfs = create_documents_df(spark, []), create_local_df(spark, [], LABELS)
    assert scores(fit_toxicity(*empty_dfs), spark, [(1, "any text")]) == [(1, 0.0)]
    assert scores(
        fit_quality(*empty_dfs, training=FAST_TRAINING), spark, [(1, "any text")]
    ) == [(1, 0.5)]


def test_training_is_independent_of_partitioning(spark):
    labels_df = create_local_df(spark, TRUTH, LABELS)
    training = replace(FAST_TRAINING, epochs=1, max_documents=90)
    first, second = (
        fit_quality(
            create_documents_df(spark, ROWS).repartition(num_partitions),
            labels_df,
            training=training,
        )
        for num_partitions in (1, 5)
    )
    assert (first.log_odds.value == second.log_odds.value).all()


def test_join_labels_drops_invalid_labels_and_limits_sample_size(spark, as_if_large):
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (999, 1),
    ]
    labels_df = create_local_df(spark, [(*row, None) for row in label_rows], LABELS)
    docs_df = create_documents_df(spark, [*ROWS[:6], (None, "no id")])
    assert sorted(
        collect_rows(join_labels(docs_df, labels_df, "quality"), "doc_id", "label")
    ) == [(0, 1), (4, 0)]
    assert join_labels(docs_df, labels_df, "quality", max_documents=1).count() == 1


@pytest.mark.parametrize(
    ("query", "fold"),
    [(queries.toxicity_scores, (1, 3)), (queries.quality_scores, (2, 4))],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, fold):
    held_out = [
        row for row in TRUTH if zlib.crc32(str(row[0]).encode()) % fold[1] == fold[0]
    ]
    write_parquet(tmp_path / "documents.parquet", ROWS, DOCUMENTS)
    write_parquet(tmp_path / "labels.parquet", held_out, LABELS)
    predictions = collect_rows(query(spark, str(tmp_path)))
    assert {doc_id for doc_id, is_held_out, *_ in predictions if is_held_out} == {
        row[0] for row in held_out
    }
    assert len({score for _, _, score, _ in predictions}) == 1
    assert collect_rows(create_documents_df(spark, [(None, "")]), in_fold(*fold)) == [
        (False,)
    ]


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_held_out_accuracy_on_sample_tables(spark, sample_tables, query, column, least):
    labels_df = queries.read_table(spark, sample_tables, "labels")
    predictions_df = (
        query(spark, sample_tables).where("held_out").join(labels_df, "doc_id")
    )
    is_correct = [
        predicted == label
        for predicted, label in collect_rows(predictions_df, "predicted", column)
    ]
    assert sum(is_correct) >= least * len(is_correct)
