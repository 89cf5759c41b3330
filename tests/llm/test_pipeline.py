"""Test the pipeline on a synthetic corpus with low-quality text, toxicity, duplicates and PII."""

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from session_signals.llm import queries
from session_signals.sources.scratch import materialize_to_parquet
from tests.helpers import collect_rows, settings, write_parquet
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_words,
)
from tests.llm.test_classifiers import LABELS, ROWS, TRUTH
from tests.llm.test_packing import TOKENIZER


@pytest.fixture
def folder(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", ROWS, DOCUMENTS)
    write_parquet(tmp_path / "labels.parquet", TRUTH, LABELS)
    with settings(spark, {queries.SECRET_CONFIG_KEY: "made-up secret"}):
        yield str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(5)
    clean_text, second_text, third_text = (
        " ".join(generate_words(rng, 200)) for _ in range(3)
    )
    texts = {
        1: clean_text,
        2: clean_text,
        3: f"{clean_text} tata",
        4: f"{second_text} jo@example.com",
        5: third_text.upper().replace(" ", "!! "),
        6: third_text.replace(" ", " zarf ", 9),
    }
    docs_df = input_df = create_documents_df(spark, texts.items())
    expected_ids_per_stage = [{1, 2, 3, 4, 6}, {1, 2, 3, 4}, {1, 4}, {1, 4}]
    for (_, stage), ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_per_stage, strict=True
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder))
        text_by_id = dict(collect_rows(docs_df, "doc_id", "text"))
        assert docs_df.columns == input_df.columns and text_by_id.keys() == ids
    assert (
        text_by_id[1] == clean_text
        and text_by_id[4].startswith(second_text)
        and "jo@" not in text_by_id[4]
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert dict(collect_rows(packed_df, "doc_id", "ids_crc32")) == {
        doc_id: zlib.crc32(np.array([*TOKENIZER.encode(text).ids, 1], "<u4").tobytes())
        for doc_id, text in text_by_id.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, folder, name, stage):
    ids = {
        n
        for (n,) in collect_rows(
            stage(spark, create_documents_df(spark, EDGE_CASE_ROWS), folder), "doc_id"
        )
    }
    assert ids & {-1, -2, -3} == (set() if name == "quality" else {-1, -2, -3})


def test_empty_tables_produce_empty_output(spark, folder):
    write_parquet(f"{folder}/documents.parquet", [], DOCUMENTS)
    write_parquet(f"{folder}/labels.parquet", [], LABELS)
    assert corpus_pipeline.run(spark, folder).isEmpty()
