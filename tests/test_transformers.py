"""Tests for the ONNX and PyTorch runtimes, using a stub and a toy model with a two-word vocabulary."""

import json
import math
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from session_signals.models.catalog import onnx_model, transformer_model
from session_signals.operators.relevance import KeywordGate
from session_signals.plans.scoring import score_backlog
from tests.helpers import create_raw_df, raw_row, collect_rows

# The padding embedding would dominate the logits if the attention mask were not applied.
EMBEDDINGS = {
    "[PAD]": (0, 99, 0),
    "[UNK]": (0, 0, 0),
    "[CLS]": (0, 0, 1),
    "gains": (2, 0, 0),
    "losses": (0, 2, 0),
}
FLOAT = 1
INT64 = 7
INT_ATTRIBUTE = 2
STRING_ATTRIBUTE = 3


def encode_varint(value):
    return (
        bytes([value & 127 | 128]) + encode_varint(value >> 7)
        if value > 127
        else bytes([value])
    )


def encode_protobuf_message(*fields):
    """Encode (field number, value) pairs as a protobuf message, the format used by ONNX files."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def build_embedding_sum_model():
    """Build an ONNX model whose logits are the sum of the unmasked tokens' embeddings."""

    def make_node(op_type, inputs, output, *attribute_fields):
        attributes = (
            [(5, encode_protobuf_message(*attribute_fields))]
            if attribute_fields
            else []
        )
        return 1, encode_protobuf_message(
            *((1, name) for name in inputs), (2, output), (4, op_type), *attributes
        )

    def make_value_info(name, elem_type):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, elem_type))))),
        )

    embeddings = np.float32(list(EMBEDDINGS.values()))
    to_float = (1, "to"), (3, FLOAT), (20, INT_ATTRIBUTE)
    masked_sum = (1, "equation"), (4, "btc,bt->bc"), (20, STRING_ATTRIBUTE)
    graph = encode_protobuf_message(
        make_node("Gather", ["table", "input_ids"], "vectors"),
        make_node("Cast", ["attention_mask"], "mask", *to_float),
        make_node("Einsum", ["vectors", "mask"], "logits", *masked_sum),
        (2, "summing"),
        (
            5,
            encode_protobuf_message(
                (1, len(embeddings)),
                (1, 3),
                (2, FLOAT),
                (8, "table"),
                (9, embeddings.tobytes()),
            ),
        ),
        (11, make_value_info("input_ids", INT64)),
        (11, make_value_info("attention_mask", INT64)),
        (12, make_value_info("logits", FLOAT)),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 17)))
    )


@pytest.fixture
def exported_model(tmp_path):
    vocab = {token: token_id for token_id, token in enumerate(EMBEDDINGS)}
    tokenizer = Tokenizer(models.WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", vocab["[CLS]"])]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    labels = {"2": "neutral", "0": "positive", "1": "negative"}
    (tmp_path / "config.json").write_text(json.dumps({"id2label": labels}))
    (tmp_path / "model.onnx").write_bytes(build_embedding_sum_model())
    return onnx_model(str(tmp_path), "summing")


def test_onnx_model_scores_backlog_on_executors(spark, store, exported_model):
    confidence = math.exp(2) / (math.exp(2) + math.exp(1) + 1)
    expected = [
        ("gains", "positive", confidence),
        ("heavy losses", "negative", -confidence),
        (None, "neutral", 0.0),
        ("word " * 254 + "gains", "positive", confidence),
        ("word " * 255 + "gains", "neutral", 0.0),
    ] * 20
    raw_df = create_raw_df(
        spark, [raw_row(n, text) for n, (text, _, _) in enumerate(expected)]
    )
    score_backlog(raw_df, store.scores, KeywordGate(), exported_model)
    assert sorted(
        collect_rows(
            store.scores.read(), "raw_id", "sentiment_label", "sentiment_score"
        )
    ) == [
        (n, label, pytest.approx(score)) for n, (_, label, score) in enumerate(expected)
    ]


@pytest.mark.parametrize(
    ("gpus", "mps", "device", "batch_sizes"),
    [(2, True, "cuda:0", [40]), (0, True, "mps", [40]), (0, False, "cpu", [32, 8])],
)
def test_torch_runtime_loads_model_once_and_batches_inputs(
    monkeypatch, gpus, mps, device, batch_sizes
):
    # torch and transformers are stubbed, so this checks the calls rather than real inference.
    load_calls, inference_calls = [], []

    def fake_pipeline(texts, **options):
        inference_calls.append(options)
        return [{"label": text.upper(), "score": len(text)} for text in texts]

    def load_pipeline(task, **options):
        load_calls.append((task, options))
        return fake_pipeline

    fake_torch = SimpleNamespace(
        cuda=SimpleNamespace(is_available=lambda: gpus > 0, device_count=lambda: gpus),
        backends=SimpleNamespace(mps=SimpleNamespace(is_available=lambda: mps)),
    )
    monkeypatch.setitem(sys.modules, "torch", fake_torch)
    monkeypatch.setitem(
        sys.modules, "transformers", SimpleNamespace(pipeline=load_pipeline)
    )

    classifier = transformer_model("some/model").load()
    assert not load_calls
    texts = ["x" * length for length in range(40, 0, -1)] * 2
    assert classifier(texts) == (
        [text.upper() for text in texts],
        list(map(len, texts)),
    )
    assert load_calls == [
        ("text-classification", {"model": "some/model", "device": device})
    ]
    assert inference_calls == [
        {"batch_size": n, "truncation": True, "max_length": 256} for n in batch_sizes
    ]


def test_tasks_on_same_worker_share_model_instance(exported_model):
    serialized = cloudpickle.dumps(exported_model.load())
    first = cloudpickle.loads(serialized)
    second = cloudpickle.loads(serialized)
    assert first is not second and first._network is second._network
