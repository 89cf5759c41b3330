"""Classifiers that run inside Spark tasks and map texts to labels and confidence scores.

Both transformer backends load their model lazily, once per Python worker, on the first batch. Only
the executors therefore need the backend's packages and the model files.
"""

import json
import string
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

from session_signals.workers import get_or_create_per_process

# Pickle these classes by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Predictions = tuple[list[str], list[float]]

ACCELERATOR_BATCH = 128
CPU_BATCH = 32

# Translation table that lowercases ASCII letters, keeps digits and maps all other bytes to spaces.
_TOKEN_BYTES = (string.ascii_letters + string.digits).encode()
_TOKEN_TRANSLATION_TABLE = bytes(
    byte if byte in _TOKEN_BYTES else ord(" ") for byte in range(256)
).lower()


def _get_top_classes(logits: np.ndarray, classes: Sequence[str]) -> Predictions:
    """Return each row's argmax class (the first on ties) and its softmax probability."""
    confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    return [classes[index] for index in logits.argmax(axis=1)], confidences.tolist()


def _predict_in_batches(
    predict: Callable[[list[str]], Iterable[tuple[str, float]]],
    texts: list[str],
    batch_size: int,
) -> Predictions:
    """Deduplicate texts to save costly inference, and batch them by length to reduce padding."""
    predictions = {}
    for batch in batched(sorted(dict.fromkeys(texts), key=len), batch_size):
        predictions.update(zip(batch, predict(list(batch)), strict=True))
    return [predictions[text][0] for text in texts], [
        predictions[text][1] for text in texts
    ]


def _get_assigned_gpu() -> int:
    """Return the index of the GPU assigned to this task, or 0 if Spark does not schedule GPUs."""
    task_context = TaskContext.get()
    gpus = task_context.resources().get("gpu") if task_context else None
    return int(gpus.addresses[0]) if gpus and gpus.addresses[0].isdigit() else 0


class TokenWeightClassifier:
    """Linear classifier in which each class's logit is its mean weight over the text's tokens.

    Text is tokenized into ``[CLS]`` followed by lowercased ASCII alphanumeric sequences, truncated
    to ``max_tokens``. Out-of-vocabulary tokens have weight 0.
    """

    def __init__(
        self,
        weights: Mapping[str, Sequence[float]],
        classes: Sequence[str],
        max_tokens: int,
        batch_size: int | None = None,
    ) -> None:
        self._batch_size = batch_size
        self._classes = tuple(classes)
        self._max_tokens = max_tokens
        self._vocabulary = pa.array(list(weights), pa.large_string())
        # The last row holds the zero weights for out-of-vocabulary tokens.
        self._weights = np.array([*weights.values(), [0.0] * len(classes)])

    def __call__(self, texts: list[str]) -> Predictions:
        if self._batch_size is None:
            return self._predict(texts)
        return _predict_in_batches(
            lambda batch: zip(*self._predict(batch)), texts, self._batch_size
        )

    def _predict(self, texts: list[str]) -> Predictions:
        normalized = [
            (b"[CLS] " + text.encode().translate(_TOKEN_TRANSLATION_TABLE)).rstrip()
            for text in texts
        ]
        all_tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.large_string()))
        tokens = pc.list_slice(all_tokens, 0, self._max_tokens)
        lengths = tokens.value_lengths().to_numpy()
        token_ids = (
            pc.index_in(tokens.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        weight_sums = np.add.reduceat(
            self._weights[token_ids], lengths.cumsum() - lengths
        )
        return _get_top_classes(weight_sums / lengths[:, None], self._classes)


class TransformerClassifier:
    """Pretrained model run with ``transformers`` and ``torch``, loaded by Hub ID or directory."""

    def __init__(
        self, model: str, max_tokens: int, batch_size: int | None = None
    ) -> None:
        self._model = model
        self._batch_size = batch_size
        self._max_tokens = max_tokens

    @cached_property
    def _device(self) -> str:
        import torch

        if torch.cuda.is_available():
            return f"cuda:{_get_assigned_gpu() % torch.cuda.device_count()}"
        return "mps" if torch.backends.mps.is_available() else "cpu"

    @cached_property
    def _network(self):
        import transformers

        options = {"model": self._model, "device": self._device}
        cache_key = "transformers pipeline", self._model, self._device
        return get_or_create_per_process(
            cache_key, lambda: transformers.pipeline("text-classification", **options)
        )

    def _predict(self, texts: list[str]) -> Iterable[tuple[str, float]]:
        predictions = self._network(
            texts, batch_size=len(texts), truncation=True, max_length=self._max_tokens
        )
        return [
            (prediction.get("label"), prediction.get("score"))
            for prediction in predictions
        ]

    def __call__(self, texts: list[str]) -> Predictions:
        default_batch_size = CPU_BATCH if self._device == "cpu" else ACCELERATOR_BATCH
        return _predict_in_batches(
            self._predict, texts, self._batch_size or default_batch_size
        )


class OnnxClassifier:
    """A network exported to a folder of ``model.onnx``, ``tokenizer.json`` and ``config.json``."""

    _CUDA = "CUDAExecutionProvider"

    def __init__(
        self, folder: str, max_tokens: int, batch_size: int | None = None
    ) -> None:
        self._folder = folder
        self._batch_size = batch_size
        self._max_tokens = max_tokens

    @cached_property
    def _classes(self) -> list[str]:
        labels = json.loads(Path(self._folder, "config.json").read_text())["id2label"]
        return [labels[key] for key in sorted(labels, key=int)]

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self._folder}/tokenizer.json")
        tokenizer.enable_truncation(self._max_tokens)
        tokenizer.enable_padding()
        return tokenizer

    @cached_property
    def _network(self):
        return get_or_create_per_process(
            ("onnx session", self._folder, _get_assigned_gpu()), self._load_network
        )

    def _load_network(self):
        import onnxruntime

        task_context = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_context.cpus() if task_context else 1
        providers = ["CPUExecutionProvider"]
        if self._CUDA in onnxruntime.get_available_providers():
            providers.insert(0, (self._CUDA, {"device_id": _get_assigned_gpu()}))
        return onnxruntime.InferenceSession(
            f"{self._folder}/model.onnx", options, providers
        )

    def _predict(self, texts: list[str]) -> Iterable[tuple[str, float]]:
        encodings = self._tokenizer.encode_batch(texts)
        available_inputs = {
            "input_ids": [encoding.ids for encoding in encodings],
            "attention_mask": [encoding.attention_mask for encoding in encodings],
            "token_type_ids": [encoding.type_ids for encoding in encodings],
        }
        input_names = (node.name for node in self._network.get_inputs())
        logits = self._network.run(
            None, {name: np.int64(available_inputs[name]) for name in input_names}
        )[0]
        return zip(*_get_top_classes(logits, self._classes))

    def __call__(self, texts: list[str]) -> Predictions:
        default_batch_size = (
            ACCELERATOR_BATCH
            if self._CUDA in self._network.get_providers()
            else CPU_BATCH
        )
        return _predict_in_batches(
            self._predict, texts, self._batch_size or default_batch_size
        )
