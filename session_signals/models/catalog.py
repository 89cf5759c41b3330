"""Catalog of named sentiment models used by the scoring jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from session_signals.config import MAX_TOKENS
from session_signals.functions.labels import SENTIMENT_CLASSES
from session_signals.models.classifiers import (
    OnnxClassifier,
    TokenWeightClassifier,
    TransformerClassifier,
)
from session_signals.operators.scoring import Classifier
from session_signals.sources.lookups import collect_bounded

# Hugging Face Hub ID of the pretrained financial sentiment model.
FINANCIAL_TRANSFORMER = "ProsusAI/finbert"
MAX_VOCABULARY = 1_000_000

_NETWORK_ROWS_PER_TASK = 10_000
_LINEAR_ROWS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class Model:
    """A lazily loaded classifier and the name its scores are stored under.

    Jobs call ``load`` only when there are rows to score. ``rows_per_task`` is roughly the number of
    rows one task can classify in a few minutes, and determines how often a long run commits.
    """

    name: str
    load: Callable[[], Classifier]
    rows_per_task: int = _NETWORK_ROWS_PER_TASK


def token_weight_model(
    weights: DataFrame,
    name: str,
    max_tokens: int = MAX_TOKENS,
    batch_size: int | None = None,
) -> Model:
    """Create a linear model from the per-token class weights stored under ``name``."""

    @cache
    def load() -> Classifier:
        model_weights = weights.where(col("model") == name).select(
            "token", *[f"w_{c}" for c in SENTIMENT_CLASSES]
        )
        rows = collect_bounded(model_weights, MAX_VOCABULARY, f"tokens in model {name}")
        if not rows:
            raise ValueError(f"the weights table has no model named {name}")
        weights_by_token = {row[0]: row[1:] for row in rows}
        return TokenWeightClassifier(
            weights_by_token, SENTIMENT_CLASSES, max_tokens, batch_size
        )

    return Model(name, load, _LINEAR_ROWS_PER_TASK)


def transformer_model(
    name: str = FINANCIAL_TRANSFORMER,
    max_tokens: int = MAX_TOKENS,
    batch_size: int | None = None,
) -> Model:
    """Create a pretrained transformer model from a Hub ID or a directory all executors can read."""
    return Model(name, lambda: TransformerClassifier(name, max_tokens, batch_size))


def onnx_model(
    model_dir: str,
    name: str,
    max_tokens: int = MAX_TOKENS,
    batch_size: int | None = None,
) -> Model:
    """Create a model from a transformer's ONNX export in a directory all executors can read."""
    return Model(name, lambda: OnnxClassifier(model_dir, max_tokens, batch_size))
