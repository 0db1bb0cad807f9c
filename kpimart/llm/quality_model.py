"""A quality classifier that learns passage-level attention from document-level labels.

The model uses the gated attention of Ilse et al., "Attention-based Deep Multiple Instance Learning" (2018).
Each passage is encoded and given an attention weight, and the weighted sum is scored. A single low-quality
passage can therefore determine the score of a long document, without any passage-level labels.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from kpimart.llm.batches import (
    lengths_to_offsets,
    array_from_buffer,
    map_text_slices,
    concat_ranges,
    slice_text_batches,
    to_utf8_buffer,
)
from kpimart.llm.columns import (
    draw,
    select_id_and_text,
    text_or_empty,
    with_struct_fields,
)
from kpimart.llm.passages import N_FEATURES, extract_passage_features
from kpimart.runtime import register_module_by_value

register_module_by_value(__name__)

_ENCODED, _ATTENTION = 24, 12
_STEPS, _BATCH = 900, 48
_RATE, _DECAY = 0.01, 0.05
_FEATURE_LIMIT = 8
_SLICE_BYTES = 1 << 20


class Weights(NamedTuple):
    """Model parameters. ``encoder`` embeds a passage; ``content``, ``gate`` and ``attention`` compute its weight."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class QualityModel(NamedTuple):
    center: np.ndarray
    spread: np.ndarray
    weights: Weights

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            (features - self.center) / self.spread, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise the hidden layers randomly and the output layer to zero, so an untrained model scores 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        0.3 * init_layer(N_FEATURES, _ENCODED),
        np.zeros(_ENCODED),
        init_layer(_ENCODED, _ATTENTION),
        init_layer(_ENCODED, _ATTENTION),
        init_layer(_ATTENTION),
        np.zeros(_ENCODED),
        np.zeros(1),
    )


def forward(weights: Weights, passages: np.ndarray, offsets: np.ndarray) -> Activations:
    """Run the forward pass on the bags of ``passages`` delimited by ``offsets``. Bags must be non-empty."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    encoded = np.tanh(passages @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    attention_logits = (content * gate) @ weights.attention
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, starts), sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, passages, offsets
    )
    errors = (scores - labels) / len(labels)
    sizes = np.diff(offsets)
    weighted_errors = attention * np.repeat(errors, sizes)
    d_attention_logits = weighted_errors * (
        encoded @ weights.output - np.repeat(pooled @ weights.output, sizes)
    )
    d_product = np.outer(d_attention_logits, weights.attention)
    d_content = d_product * gate * (1 - content**2)
    d_gate = d_product * content * gate * (1 - gate)
    d_encoded = (
        np.outer(weighted_errors, weights.output)
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    d_preactivation = d_encoded * (1 - encoded**2)
    return Weights(
        passages.T @ d_preactivation,
        d_preactivation.sum(axis=0),
        encoded.T @ d_content,
        encoded.T @ d_gate,
        d_attention_logits @ (content * gate),
        errors @ pooled,
        errors.sum(keepdims=True),
    )


def _train(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Train on random mini-batches of bags using Adam with weight decay."""
    rng = np.random.default_rng(0)
    if not len(labels):
        return QualityModel(
            np.zeros(N_FEATURES), np.ones(N_FEATURES), init_weights(rng)
        )
    model = QualityModel(
        features.mean(axis=0, dtype=float),
        features.std(axis=0) + 0.05,
        init_weights(rng),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model.weights] for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step, learning_rate in enumerate(
        np.linspace(_RATE, 0, _STEPS, endpoint=False), 1
    ):
        batch = rng.integers(len(labels), size=_BATCH)
        passages = model.standardised(
            features[concat_ranges(offsets[batch], sizes[batch])]
        )
        grads = compute_gradients(
            model.weights, passages, lengths_to_offsets(sizes[batch]), labels[batch]
        )
        for param, grad, m, v in zip(
            model.weights, grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= learning_rate * (
                m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                + _DECAY * param
            )
    return model


def _build_training_bags(
    batches: Iterable[pa.RecordBatch], max_passages: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        features, offsets = extract_passage_features(batch["text"])
        sizes = np.diff(offsets)
        n_sampled = np.minimum(sizes, max_passages)
        bag_indices = np.repeat(np.arange(len(batch)), n_sampled)
        positions = concat_ranges(np.zeros_like(n_sampled), n_sampled)
        sampled_features = features[
            offsets[bag_indices]
            + positions * sizes[bag_indices] // n_sampled[bag_indices]
        ].astype(np.float16)
        bags = array_from_buffer(
            sampled_features.ravel(), N_FEATURES * lengths_to_offsets(n_sampled)
        )
        yield batch.select(["draw", "label"]).append_column("bag", bags)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_passages: int = 128
) -> QualityModel:
    """Fit a model on the ``docs`` labelled 0 or 1 in ``labels (doc_id, label)``, ignoring other labels and null ids.

    Samples at most ``max_rows`` documents and ``max_passages`` evenly spaced passages per document, which also
    bounds the sample's size in bytes. Duplicate labels are averaged. With no labels, the model always scores 0.5.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).dropna(subset="doc_id")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .withColumn("draw", draw())
    )
    examples = select_id_and_text(docs).join(
        broadcast(doc_labels.orderBy("draw").limit(max_rows)), "doc_id"
    )
    build_bags = partial(_build_training_bags, max_passages=max_passages)
    bags = examples.mapInArrow(build_bags, "draw double, label double, bag binary")
    sample = bags.orderBy("draw", "bag").limit(max_rows).toArrow()
    data, byte_offsets = to_utf8_buffer(sample["bag"].combine_chunks())
    features = data.view(np.float16).reshape(-1, N_FEATURES).astype(np.float32)
    return _train(
        features, byte_offsets // (2 * N_FEATURES), sample["label"].to_numpy()
    )


def _score(texts: pa.Array, model: QualityModel) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    activations = forward(model.weights, model.standardised(features), offsets)
    starts, sizes = offsets[:-1], np.diff(offsets)
    max_attention = np.maximum.reduceat(activations.attention, starts)
    max_indices = np.flatnonzero(
        activations.attention == np.repeat(max_attention, sizes)
    )
    columns = [
        activations.scores,
        sizes,
        max_indices[np.searchsorted(max_indices, starts)] - starts,
        max_attention,
    ]
    return pa.StructArray.from_arrays(
        columns, ["score", "n_passages", "key_passage", "key_weight"]
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` to each document: the probability of label 1, based on all ``n_passages`` passages.

    ``key_passage`` is the index of the passage with the highest attention (the first on ties), and ``key_weight``
    is its attention weight. Null or empty text is scored as one empty passage. Rows are scored independently, so
    duplicate rows and null ids are preserved. Output columns overwrite any of the same name; all others pass through.
    """

    @arrow_udf("score double, n_passages long, key_passage long, key_weight double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_text_slices(batches, partial(_score, model=model), _SLICE_BYTES)

    return with_struct_fields(docs, score(text_or_empty()))
