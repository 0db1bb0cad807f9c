"""Language identification using mean-pooled hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It has a fixed
size and is trained by stochastic gradient descent on a bounded sample. Its probabilities and rejection
threshold are calibrated on held-out documents.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    substr,
    xxhash64,
)

from kpimart.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_words,
    map_text_slices,
    concat_ranges,
    sum_segments,
    slice_text_batches,
    to_utf8_buffer,
)
from kpimart.llm.columns import draw, text_or_empty, with_struct_fields
from kpimart.operators.groups import broadcast_if_small
from kpimart.runtime import checkpointed, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_SUBWORD_CHARS = 4
EXCERPT_CHARS = (5, 15, 50, 160)
MIN_THRESHOLD = 0.7

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_STEPS, _BATCH = 1200, 32
_EMBEDDING_RATE, _OUTPUT_RATE = 4.0, 0.002
_CALIBRATION_EVERY = 8
_SUBWORD_COUNT_CAP = 4000
_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Language classifier. Logits are scaled by ``sharpness * subwords ** growth``, as longer texts give more evidence."""

    languages: Sequence[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = MIN_THRESHOLD

    def probabilities(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        clipped_counts = np.clip(n_subwords, 1, _SUBWORD_COUNT_CAP)
        return _softmax(
            logits * (self.sharpness * clipped_counts**self.growth)[:, None]
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, including boundary markers. Return bucket ids and per-word offsets."""
    normalised = pc.utf8_lower(pc.ascii_trim(words, string.punctuation + string.digits))
    delimited = pc.if_else(
        pc.equal(normalised, ""),
        normalised,
        pc.binary_join_element_wise("", normalised, "", " "),
    )
    lengths = pc.utf8_length(delimited).to_numpy()
    code_points = np.frombuffer(
        to_utf8_buffer(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    remaining_chars = (
        (np.repeat(np.cumsum(lengths), lengths) - np.arange(len(code_points)))
        .clip(0, MAX_SUBWORD_CHARS)
        .astype(np.int8)
    )

    padded = np.concatenate([code_points, np.zeros(MAX_SUBWORD_CHARS, np.uint32)])
    buckets = np.empty((len(code_points), MAX_SUBWORD_CHARS), np.uint32)
    hash_state = np.uint32(0)
    for offset in range(MAX_SUBWORD_CHARS):
        hash_state = (
            hash_state ^ padded[offset : offset + len(code_points)]
        ) * _HASH_MULTIPLIER
        buckets[:, offset] = hash_state >> np.uint32(32 - _BUCKET_BITS)
    counts = sum(np.maximum(lengths - offset, 0) for offset in range(MAX_SUBWORD_CHARS))
    return buckets[
        remaining_chars[:, None] > np.arange(MAX_SUBWORD_CHARS, dtype=np.int8)
    ].astype(np.intp), lengths_to_offsets(counts)


def _mean_pool_subwords(
    texts: pa.Array, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean subword embedding and subword count. Word sums are computed once per distinct word."""
    words, word_ids, text_offsets = dictionary_encode_words(texts)
    buckets, word_offsets = _hash_subwords(words)
    counts = sum_segments(np.diff(word_offsets)[word_ids], text_offsets)
    sums = [
        sum_segments(
            sum_segments(row[buckets], word_offsets)[word_ids], text_offsets, np.float64
        )
        for row in embeddings
    ]
    return np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None], counts


def _train_sgd(
    texts: pa.Array, targets: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and output weights with SGD. Embeddings start at zero so unseen subwords stay neutral."""
    rng = np.random.default_rng(0)
    words, word_ids, text_offsets = dictionary_encode_words(texts)
    buckets, word_offsets = _hash_subwords(words)
    n_words = np.diff(text_offsets)
    n_subwords = np.diff(word_offsets)
    subwords_per_text = sum_segments(n_subwords[word_ids], text_offsets)
    embeddings = np.zeros((_EMBEDDING_DIM, 1 << _BUCKET_BITS), np.float32)
    output_weights = rng.normal(0, 1, (_EMBEDDING_DIM, n_languages))
    for lr_scale in np.linspace(1, 0, _STEPS, endpoint=False):
        batch = rng.integers(len(targets), size=_BATCH)
        batch_word_ids = word_ids[concat_ranges(text_offsets[batch], n_words[batch])]
        batch_buckets = buckets[
            concat_ranges(word_offsets[batch_word_ids], n_subwords[batch_word_ids])
        ]
        counts = subwords_per_text[batch]
        hidden = (
            np.add.reduceat(
                embeddings.take(batch_buckets, axis=1),
                lengths_to_offsets(counts)[:-1],
                axis=1,
            )
            / counts
        )
        logit_grads = _softmax(hidden.T @ output_weights)
        logit_grads[np.arange(_BATCH), targets[batch]] -= 1
        updates = (
            lr_scale * _EMBEDDING_RATE * (output_weights @ logit_grads.T) / counts
        ).astype(np.float32)
        for dimension, update in zip(embeddings, updates):
            np.subtract.at(dimension, batch_buckets, np.repeat(update, counts))
        output_weights -= lr_scale * _OUTPUT_RATE * hidden @ logit_grads
    return embeddings, output_weights


def _embed_batches(
    batches: Iterable[pa.RecordBatch], embeddings: np.ndarray, keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    filtered_batches = (
        batch.filter(np.isin(batch["key"].to_numpy(), keys)) for batch in batches
    )
    for batch in slice_text_batches(filtered_batches, _SLICE_BYTES):
        hidden, counts = _mean_pool_subwords(batch["text"], embeddings)
        yield pa.record_batch(
            {"key": batch["key"], "hidden": list(hidden), "count": counts}
        )


def _embed_sampled_texts(
    sampled: DataFrame, model: LanguageModel, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``_mean_pool_subwords`` results for ``keys`` in the given order. The texts stay on the executors."""
    embed_partition = partial(_embed_batches, embeddings=model.embeddings, keys=keys)
    embedded = sampled.mapInArrow(
        embed_partition, "key long, hidden array<double>, count long"
    ).toArrow()
    ordered = embedded.take(
        pc.index_in(pa.array(keys), embedded["key"].combine_chunks())
    )
    return np.stack(ordered["hidden"].to_numpy()), ordered["count"].to_numpy()


def _calibrate_model(
    model: LanguageModel, hidden: np.ndarray, counts: np.ndarray, targets: np.ndarray
) -> LanguageModel:
    # As in Platt scaling, smooth the targets to avoid overconfidence when the sample has no errors.
    smoothed_targets = (
        np.eye(len(model.languages))[targets] * len(targets) + 1 / len(model.languages)
    ) / (len(targets) + 1)
    logits = hidden @ model.output
    grid = product(np.geomspace(0.02, 4, 24), np.linspace(0, 0.6, 7))
    return max(
        (
            model._replace(sharpness=sharpness, growth=growth)
            for sharpness, growth in grid
        ),
        key=lambda candidate: (
            smoothed_targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum(),
    )


def _select_threshold(
    probabilities: np.ndarray, targets: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, at least ``MIN_THRESHOLD``, at which accepted predictions reach ``precision``."""
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == targets
    candidates = np.unique(
        np.maximum([0, *np.nextafter(scores[~is_correct], 2)], MIN_THRESHOLD)
    )
    return next(
        threshold
        for threshold in candidates.tolist()
        if is_correct[scores >= threshold].sum()
        >= precision * (scores >= threshold).sum()
    )


def _sample_stratified(labelled: DataFrame, n_rows: int) -> DataFrame:
    """Sample about ``n_rows`` rows with an equal quota per ``label``, without shuffling the rows."""
    rows = labelled.dropna(subset="label").withColumn("draw", draw())
    label_counts = broadcast_if_small(rows.groupBy("label").count())
    return rows.join(label_counts, "label").filter(
        col("draw") * col("count") * label_counts.count() < n_rows
    )


def fit_language_model(
    docs: DataFrame, max_rows: int = 12_000, precision: float = 0.99
) -> LanguageModel:
    """Fit a classifier on ``docs (doc_id, text, lang)``, ignoring rows with a null language or no letters.

    At most ``max_rows`` rows are sampled, with an equal quota per language. Each row contributes excerpts of
    ``EXCERPT_CHARS`` characters at pseudorandom offsets, which also bounds the sample's size in bytes. One
    row in eight is held out. Held-out excerpts and full texts calibrate the scores, and the full texts
    determine the threshold at which accepted predictions reach ``precision``.
    """
    labelled = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        col("lang").cast("string").alias("label"),
    )
    starts = (
        pmod(xxhash64("doc_id", lit(n)), greatest(length("text") - n, lit(1)))
        for n in EXCERPT_CHARS
    )
    excerpts = array(
        *(
            substr("text", start.cast("int") + 1, lit(n))
            for start, n in zip(starts, EXCERPT_CHARS)
        )
    )
    sampled = checkpointed(
        _sample_stratified(labelled, max_rows).withColumn(
            "key", monotonically_increasing_id()
        )
    )
    sampled_excerpts = sampled.select(
        "draw", "label", excerpts.alias("excerpts"), "key"
    )
    sample = (
        sampled_excerpts.orderBy(sampled_excerpts.columns).limit(max_rows).toArrow()
    )

    texts = sample["excerpts"].combine_chunks().flatten().cast(pa.string())
    valid_indices = np.flatnonzero(_has_letter(texts))
    if not len(valid_indices):
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))
    texts = texts.take(valid_indices)
    row_indices = valid_indices // len(EXCERPT_CHARS)
    languages, targets = np.unique(
        sample["label"].to_numpy()[row_indices], return_inverse=True
    )
    is_holdout = np.zeros(len(row_indices), bool)
    for target in range(len(languages)):
        is_holdout |= np.isin(
            row_indices,
            np.unique(row_indices[targets == target])[
                _CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY
            ],
        )
    model = LanguageModel(
        languages.tolist(),
        *_train_sgd(texts.filter(~is_holdout), targets[~is_holdout], len(languages)),
    )
    if not is_holdout.any():
        return model

    holdout_rows, first_excerpt = np.unique(row_indices[is_holdout], return_index=True)
    hidden, counts = _embed_sampled_texts(
        sampled, model, sample["key"].to_numpy()[holdout_rows]
    )
    full_text_data = hidden, counts, targets[is_holdout][first_excerpt]
    excerpt_data = (
        *_mean_pool_subwords(texts.filter(is_holdout), model.embeddings),
        targets[is_holdout],
    )
    model = _calibrate_model(
        model, *map(np.concatenate, zip(full_text_data, excerpt_data))
    )
    return model._replace(
        threshold=_select_threshold(
            model.probabilities(hidden @ model.output, counts),
            full_text_data[2],
            precision,
        )
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _predict(batches: Iterable[pa.Array], model: LanguageModel) -> Iterator[pa.Array]:
    # Mean pooling is linear, so apply the output layer first when that leaves fewer dimensions to pool.
    embeddings, output_weights = model.embeddings, model.output
    if len(model.languages) < len(embeddings):
        embeddings, output_weights = (output_weights.T @ embeddings).astype(
            np.float32
        ), np.eye(len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        if model.languages:
            hidden, counts = _mean_pool_subwords(texts, embeddings)
            has_letter = _has_letter(texts)
            probabilities = model.probabilities(hidden @ output_weights, counts)[
                has_letter
            ]
            label_indices[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        rejected = (scores < model.threshold) | (scores == 0)
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), scores, rejected],
            ["lang_pred", "score", "rejected"],
        )

    return map_text_slices(batches, predict, _SLICE_BYTES)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text, adding ``lang_pred``, ``score`` and ``rejected`` to ``docs``.

    Texts scoring below the model's threshold are rejected but still report their top prediction. Ties are
    broken alphabetically. Null texts, texts with no letters, and all texts scored by an empty model are
    labelled ``und`` with score 0 and rejected. Rows are scored independently, so duplicate rows and null
    ids are preserved. Existing columns with an output column's name are overwritten; all others pass through.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _predict(batches, model)

    return with_struct_fields(docs, predict(text_or_empty()))
