"""Split texts into passages and extract a fixed-size feature vector for each passage."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kpimart.llm.batches import (
    lengths_to_offsets,
    dictionary_encode_words,
    concat_ranges,
    hash_ngrams,
    sum_segments,
    split_words,
    to_utf8_buffer,
)
from kpimart.runtime import register_module_by_value

register_module_by_value(__name__)

PASSAGE_WORDS = 48
_WORD_BUCKETS = 32
_NGRAM_SIZES = (1, 2, 5)
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
N_FEATURES = len(_CHARACTER_CLASSES) + len(_NGRAM_SIZES) + _WORD_BUCKETS + 6


def _is_duplicate_in_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the values that already occurred earlier in the same group."""
    codes = pa.array(values ^ group_ids).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each full text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text without words yields
    one empty passage. The features describe the passage's character classes, its hashed word counts and how
    much of it repeats earlier content in the same text.
    """
    vocab, codes, text_offsets = dictionary_encode_words(texts)
    n_words = np.diff(text_offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    text_indices = np.repeat(np.arange(len(texts)), n_passages)
    passage_indices = concat_ranges(np.zeros_like(n_passages), n_passages)
    passage_offsets = np.append(
        text_offsets[text_indices]
        + passage_indices * n_words[text_indices] // n_passages[text_indices],
        len(codes),
    )
    sizes = np.diff(passage_offsets)

    def mean_per_passage(word_values: np.ndarray) -> np.ndarray:
        return sum_segments(word_values, passage_offsets, np.float32) / np.maximum(
            sizes, 1
        )

    data, word_offsets = to_utf8_buffer(vocab)
    mean_word_bytes = mean_per_passage(np.diff(word_offsets).astype(np.float32)[codes])
    columns = [
        sizes / PASSAGE_WORDS,
        np.log1p(mean_word_bytes),
        np.log1p(passage_indices),
    ]
    for characters in _CHARACTER_CLASSES:
        lookup_table = np.isin(np.arange(256), list(characters)).tobytes()
        match_positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        counts = np.bincount(
            np.searchsorted(word_offsets, match_positions, side="right") - 1,
            minlength=len(vocab),
        )
        columns.append(
            mean_per_passage(counts.astype(np.float32)[codes])
            / np.maximum(mean_word_bytes, 1)
        )
    for predicate in (pc.utf8_is_alpha, pc.utf8_is_upper):
        columns.append(
            mean_per_passage(predicate(vocab).to_numpy(zero_copy_only=False)[codes])
        )

    word_parts = split_words(vocab)
    hashes = sum_segments(word_parts.hashes(), word_parts.bounds)[codes]
    word_text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    word_positions = concat_ranges(np.zeros_like(n_words), n_words)
    columns.append(
        mean_per_passage((hashes == np.roll(hashes, 1)) & (word_positions > 0))
    )
    for n in _NGRAM_SIZES:
        ngram_ends = np.flatnonzero(word_positions >= n - 1)
        is_repeat = np.zeros(len(hashes), bool)
        is_repeat[ngram_ends] = _is_duplicate_in_group(
            hash_ngrams(hashes, n)[ngram_ends - (n - 1)], word_text_indices[ngram_ends]
        )
        columns.append(mean_per_passage(is_repeat))

    flat_indices = (
        np.repeat(np.arange(len(sizes)) * _WORD_BUCKETS, sizes)
        + hashes.view(np.int64) % _WORD_BUCKETS
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(sizes) * _WORD_BUCKETS
    ).reshape(len(sizes), _WORD_BUCKETS)
    return np.column_stack([*columns, bucket_counts / PASSAGE_WORDS]).astype(
        np.float32
    ), lengths_to_offsets(n_passages)
