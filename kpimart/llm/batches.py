"""Vectorised helpers for Arrow text batches on executors: slicing by size, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kpimart.runtime import register_module_by_value

register_module_by_value(__name__)

WHITESPACE_BYTES = b" \t\n\v\f\r"

# SplitMix64 constants.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with roughly ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        splits = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // slice_bytes)) + 1
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *splits, len(batch)])
            if end > start
        )


def map_text_slices(
    columns: Iterable[pa.Array], func: Callable[[pa.Array], pa.Array], slice_bytes: int
) -> Iterator[pa.Array]:
    """Apply ``func`` to each text array one slice at a time, yielding one concatenated result per array."""
    for texts in columns:
        slices = slice_text_batches([pa.record_batch({"text": texts})], slice_bytes)
        yield pa.concat_arrays([func(batch["text"]) for batch in slices])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous UTF-8 bytes and the offsets of ``texts``, which must not contain nulls."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffer(
    values: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a zero-copy Arrow array from the bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    offsets = lengths_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment, returning zero for empty ones. The last offset must equal ``len(values)``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive hashes into an n-gram hash, indexed by start position."""
    n_ngrams = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_ngrams]
    return mix_bits(combined)


class TokenizedTexts(NamedTuple):
    """A batch of texts split into words, with ASCII letters lowercased.

    Word ``i`` is ``data[edges[2 * i]:edges[2 * i + 1]]``, and text ``t`` starts at word index ``bounds[t]``.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        starts = self.edges[0::2]
        lengths = self.edges[1::2] - starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix_bits(
                (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                * _GOLDEN_RATIO_64
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        hashes[long_words] += sum_segments(
            hash_chunks(
                starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
            ),
            lengths_to_offsets(n_extra_chunks),
        )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        return array_from_buffer(self.data, self.edges, pa.string()).take(2 * indices)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_BYTES
) -> TokenizedTexts:
    """Split texts into words on the given ASCII separators, which must include the space character."""
    raw_bytes, offsets = to_utf8_buffer(pc.binary_join_element_wise("", texts, " "))
    translation_table = (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )
    data = np.frombuffer(
        raw_bytes.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    is_word_byte = data != ord(" ")
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    return TokenizedTexts(
        data, edges, np.searchsorted(edges, offsets, side="right") // 2
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (case preserved), each word's dictionary index, and per-text word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    offsets = word_lists.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return (
        encoded.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )
