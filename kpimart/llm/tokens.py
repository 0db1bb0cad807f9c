"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kpimart.llm.batches import (
    lengths_to_offsets,
    array_from_buffer,
    concat_ranges,
    slice_text_batches,
    to_utf8_buffer,
)
from kpimart.llm.columns import select_id_and_text
from kpimart.runtime import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 4 << 20
_WORD_CACHE_BYTES = 8 << 20
_WORDS_PER_CALL = 128
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for a plain byte-level tokenizer, where no token crosses the boundary before a word's leading space."""

    def is_plain_token(token: dict) -> bool:
        is_context_dependent = any(
            token.get(name) for name in ("lstrip", "rstrip", "single_word")
        )
        return (
            not is_context_dependent
            and re.fullmatch("[!-~]+", token["content"]) is not None
        )

    return (
        config.get("normalizer") is None
        and _BYTE_LEVEL_PRE_TOKENIZER.items()
        <= (config.get("pre_tokenizer") or {}).items()
        and not any(
            config["model"].get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            character in config["model"]["vocab"] for character in ByteLevel.alphabet()
        )
        and all(map(is_plain_token, config["added_tokens"]))
    )


class CachingEncoder:
    """Encode text to the same ids as the wrapped tokenizer, using a per-task word cache where supported."""

    def __init__(self, tokenizer_json: str, by_words: bool):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = by_words
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.binary())

        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        added_lead_bytes = [
            token.content.encode()[0]
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.starts_word = np.arange(256) > ord(" ")
        self.starts_word[[*_UNICODE_SPACE_LEAD_BYTES, *added_lead_bytes]] = False

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        if not self.by_words:
            return self._encode(texts)
        data, offsets = to_utf8_buffer(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = to_utf8_buffer(
            self._ids_of(array_from_buffer(data, word_offsets, pa.string()))
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(word_offsets, offsets)] // 4

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, "<u4") for [encoding] in encodings]
        return np.concatenate([np.zeros(0, "<u4"), *ids]), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking spaces and newlines guaranteed to start a token."""
        starts = np.zeros(len(data) + 1, bool)
        whitespace_idx = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        starts[whitespace_idx] = self.starts_word[data[whitespace_idx + 1]]
        starts[offsets - 1] = False
        return starts

    def _ids_of(self, words: pa.Array) -> pa.Array:
        n_cached = len(self.known)
        dict_array = pa.concat_arrays([self.known, words]).dictionary_encode()
        # Encode cache misses in batches, then split the ids back into words using each token's byte length.
        data, offsets = to_utf8_buffer(dict_array.dictionary[n_cached:])
        is_batch_start = ~self._word_starts(data, offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode(
            array_from_buffer(data, offsets[is_batch_start], pa.string())
        )
        new_ids = array_from_buffer(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )
        all_ids = pa.concat_arrays([self.known_ids, new_ids])

        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        n_retained = np.searchsorted(
            to_utf8_buffer(dict_array.dictionary)[1][1:], _WORD_CACHE_BYTES
        )
        self.known, self.known_ids = (
            dict_array.dictionary[:n_retained],
            all_ids[:n_retained],
        )
        return all_ids.take(dict_array.indices[n_cached:])


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer_json: str,
    by_words: bool,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = CachingEncoder(tokenizer_json, by_words)
    for batch in slice_text_batches(
        batches, _SLICE_BYTES if by_words else _SLICE_BYTES // 8
    ):
        ids, offsets = encoder(batch["text"])
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(sizes), n_pieces)
        ends = sizes[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": array_from_buffer(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                ),
            }
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``docs`` into ``(doc_id, piece, start, length, ids)`` rows, with ids packed as little-endian uint32.

    Each text is encoded in full without adding special tokens, and ``end_id`` is appended. Only documents longer
    than ``capacity`` are split; the first piece may be shorter and the rest are full. ``start`` is the piece's
    token offset in the document. The tokenizer file is read on the driver and shipped with the tasks.

    Null or empty text yields just ``end_id``. Rows are processed independently, so duplicate rows and rows with
    a null id get their own pieces. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_words = _supports_per_word_encoding(json.loads(tokenizer_json))
    tokenize = partial(
        _tokenize_batches,
        tokenizer_json=tokenizer_json,
        by_words=by_words,
        capacity=capacity,
        end_id=end_id,
    )
    return select_id_and_text(docs).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
