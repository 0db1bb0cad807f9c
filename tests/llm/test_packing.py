import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kpimart.llm import queries
from kpimart.llm.packing import assemble_sequences, pack_pieces
from kpimart.llm.packing_plan import (
    find_best_configurations,
    fill_best_fit,
    plan_packing,
)
from kpimart.llm.tokens import tokenize_into_pieces
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_document_texts,
    table,
)


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_packed_chunks(
    texts: dict[int, str | None], tokenizer_path: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunks = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    fragments = [" ", " ", "\n", "\t", "\u00a0", "\u3000", "\u0085", "\x1c"]
    fragments += ["'s", "it", "é", "😀", "12", "…", "<|endoftext|>", "<"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)),
    ]
    chunks = tokenize_into_pieces(documents(spark, texts), tokenizer_file(name), 16, 2)
    assert_rows(
        chunks,
        reference_packed_chunks(dict(enumerate(texts)), tokenizer_file(name), 16),
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned_counts = Counter()
    for configuration, n_sequences in plan_packing(np.array([0, *counts])).items():
        assert n_sequences > 0 and 0 < sum(configuration) <= len(counts)
        for length in configuration:
            assigned_counts[length] += n_sequences
    assert [assigned_counts[length + 1] for length in range(len(counts))] == counts


def test_pricing_finds_max_value_configuration():
    counts = np.array([0, 1, 0, 3, 2, 1, 0, 1, 0, 0, 0, 0, 0])
    feasible_patterns = [
        pattern
        for pattern in product(*map(range, counts + 1))
        if np.dot(pattern, range(13)) <= 12
    ]
    for seed in range(20):
        prices = np.random.default_rng(seed).uniform(0.8, 1, 13) * np.arange(13)
        best_value = max(
            prices[list(configuration)].sum()
            for configuration in find_best_configurations(prices, counts)
        )
        assert best_value == pytest.approx(
            max(np.dot(pattern, prices) for pattern in feasible_patterns)
        )


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert fill_best_fit(counts, Counter()).total() == 1100
    assert plan_packing(counts).total() == 900


def test_handles_duplicate_rows_null_ids_invalid_lengths_and_column_name_collisions(
    spark, many_partitions
):
    lengths = [6] * 40 + [4] * 40 + [10, 11, 0, None]
    chunks = table(
        spark,
        doc_id=[1, None] * 42,
        piece=[0] * 84,
        length=lengths,
        offset=["x"] * 84,
        number=[5] * 84,
    )
    rows = pack_pieces(chunks, 10).collect()
    assert Counter(row.length for row in rows if row.sequence_id is None) == Counter(
        [11, 0, None]
    )
    assert (
        count_gapless_sequences(
            [row for row in rows if row.sequence_id is not None], 10
        )
        == 41
    )
    assert [row.number for row in rows] == [5] * 84


def test_chunks_round_trip_through_assembled_sequences(spark):
    packed = pack_pieces(
        tokenize_into_pieces(
            documents(spark, [generate_text(n, n) for n in range(40)]),
            tokenizer_file(),
            64,
            2,
        ),
        64,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in packed.collect():
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_query_packs_all_documents_within_one_sequence_of_lower_bound(
    spark, medium_dir
):
    rows = queries.packed_pieces(spark, medium_dir).collect()
    expected_chunks = reference_packed_chunks(
        load_document_texts(medium_dir), tokenizer_file(), 1024
    )
    assert_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    assert (
        count_gapless_sequences(rows, 1024)
        <= -(-sum(row.length for row in rows) // 1024) + 1
    )
