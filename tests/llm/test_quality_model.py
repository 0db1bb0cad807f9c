import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from kpimart.llm import queries
from kpimart.llm.passages import N_FEATURES, PASSAGE_WORDS, extract_passage_features
from kpimart.llm.quality_model import (
    fit_quality_model,
    forward,
    compute_gradients,
    init_weights,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    load_rows,
    table,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    weights.output[:] = rng.normal(size=len(weights.output))
    passages = rng.normal(size=(9, N_FEATURES))
    bounds = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        scores = forward(weights, passages, bounds).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer, gradient in zip(
        weights, compute_gradients(weights, passages, bounds, labels)
    ):
        baseline_loss = compute_loss()
        perturbation = 1e-7 * rng.normal(size=layer.shape)
        layer += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1, 100),
        generate_text(1, 100),
        " so ",
    ]
    batch_features, _ = extract_passage_features(pa.array(texts))
    assert np.allclose(
        batch_features,
        np.concatenate(
            [extract_passage_features(pa.array([text]))[0] for text in texts]
        ),
    )


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    # Synthetic documents of ten passages each. Every other document has one deliberately corrupted passage.
    rng = random.Random(0)
    texts = []
    corrupted_indexes = []
    for doc_id in range(300):
        passages = [
            generate_text((doc_id, passage_index), PASSAGE_WORDS)
            for passage_index in range(10)
        ]
        corrupted_indexes.append(rng.randrange(10))
        if doc_id % 2 == 0:
            passages[corrupted_indexes[-1]] = passages[corrupted_indexes[-1]].replace(
                " ", "$$ "
            )
        texts.append(" ".join(passages))
    docs = documents(spark, texts)
    rows = collect_by_doc_id(
        score_quality(
            docs,
            fit_quality_model(
                docs, table(spark, doc_id=range(200), label=[0, 1] * 100)
            ),
        )
    )
    assert all((rows[doc_id].score > 0.5) == doc_id % 2 for doc_id in range(200, 300))
    assert all(
        rows[doc_id].key_passage == corrupted_indexes[doc_id]
        for doc_id in range(200, 300, 2)
    )


def test_handles_edge_case_rows_and_labels_and_column_name_collisions(spark):
    n_rows = len(EDGE_CASE_TEXTS)
    docs = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None, 1, 1, *range(3, n_rows)],
        score=["mine"] * n_rows,
        label=[0] * n_rows,
    )
    labels = table(
        spark, doc_id=[None, 1, 1, 3, 4, 5, 99], label=[1, 0, 1, 1, None, 7, 0]
    )
    rows = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert sorted(row.n_passages for row in rows) == [1] * (n_rows - 1) + [
        30_000 // PASSAGE_WORDS
    ]
    assert {
        row.score
        for row in score_quality(
            docs, fit_quality_model(docs, labels.limit(0))
        ).collect()
    } == {0.5}


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    rows = collect_by_doc_id(queries.quality_scores(spark, medium_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    held_out = [
        label
        for label in load_rows(medium_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in held_out]
        )
        >= 0.97
    )
