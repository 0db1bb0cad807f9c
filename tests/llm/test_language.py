import zlib

import numpy as np
import pytest

from kpimart.llm import queries
from kpimart.llm.language import fit_language_model, identify_languages
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, load_rows


@pytest.fixture(scope="module")
def stored(medium_dir) -> list[dict]:
    return load_rows(medium_dir, "documents")


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return fit_language_model(
        queries.read_table(spark, medium_dir, "documents").filter("doc_id % 2 = 0")
    )


def predicted(spark, texts: list, model) -> list:
    return (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir, stored):
    rows = collect_by_doc_id(queries.language_predictions(spark, medium_dir))
    assert all(
        rows[doc["doc_id"]].held_out
        == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        for doc in stored
    )
    correct = [
        rows[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in stored
        if rows[doc["doc_id"]].held_out
    ]
    assert np.mean(correct) >= 0.99


def test_single_word_scores_are_calibrated_and_rejection_improves_accuracy(
    spark, stored, model
):
    examples = [
        (word, doc["lang"])
        for doc in stored
        if doc["doc_id"] % 2
        for word in doc["text"].split()[3:7]
    ]
    rows = predicted(spark, [word for word, _ in examples], model)
    correct = np.array(
        [row.lang_pred == lang for row, (_, lang) in zip(rows, examples)]
    )
    accepted = np.array([not row.rejected for row in rows])
    assert abs(np.mean([row.score for row in rows]) - correct.mean()) < 0.06
    assert accepted.mean() > 0.5 and correct[accepted].mean() > max(
        correct.mean(), 0.95
    )


def test_prediction_uses_full_text_and_rejects_unknown_script(spark, stored, model):
    english, french = (
        " ".join(doc["text"] for doc in stored[:200] if doc["lang"] == lang)
        for lang in ("en", "fr")
    )
    texts = [f"{english[:20_000]} {french * 3}", "это совсем другой язык " * 9]
    mostly_french, russian = predicted(spark, texts, model)
    assert (mostly_french.lang_pred, russian.rejected) == ("fr", True)


def test_foreign_language_boilerplate_does_not_cause_rejection(spark, stored):
    boilerplate = next(
        doc["text"][:150]
        for doc in stored
        if doc["lang"] == "en" and len(doc["text"]) > 150
    )
    docs = documents(
        spark,
        [f"{boilerplate}\n{doc['text']}" for doc in stored],
        lang=[doc["lang"] for doc in stored],
    )
    accepted = (
        identify_languages(docs, fit_language_model(docs))
        .filter("NOT rejected")
        .collect()
    )
    assert (
        len(accepted) > 0.9 * len(stored)
        and np.mean([row.lang_pred == row.lang for row in accepted]) > 0.98
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3!", "😀", "語"]
    rows = predicted(spark, texts, model)
    assert [row.lang_pred != "und" for row in rows] == [
        any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_training_rows_and_column_name_collisions(spark):
    texts = ["aaa ab", "aaa ab", "zzz zy", "zzz", None, "123"]
    langs = ["a", "a", "z", None, "n", "n"]
    docs = documents(
        spark,
        texts,
        [1, 1, None, 2, 3, 4],
        lang=langs,
        score=["mine"] * 6,
        label=[0] * 6,
    )
    fitted = fit_language_model(docs)
    assert (
        fitted.languages == ["a", "z"]
        and (
            fit_language_model(docs.repartition(2)).embeddings == fitted.embeddings
        ).all()
    )
    predictions = identify_languages(docs, fitted).select("text", "lang_pred")
    assert_rows(predictions, zip(texts, ["a", "a", "z", "z", "und", "und"]))
    untrained_predictions = identify_languages(
        docs, fit_language_model(docs.filter("lang IS NULL"))
    )
    assert_rows(
        untrained_predictions.select("lang_pred", "score", "rejected"),
        [("und", 0.0, True)] * 6,
    )
