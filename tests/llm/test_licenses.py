import math
import random
import re

from kpimart.llm import queries
from kpimart.llm.license_notices import NOTICES
from kpimart.llm.licenses import (
    compute_min_bands,
    load_default_templates,
    assign_document_licenses,
    find_license_matches,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    uses_python_udf,
    load_document_texts,
    table,
)


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def best_containment(text: str | None, template: str) -> float:
    doc_shingles = shingles(text)
    template_shingles = shingles(template)
    stride = 2 ** math.ceil(math.log2(1.25 * len(template_shingles)))
    overlaps = (
        len(set(doc_shingles[i : i + 2 * stride]) & set(template_shingles))
        for i in range(0, len(doc_shingles), stride)
    )
    return max(overlaps, default=0) / len(set(template_shingles))


def test_band_count_is_minimal_for_target_false_negative_rate():
    for similarity, rows_per_band in [(0.15, 1), (0.15, 2), (0.8, 4)]:
        bands = compute_min_bands(similarity, rows_per_band, 1e-6)
        assert (
            (1 - similarity**rows_per_band) ** bands
            <= 1e-6
            < (1 - similarity**rows_per_band) ** (bands - 1)
        )


def test_matches_equal_brute_force_window_scan(spark):
    # Embed synthetic license texts in documents, with a few words substituted or inserted.
    rng = random.Random(0)
    templates = {f"L{n}": generate_text(n, n) for n in (3, 8, 30, 120)}
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(80):
        words = rng.choice(list(templates.values())).upper().split()
        for _ in range(rng.randint(0, 9) * len(words) // 60):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"]
        texts.append(
            f"{generate_text(('a', seed), rng.randint(0, 400))}\n{', '.join(words)}. {generate_text(('b', seed), 9)}"
        )
    templates_df = table(spark, license=list(templates), text=list(templates.values()))
    matches = find_license_matches(documents(spark, texts), templates_df)
    scores = [
        (doc_id, name, best_containment(text, template))
        for doc_id, text in enumerate(texts)
        for name, template in templates.items()
    ]
    assert_rows(
        matches.select("doc_id", "license", "containment"),
        [row for row in scores if row[2] >= 0.8],
    )
    assert any(0.8 <= row[2] < 1 for row in scores) and any(
        0.5 < row[2] < 0.8 for row in scores
    )


def test_every_notice_is_assigned_its_own_license(spark):
    names, texts = zip(
        *((name, text) for name, texts in NOTICES.items() for text in texts)
    )
    docs = documents(spark, [f"{generate_text(1, 50)}\n{text}" for text in texts])
    result = assign_document_licenses(
        docs, find_license_matches(docs, load_default_templates(spark))
    )
    assert_rows(result.select("doc_id", "license"), enumerate(names))


def test_header_matches_its_own_license_but_not_similar_licenses(spark):
    gpl_2, gpl_3, lgpl = (
        NOTICES[name][-1] for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1")
    )
    # The company name is fictional.
    customized_bsd = (
        NOTICES["BSD-3-Clause"][-1]
        .replace("the copyright holder", "Acme Ltd.")
        .replace(": Re", ": 1. Re")
    )
    expected = {
        f"# This program {gpl_3}, or any later version.".replace(" the ", "\n# the "): [
            "GPL-3.0"
        ],
        f"This library {lgpl}": ["LGPL-2.1"],
        customized_bsd: ["BSD-3-Clause"],
        NOTICES["BSD-2-Clause"][-1]: ["BSD-2-Clause"],
        f"{gpl_2} {generate_text(1, 300)} {lgpl}": ["GPL-2.0", "LGPL-2.1"],
        f"{gpl_2}. The library {lgpl}": ["GPL-2.0", "LGPL-2.1"],
        f"{gpl_2}. Parts are under the MIT License.": ["GPL-2.0", "MIT"],
    }
    docs = documents(spark, expected)
    rows = collect_by_doc_id(
        assign_document_licenses(
            docs, find_license_matches(docs, load_default_templates(spark))
        )
    )
    assert [
        sorted(match.license for match in rows[doc_id].matches)
        for doc_id in sorted(rows)
    ] == list(expected.values())


def test_handles_ties_duplicate_rows_null_ids_and_edge_case_templates(spark):
    template_texts = ["a b c", "a b c", "x y z", "a b c", None, "a"]
    templates = table(
        spark, license=["A", "A", "B", None, "C", "D"], text=template_texts
    )
    docs = documents(
        spark,
        ["x y z a b c", "x y z a b c", "so a b c", "a b"],
        [1, 1, None, 2],
        license=["mine"] * 4,
    )
    matches = find_license_matches(docs, templates)
    assert_rows(
        matches.drop("positions"),
        [(1, "A", 1.0, 1, 3, 6), (1, "B", 1.0, 1, 0, 3), (None, "A", 1.0, 1, 1, 4)],
    )
    result = assign_document_licenses(docs, matches)
    assert_rows(
        result.select("doc_id", "license"), [(1, "B"), (1, "B"), (None, "A"), (2, None)]
    )
    assert find_license_matches(docs, templates.limit(0)).isEmpty()


def test_query_detects_license_notices_without_python_udfs(spark, medium_dir):
    license_by_phrase = {
        "apache license version 2 0": "Apache-2.0",
        "cc by nc 4 0": "CC-BY-NC-4.0",
        "gnu general public license version 3": "GPL-3.0",
        "under the mit license": "MIT",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    result = queries.license_scan(spark, medium_dir)
    assert not uses_python_udf(result)
    rows = collect_by_doc_id(result)
    for doc_id, text in load_document_texts(medium_dir).items():
        normalized = " ".join(re.findall(r"[^\W_]+", text.lower()))
        detected = {
            match.partition(":")[0]
            for match in rows[doc_id].matches.split(",")
            if match
        }
        assert detected == {
            name for phrase, name in license_by_phrase.items() if phrase in normalized
        }
