import random
import re
from collections import Counter

from kpimart.llm import queries
from kpimart.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    CURRENT_POLICY,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    evaluate_rules,
)
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_text,
    uses_python_udf,
    load_rows,
    load_document_texts,
    split_words,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Synthetic texts, each deliberately corrupted to fail exactly one rule.
FAILING_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 10)} {generate_text(3, 20)} {generate_text(2, 10)}",
    "symbol_heavy": generate_text(4, 40).replace(" ", "# "),
    "repeated_lines": "menu\n" * 5 + generate_text(5, 40),
    "shouting": generate_text(6, 40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(word * 12 for word in generate_text(7, 40).split()),
}


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "B\n", "a\r\n", " \n", "#é\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        *("".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(200)),
    ]
    ledger_df = evaluate_rules(documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows(
        ledger_df,
        [
            (doc_id, *compute_reference_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_ngrams_differing_by_one_word_are_not_duplicates(spark):
    ngram = generate_text(1, 8).split()
    near_duplicates = [
        " ".join([*ngram, *ngram[:i], "other", *ngram[i + 1 :]]) for i in range(8)
    ]
    distant_repeat_text = (
        f"{generate_text(1, 9)} {generate_text(2, 200_000)} {generate_text(1, 9)}"
    )
    ledger_df = evaluate_rules(
        documents(spark, [*near_duplicates, distant_repeat_text])
    ).select("doc_id", "n_repeat_words")
    assert_rows(ledger_df, list(enumerate([0] * 8 + [18])))


def test_each_rule_sets_its_own_bit_and_policies_differ(spark):
    exactly_30_percent = (
        f"{generate_text(8, 9)} {generate_text(9, 42)} {generate_text(8, 9)}"
    )
    ledger_df = evaluate_rules(
        documents(
            spark,
            [*FAILING_TEXTS.values(), generate_text(1, 20), exactly_30_percent, None],
        )
    )
    failure_bits = [row.failure_bits for row in ledger_df.orderBy("doc_id").collect()]
    assert failure_bits == [
        *(RULE_BITS[name] for name in FAILING_TEXTS),
        0,
        0,
        RULE_BITS["too_short"],
    ]
    assert [
        apply_policy(ledger_df, policy).filter("kept").count()
        for policy in (BASE_POLICY, CURRENT_POLICY)
    ] == [7, 2]


def test_ablations_require_only_failure_bits(spark):
    short_bit = RULE_BITS["too_short"]
    shouting_bit = RULE_BITS["shouting"]
    ledger_df = spark.createDataFrame(
        [(0,), (0,), (short_bit,), (short_bit | shouting_bit,)], "failure_bits long"
    )
    ablations = {
        row.rule: row[1:] for row in compute_rule_ablations(ledger_df).collect()
    }
    assert ablations["too_short"] == (2, 2, 3, short_bit | shouting_bit, short_bit)
    assert ablations["shouting"] == (
        1,
        2,
        2,
        short_bit | shouting_bit,
        short_bit | shouting_bit,
    )
    assert {
        row[1:] for row in compute_rule_ablations(ledger_df.limit(0)).collect()
    } == {(0, 0, 0, None, None)}


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    valid_text = generate_text(1, 30)
    colliding_columns = {"kept": ["no"] * 4, "n_words": [-1] * 4, "row": [7] * 4}
    docs_df = documents(
        spark,
        [valid_text, valid_text, valid_text, "short"],
        [1, 1, None, 2],
        **colliding_columns,
    )
    assert_rows(
        filter_by_policy(docs_df),
        [(doc_id, valid_text, "no", -1, 7) for doc_id in (1, 1, None)],
    )
    assert_rows(evaluate_rules(docs_df).select("n_words"), [(30,), (30,), (30,), (1,)])


def test_query_keeps_only_clean_documents_without_python_udf_or_shuffle(
    spark, medium_dir
):
    result = queries.quality_ledger(spark, medium_dir)
    assert not uses_python_udf(result) and "Exchange" not in get_executed_plan(result)
    rows = collect_by_doc_id(result)
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: compute_reference_metrics(text)
        for doc_id, text in load_document_texts(medium_dir).items()
    }
    for label in load_rows(medium_dir, "labels"):
        row = rows[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
