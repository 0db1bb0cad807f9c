"""Heuristic quality rules, with results recorded as text metrics and a failure bitmask.

``evaluate_rules`` scans each text once. A policy is a mask over the failure bits, so trying another
policy or measuring the impact of each rule needs only the stored results. Everything runs in the JVM,
and rule evaluation requires no shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kpimart.llm.columns import let, text_or_empty, total, with_struct_fields

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# Positions of the words hashed into a window's fingerprint. The choice does not affect the counts.
_FINGERPRINT_WORDS = (0, 2, 5, 7)


class Rule(NamedTuple):
    """A quality rule. ``fails`` is a SQL predicate on the text metrics that is true for failing documents."""

    name: str
    fails: str


# A rule's index is its bit position in stored results, so new rules must be appended at the end.
RULES = (
    Rule("too_short", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbol_heavy", "100 * n_symbols > 25 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 AND 100 * n_dup_lines > 40 * n_lines"),
    Rule("shouting", "100 * n_capitals > 60 * n_letters"),
    Rule("few_letters", "100 * n_letters < 50 * word_chars"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule("stuttering", "100 * n_echoes > 30 * n_words"),
)
RULE_BITS = {rule.name: 1 << i for i, rule in enumerate(RULES)}


class Policy(NamedTuple):
    """A versioned set of rules used to reject documents. Published versions must not change."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def rejects(self) -> Column:
        return _fails_any(self.mask)


BASE_POLICY = Policy(1, ("too_short", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "repeated_lines",
        "shouting",
        "few_letters",
        "odd_word_length",
        "stuttering",
    ),
)


def _fails_any(mask: int) -> Column:
    return col("failure_bits").bitwiseAND(mask) != 0


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once in the text.

    Equal windows have equal fingerprints, and most texts have no duplicate fingerprints. Only windows that share
    one are materialised and compared, which avoids copying a long text with few repeats ``REPEAT_WINDOW`` times.
    """

    def get_words(start: Column, offsets: Iterable[int]) -> list[Column]:
        # Index the words individually because ``slice`` inside a lambda copies the whole array.
        return [words[start + offset] for offset in offsets]

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_words(start, range(REPEAT_WINDOW))).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )
        )

    def count_repeats(fingerprints: Column) -> Column:
        # Pack the fingerprint into the upper 32 bits and the window's start index into the lower 32 bits.
        packed = transform(
            fingerprints,
            lambda fingerprint, start: shiftleft(fingerprint, 32).bitwiseOR(start),
        )
        candidates = _filter_duplicates_by_key(packed, lambda x: shiftright(x, 32))
        candidate_starts = transform(
            candidates, lambda x: x.bitwiseAND(0x7FFFFFFF).cast("int")
        )
        repeated = _filter_duplicates_by_key(
            transform(candidate_starts, build_window), lambda window: window["text"]
        )
        return when(_count_duplicates(fingerprints) == 0, 0).otherwise(
            let(sort_array(repeated["start"]), count_covered_words)
        )

    all_starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    all_fingerprints = transform(
        all_starts, lambda start: xxhash64(*get_words(start, _FINGERPRINT_WORDS))
    )
    return when(size(words) <= REPEAT_WINDOW, 0).otherwise(
        let(all_fingerprints, count_repeats)
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics_struct(
        words: Column, lines: Column, word_chars: Column, remaining_chars: Column
    ) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(remaining_chars) - length(
                regexp_replace(remaining_chars, f"{pattern}+", "")
            )

        counts = {
            "n_words": size(words),
            "word_chars": length(word_chars),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_echoes": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_letters": length(word_chars) - count_matching_chars(r"[^\p{L}\p{M}]"),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_metrics(words: Column, lines: Column) -> Column:
        # Strip a-z first so that character classes are counted on a much shorter string.
        return let(
            array_join(words, ""),
            lambda word_chars: let(
                regexp_replace(word_chars, "[a-z]+", ""),
                lambda remaining_chars: build_metrics_struct(
                    words, lines, word_chars, remaining_chars
                ),
            ),
        )

    all_words = array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def with_failure_bits(metrics: DataFrame) -> DataFrame:
    """Evaluate every rule on the metrics to set ``failure_bits``. Can also backfill new rules into stored results."""
    bits = sum(
        when(expr(rule.fails), RULE_BITS[rule.name]).otherwise(0) for rule in RULES
    )
    return metrics.withColumn("failure_bits", bits.cast("long"))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add metrics for each full text to ``docs``, plus a ``failure_bits`` bitmask with one bit per rule.

    Words are split on ASCII whitespace. Null or empty text has all-zero metrics and fails only
    ``too_short``. Rows are evaluated independently, so duplicate rows and null ids are preserved.
    Output columns overwrite any of the same name; all others pass through.
    """
    return with_failure_bits(
        with_struct_fields(docs, _compute_text_metrics(text_or_empty()))
    )


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add a ``kept`` flag and the ``policy_version`` that produced it to the rule results."""
    return rule_results.withColumns(
        {"kept": ~policy.rejects(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns regardless of their names."""
    rule_results = evaluate_rules(docs.select(struct("*").alias("row"), "text"))
    return apply_policy(rule_results, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those the policy keeps with and without it.

    ``fails_with`` is the bitmask of rules that ever fail together with it, and ``implies`` is the bitmask of
    those that always do. Both are null for a rule that never fails. Empty input yields zero counts.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").count()

    def count_documents(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_ablation(name: str, bit: int) -> Column:
        bits_if_failed = when(_fails_any(bit), col("failure_bits"))
        return struct(
            lit(name).alias("rule"),
            count_documents(_fails_any(bit)).alias("n_failed"),
            count_documents(~_fails_any(policy.mask | bit)).alias("kept_with"),
            count_documents(~_fails_any(policy.mask & ~bit)).alias("kept_without"),
            bit_or(bits_if_failed).alias("fails_with"),
            bit_and(bits_if_failed).alias("implies"),
        )

    ablations = bitmask_counts.agg(
        array(*(build_ablation(name, bit) for name, bit in RULE_BITS.items())).alias(
            "effects"
        )
    )
    return ablations.select(inline("effects"))
