"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A text
that contains the window must have one of its first few shingles, so only that prefix is joined.
Length and position filters discard candidates where the window cannot fit, and the rest are
verified word by word. Texts are never shuffled: a size-bounded Bloom filter prunes nearly all of
their shingles during the scan, and the benchmark can be any size.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kpimart.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    hash_ngrams,
    split_words,
    slice_text_batches,
)
from kpimart.llm.bloom import probe_bloom_filter, split_by_ids, build_bloom_filter
from kpimart.llm.columns import ascii_lower, select_id_and_text, let, text_or_empty
from kpimart.operators.groups import broadcast_if_small, join_summary
from kpimart.runtime import checkpointed, register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_PROBES_PER_BATCH = 20_000
_PROBE_SCHEMA = "row long, doc_id long, n_words long, token long, position long, lead long, context array<string>"


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        length = least(size(words), lit(window_words))

        def extract_window(start: Column) -> Column:
            return array_join(
                transform(sequence(start, start + length - 1), lambda i: words[i]), " "
            )

        return when(
            length > 0,
            transform(sequence(lit(0), size(words) - length), extract_window),
        )

    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    return benchmark.select(
        "item_id", explode(let(words, build_windows)).alias("window")
    ).distinct()


def _hash_window_shingles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], _SEPARATORS)
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        widths = np.minimum(lengths, SHINGLE_WORDS)
        for width in np.unique(widths):
            row_idx = np.flatnonzero(widths == width)
            counts = lengths[row_idx] - width + 1
            window_idx = np.repeat(row_idx, counts)
            word_idx = concat_ranges(words.bounds[row_idx], counts)
            yield pa.record_batch(
                {
                    "window": batch["text"].take(window_idx),
                    "length": lengths[window_idx],
                    "width": widths[window_idx],
                    "offset": word_idx - words.bounds[window_idx],
                    "token": hash_ngrams(hashes, width)[word_idx].view(np.int64),
                }
            )


def _find_candidate_shingles(
    words: TokenizedTexts, widths: Iterable[int], cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each width with the text indices, start word indices and hashes of shingles passing the Bloom filter."""
    hashes = words.hashes()
    for width in widths:
        tokens = hash_ngrams(hashes, width).view(np.int64)
        word_idx = probe_bloom_filter(tokens, cells)
        text_idx = np.searchsorted(words.bounds, word_idx, side="right") - 1
        in_bounds = word_idx + width <= words.bounds[text_idx + 1]
        yield width, text_idx[in_bounds], word_idx[in_bounds], tokens[
            word_idx[in_bounds]
        ]


def _count_tokens(
    batches: Iterable[pa.RecordBatch], widths: Iterable[int], cells: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        for *_, tokens in _find_candidate_shingles(
            split_words(batch["text"], _SEPARATORS), widths, cells
        ):
            yield pa.record_batch(list(np.unique_counts(tokens)), ["token", "uses"])


def _generate_probes(
    batches: Iterable[pa.RecordBatch], longest: Mapping[int, int], cells: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one null-token row per text and one probe row per shingle that may be a prefix token.

    A probe's ``context`` holds all words that a window around the shingle could cover, and ``lead`` is
    the number of those words that precede the shingle.
    """
    column_names = ["row", "doc_id", "n_words", "token", "position", "lead", "context"]
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"], _SEPARATORS)
        doc_cols = [batch["row"], batch["doc_id"], pa.array(np.diff(words.bounds))]
        nulls = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            [
                *doc_cols,
                nulls,
                nulls,
                nulls,
                pa.nulls(len(batch), pa.list_(pa.string())),
            ],
            column_names,
        )
        for width, *candidates in _find_candidate_shingles(words, longest, cells):
            for offset in range(0, len(candidates[0]), _PROBES_PER_BATCH):
                text_idx, word_idx, tokens = (
                    column[offset : offset + _PROBES_PER_BATCH] for column in candidates
                )
                context_starts = np.maximum(
                    word_idx + width - longest[width], words.bounds[text_idx]
                )
                counts = (
                    np.minimum(word_idx + longest[width], words.bounds[text_idx + 1])
                    - context_starts
                )
                context = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts),
                    words.strings(concat_ranges(context_starts, counts)),
                )
                probe_cols = [
                    tokens,
                    word_idx - words.bounds[text_idx],
                    word_idx - context_starts,
                    context,
                ]
                yield pa.record_batch(
                    [*(column.take(text_idx) for column in doc_cols), *probe_cols],
                    column_names,
                )


def _select_prefix_tokens(
    texts_df: DataFrame,
    shingles_df: DataFrame,
    widths: Iterable[int],
    containment: float,
) -> DataFrame:
    """Select each window's ``n_shingles - needed + 1`` rarest shingles, so any match must contain at least one."""
    count_fn = partial(
        _count_tokens, widths=list(widths), cells=build_bloom_filter(shingles_df)
    )
    frequencies_df = (
        texts_df.select("text")
        .mapInArrow(count_fn, "token long, uses long")
        .groupBy("token")
        .sum("uses")
    )
    rank_window = Window.partitionBy("window").orderBy(
        asc_nulls_first("sum(uses)"), "token", "offset"
    )
    n_shingles = col("length") - col("width") + 1
    ranked_df = join_summary(
        shingles_df, frequencies_df, ["token"], "left"
    ).withColumns(
        {
            "rank": row_number().over(rank_window),
            "needed": ceil(F.round(n_shingles * containment, 9)),
        }
    )
    return ranked_df.filter(col("rank") <= n_shingles - col("needed") + 1).drop(
        "rank", "sum(uses)"
    )


def _count_aligned_shingles() -> Column:
    """Count the window's shingles that match the context at the same position, comparing words rather than hashes."""
    aligned_words = F.slice(
        "context",
        (col("lead") - col("offset") + 1).cast("int"),
        col("length").cast("int"),
    )

    def accumulate_matches(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc[0] + 1).otherwise(0)
        return array(run_length, acc[1] + (run_length >= col("width")).cast("int"))

    word_matches = zip_with(
        aligned_words, split("window", " "), lambda actual, expected: actual == expected
    )
    return aggregate(word_matches, array(lit(0), lit(0)), accumulate_matches)[1]


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc[0], span["end"])
        return array(max_end, acc[1] + max_end - greatest(acc[0], span["start"]))

    return aggregate(spans, array(lit(0), lit(0)).cast("array<long>"), merge_span)[1]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated rows.

    Returns ``doc_id``, ``n_words``, word ``spans (start, end)``, ``item_ids``, ``n_hit`` and ``contaminated``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A window
    is ``window_words`` consecutive words of an item in ``benchmark (item_id, text)``, or the whole item if it is
    shorter. It matches a document span of equal length that has at least a ``containment`` fraction of its
    shingles at the same positions; 1.0 requires an exact match. ``n_hit`` counts the words covered by any match,
    and a document is contaminated when matches cover at least ``percent`` percent of its words.

    Null and empty texts in either input have no words and count as clean. An item with a null id still matches
    but is omitted from ``item_ids``, and duplicate items count once. Document rows are evaluated independently,
    so duplicate rows and rows with null ids get their own results. Other columns are ignored.
    """
    if not 0 < containment <= 1 or window_words < 1:
        raise ValueError(
            f"need a containment in (0, 1] and a positive window, not {containment} and {window_words}"
        )
    texts_df = select_id_and_text(docs)
    windows_df = checkpointed(_build_benchmark_windows(benchmark, window_words))
    shingles_df = checkpointed(
        windows_df.select(col("window").alias("text"))
        .distinct()
        .mapInArrow(
            _hash_window_shingles,
            "window string, length long, width long, offset long, token long",
        )
    )
    max_length_by_width = dict(shingles_df.groupBy("width").max("length").collect())
    prefixes_df = broadcast_if_small(
        _select_prefix_tokens(texts_df, shingles_df, max_length_by_width, containment)
    )

    probe_fn = partial(
        _generate_probes,
        longest=max_length_by_width,
        cells=build_bloom_filter(prefixes_df),
    )
    probes_df = checkpointed(
        texts_df.withColumn("row", monotonically_increasing_id()).mapInArrow(
            probe_fn, _PROBE_SCHEMA
        )
    )
    start = col("position") - col("offset")
    window_fits = (col("n_words") >= col("length")) & start.between(
        0, col("n_words") - col("length")
    )
    verified_df = probes_df.join(prefixes_df, "token").filter(
        when(window_fits, _count_aligned_shingles()) >= col("needed")
    )
    span = struct(start.alias("start"), (start + col("length")).alias("end"))
    matches_df = verified_df.groupBy("row").agg(
        sort_array(collect_set(span)).alias("spans"),
        collect_set("window").alias("windows"),
    )
    item_ids_df = (
        matches_df.select("row", explode("windows").alias("window"))
        .join(windows_df, "window")
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )

    results_df = (
        probes_df.filter("token IS NULL")
        .join(matches_df, "row", "left")
        .join(item_ids_df, "row", "left")
        .select(
            "doc_id",
            "n_words",
            *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        )
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    return results_df.withColumn(
        "n_hit", _count_covered_words(col("spans"))
    ).withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns.

    Rows are keyed on a hash of id and text, so a null or duplicate id does not cause a clean row to be dropped.
    """
    keyed_df = docs.select(
        xxhash64("doc_id", "text").alias("doc_id"), "text", struct("*").alias("row")
    )
    contaminated_df = find_contamination(keyed_df, benchmark, **settings).filter(
        "contaminated"
    )
    _, clean_df = split_by_ids(keyed_df.drop("text"), contaminated_df)
    return clean_df.select("row.*")
