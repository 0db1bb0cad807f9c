"""License detection using MinHash LSH over sliding windows, with candidates verified by exact containment.

A template's stride is the smallest power of two that is at least 1.25 times its length. Texts are split
into windows two strides long and one stride apart, so every occurrence of the template fits entirely
within a window. Shingles absent from all templates cannot affect containment and are filtered out,
which eliminates nearly all windows before the shuffle. No Python UDFs are used.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    exists,
    explode,
    expr,
    greatest,
    lit,
    log2,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from kpimart.llm.columns import select_id_and_text, create_literal_df
from kpimart.llm.license_notices import NOTICES
from kpimart.operators.groups import broadcast_if_small
from kpimart.runtime import checkpointed

SHINGLE_WORDS = 3
_WINDOW_SLACK_FACTOR = 1.25
_MAX_BROADCAST_SHINGLES = 2_000_000


def load_default_templates(spark: SparkSession) -> DataFrame:
    return create_literal_df(
        spark,
        [
            {"license": name, "text": text}
            for name, texts in NOTICES.items()
            for text in texts
        ],
    )


def compute_min_bands(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the fewest LSH bands giving a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _explode_shingles(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one ``(keys, position, shingle)`` row per word n-gram, ignoring case and punctuation."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    n_shingles = greatest(size("words") - (SHINGLE_WORDS - 1), lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 1, n_shingles).alias(f"w{offset}")
            for offset in range(SHINGLE_WORDS)
        )
    )
    exploded = texts.select(*keys, words.alias("words")).select(
        *keys, posexplode(ngrams).alias("position", "run")
    )
    shingle = concat_ws(" ", *(f"run.w{offset}" for offset in range(SHINGLE_WORDS)))
    return exploded.select(*keys, "position", shingle.alias("shingle"))


def _explode_band_keys(shingles: Column, n_bands: int, rows_per_band: int) -> Column:
    def hash_band(band: Column) -> Column:
        def min_hash(row: int) -> Column:
            return array_min(
                transform(
                    shingles,
                    lambda shingle: xxhash64(band * rows_per_band + row, shingle),
                )
            )

        return xxhash64("stride", band, *map(min_hash, range(rows_per_band)))

    return explode(transform(sequence(lit(0), lit(n_bands - 1)), hash_band)).alias(
        "band"
    )


def _build_template_sets(templates: DataFrame, containment: float) -> DataFrame:
    keyed_templates = templates.dropna(subset=["license", "text"]).select(
        xxhash64("license", "text").alias("template"), "license", "text"
    )
    template_sets = (
        _explode_shingles(keyed_templates, "template", "license")
        .groupBy("template", "license")
        .agg(
            collect_set("shingle").alias("wording"),
            F.pow(2, ceil(log2((F.max("position") + 1) * _WINDOW_SLACK_FACTOR)))
            .cast("int")
            .alias("stride"),
        )
    )
    return checkpointed(
        template_sets.withColumn(
            "needed", ceil(F.round(size("wording") * containment, 9))
        )
    )


def _find_candidate_windows(docs: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return windows with enough template shingles for a possible match, collecting those shingles in ``found``."""
    template_shingles = template_sets.select(
        "stride", "needed", explode("wording").alias("shingle")
    )
    shingle_lookup = broadcast_if_small(
        template_shingles.groupBy("shingle", "stride").agg(
            F.min("needed").alias("needed")
        )
    )
    last_window = expr("position div stride")
    windowed_shingles = (
        _explode_shingles(select_id_and_text(docs), "doc_id")
        .join(shingle_lookup, "shingle")
        .withColumn(
            "window", explode(sequence(greatest(last_window - 1, lit(0)), last_window))
        )
    )
    windows = windowed_shingles.groupBy("doc_id", "stride", "window").agg(
        collect_set(struct("position", "shingle")).alias("found"),
        F.min("needed").alias("fewest"),
    )
    return windows.filter(size("found") >= col("fewest")).drop("fewest")


def find_license_matches(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = 0.8,
    miss_rate: float = 1e-6,
    rows_per_band: int = 1,
) -> DataFrame:
    """Match ``docs`` against ``templates (license, text)``, returning one row per document and matched license.

    A match requires at least ``containment`` of the template's shingles in one window. The band count is
    chosen so that even the least similar matching window is missed with probability at most ``miss_rate``.
    Each row describes the best match, with ties going to the earliest: its ``containment``, ``n_shared``
    shingle count, word range ``[first_word, end_word)``, and the starting word ``positions`` of the shared shingles.

    Null texts, texts and templates shorter than a shingle, and templates with a null license never match.
    Rows that share an id, including null, are reported as one document. Other columns are ignored.
    """
    template_sets = _build_template_sets(templates, containment)
    worst_similarity = col("needed") / (
        2 * col("stride") + size("wording") - col("needed")
    )
    min_similarity, n_shingles = template_sets.agg(
        F.min(worst_similarity), F.sum(size("wording"))
    ).first()
    n_bands = compute_min_bands(min_similarity or 1.0, rows_per_band, miss_rate)

    lsh_index = broadcast_if_small(
        template_sets.select(
            "template", _explode_band_keys(col("wording"), n_bands, rows_per_band)
        )
    )
    probes = _find_candidate_windows(docs, template_sets).select(
        "*", _explode_band_keys(col("found.shingle"), n_bands, rows_per_band)
    )
    candidates = probes.join(lsh_index, "band").drop("band").distinct()

    template_lookup = template_sets.drop("stride")
    if (n_shingles or 0) <= _MAX_BROADCAST_SHINGLES:
        template_lookup = broadcast(template_lookup)
    verified = (
        candidates.join(template_lookup, "template")
        .withColumns(
            {
                "n_shared": size(array_intersect("wording", "found.shingle")),
                "positions": F.filter(
                    "found", lambda hit: array_contains("wording", hit["shingle"])
                )["position"],
            }
        )
        .filter("n_shared >= needed")
    )
    match = struct(
        (col("n_shared") / size("wording")).alias("containment"),
        "n_shared",
        array_min("positions").alias("first_word"),
        (array_max("positions") + SHINGLE_WORDS).alias("end_word"),
        sort_array("positions").alias("positions"),
    )
    rank_key = struct(
        match["containment"], "n_shared", -match["first_word"], -match["end_word"]
    )
    best_matches = verified.groupBy("doc_id", "license").agg(
        max_by(match, rank_key).alias("best")
    )
    return best_matches.select("doc_id", "license", "best.*")


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches whose shingle positions are all covered by a match with higher ``(n_shared, containment)``."""

    def coverage_key(match: Column) -> Column:
        return array(match["n_shared"], match["containment"])

    def subsumes(other: Column, match: Column) -> Column:
        return (coverage_key(other) > coverage_key(match)) & (
            size(array_except(match["positions"], other["positions"])) == 0
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: subsumes(other, match))
    )


def assign_document_licenses(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``license`` and its ``containment``, and ``matches`` in text order.

    Related licenses share most of their text, so a passage is attributed only to the one with the most matching
    shingles. Ties go to the earliest match. Documents with no matches get a null license.
    """

    def rank_key(match: Column) -> Column:
        score_fields = (match[name].alias(name) for name in ("containment", "n_shared"))
        return struct(
            *score_fields, -match["first_word"], match["license"].alias("license")
        )

    fields = (
        "first_word",
        "end_word",
        "license",
        "containment",
        "n_shared",
        "positions",
    )
    matches_by_doc = (
        matches.groupBy(col("doc_id").alias("matched_id"))
        .agg(
            _drop_subsumed_matches(sort_array(collect_list(struct(*fields)))).alias(
                "matches"
            )
        )
        .withColumn("best", array_max(transform("matches", rank_key)))
    )
    joined = docs.select("doc_id").join(
        matches_by_doc, col("doc_id").eqNullSafe(col("matched_id")), "left"
    )
    return joined.select(
        "doc_id",
        "best.license",
        "best.containment",
        coalesce("matches", array()).alias("matches"),
    )
