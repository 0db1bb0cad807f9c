"""Queries that run each corpus operator with its production settings, given ``(spark, data_dir)``.

Each query applies its operator to a full table and returns a compact summary: counts, verdicts and
checksums instead of texts, spans and token ids. Where the expected result can be expressed in plain
SQL, it is defined in ``<query>.sql`` in this directory.
"""

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
    transform,
)

from kpimart.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    packing,
    pii,
    quality_model,
    quality_rules,
    sharding,
    tokens,
    url_filter,
)
from kpimart.llm.columns import create_literal_df, text_or_empty
from kpimart.runtime import checkpointed
from kpimart.storage.folders import get_size_bytes, escape_glob

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
N_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
QUALITY_THRESHOLD = 0.3

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if the file layout could leave three quarters of the cores idle.

    Each Parquet row group is read by a single task, and processing text costs far more than shuffling it. A table
    with many files, or with files large enough to be split, is not repartitioned.
    """
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_files = len(docs.inputFiles())
    if (
        4 * n_files > n_cores
        or get_size_bytes(spark, f"{data_dir}/documents.parquet")
        > n_files * _ROW_GROUP_BYTES
    ):
        return docs
    return docs.repartition(n_cores, "doc_id")


def get_expected_sql(query: Callable[[SparkSession, str], DataFrame]) -> str | None:
    """Return the reference DuckDB SQL for ``query``, or None if absent. The SQL reads views named after the tables."""
    sql_file = files(__package__).joinpath(f"{query.__name__}.sql")
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _sha256_checksum(parts: Column) -> Column:
    return sha2(array_join(parts, ","), 256)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license declared in each document, if any, and report the match positions."""
    docs = read_documents(spark, data_dir)
    doc_licenses = licenses.assign_document_licenses(
        docs,
        licenses.find_license_matches(docs, licenses.load_default_templates(spark)),
    )
    formatted_matches = transform(
        "matches",
        lambda match: concat_ws(
            ":", match["license"], match["first_word"], match["end_word"]
        ),
    )
    return doc_licenses.withColumns(
        {"n_licenses": F.size("matches"), "matches": array_join(formatted_matches, ",")}
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = create_literal_df(
        spark, [dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES]
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, url_filter.build_index(rules)).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out one third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and summarise the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_checksum(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, in Hilbert order over language, source and size."""
    size = octet_length(text_or_empty()).cast("long") + 1
    metadata = checkpointed(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "lang",
            "source",
            size.alias("size"),
            crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        )
    )
    return sharding.assign_shards(
        metadata, ["lang", "source", "size"], N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts of emails, IP addresses, cards and phone numbers."""
    base_kinds = [detector.kind for detector in pii.BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return pii.find_pii(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256_checksum(format_spans(filter_spans(*base_kinds))).alias("base_sha256"),
        array_join(format_spans("spans"), ",").alias("spans"),
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces with token ``ids`` and their checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into as few 1,024-token sequences as possible."""
    return packing.pack_pieces(
        tokenize_documents(read_documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fifth from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    model = quality_model.fit_quality_model(docs, labels)
    return quality_model.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "key_passage",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard.jaccard_join(read_documents(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, its failed rules and whether it passes the current policy."""
    rule_results = quality_rules.evaluate_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return quality_rules.apply_policy(rule_results).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
