"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last return the retained rows and
preserve the input columns, including extra ones. ``run`` writes each result to the shared directory
before the next stage reads it, so losing an executor only recomputes part of one stage.

In every stage, texts are never truncated, nulls outside ``doc_id`` and ``text`` have no effect, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from kpimart.llm.decontamination import drop_contaminated
from kpimart.llm.jaccard import drop_near_duplicates
from kpimart.llm.packing import pack_pieces
from kpimart.llm.pii import mask_pii
from kpimart.llm.quality_rules import filter_by_policy
from kpimart.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_documents,
    read_documents,
    read_table,
)
from kpimart.runtime import new_scratch_path, written


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts. Duplicates are kept."""
    return filter_by_policy(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id in each group.

    Rows with no words or a null id are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts count as clean. Each row is evaluated on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null texts stay null.
    """
    if "n_chars" not in docs.columns:
        return mask_pii(docs)
    masked_df = mask_pii(docs.select(struct("*").alias("row"), "text"))
    n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
        col("row.n_chars")
    )
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(updated_row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk, with its token ``ids``, a position in a training sequence.

    A null or empty text produces only the end token. Duplicate rows are each packed.
    """
    return pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_copies),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), scratch_dir, name)
    return docs
