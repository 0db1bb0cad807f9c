"""Small synthetic corpora and helpers for the brute-force reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "Ünï\u00a0cödé 😀 İ",
    "a\nb\n\na\n",
    "x" * 200_000,
    "so " * 30_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def documents(
    spark,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
):
    texts = list(texts)
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return table(
        spark, doc_id=doc_ids, text=pa.array(texts, pa.string()), **extra_columns
    ).repartition(3)


def load_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_document_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in load_rows(data_dir, "documents")}


def collect_by_doc_id(df) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return re.search("Python|Pandas|Arrow", get_executed_plan(df)) is not None
