"""Column expressions shared by the text operators. All of them run in the JVM."""

import string
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to enable column pruning and avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def draw() -> Column:
    """Hash ``doc_id`` to a value in [0, 1) for deterministic sampling."""
    return shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` and its lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row because the optimizer does not inline a generator's input into later filters.
    """
    fields = inline(array(struct_col))
    return df.select(
        *map(quoted, _exclude_columns(df.columns, df.select(fields).columns)), fields
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns from the ``row`` struct and append ``result_cols``, replacing same-named columns."""
    passthrough_cols = _exclude_columns(df.schema["row"].dataType.names, result_cols)
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums with a Hillis-Steele scan; appending each sum would be quadratic."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(
            transform(steps, lambda step: F.pow(2, step).cast("int")),
            values,
            add_shifted,
        )

    return let(numbers, scan)


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals embedded in the query plan, so no Python worker is needed."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
