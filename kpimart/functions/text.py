"""String helpers for normalising names, parsing paths and quoting SQL."""

import operator
import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, btrim, lit, regexp_extract, substring_index
from pyspark.sql.types import StringType

from kpimart.preset import TELECOM, Preset
from kpimart.runtime import register_module_by_value

register_module_by_value(__name__)

# Unicode whitespace and the four ASCII separators. Spark's default trim removes only U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_metric(metric: Column, *names: str) -> Column:
    """Check whether the trimmed ``metric`` equals one of ``names``. Matching is case- and accent-sensitive."""
    # The substring predicate is cheap and, unlike the trimmed comparison, is pushed down to the Parquet scan.
    contains_name = reduce(operator.or_, map(metric.contains, names))
    return contains_name & (metric.isin(*names) | strip_whitespace(metric).isin(*names))


def _normalise_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    )
    return " ".join(unaccented.upper().split())


def _normalise_names(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and _normalise_name(name) for name in names.to_pylist()], pa.string()
    )


def folded(name: Column) -> Column:
    """Normalise ``name`` by removing accents, uppercasing, and trimming and collapsing whitespace.

    Spark has no Unicode decomposition, so this runs as a Python UDF. Deduplicate the names first.
    """
    return arrow_udf(_normalise_names, StringType())(name)


def extract_file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def extract_parent_dir(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def extract_service(file_name: Column, preset: Preset = TELECOM) -> Column:
    """Extract the service from a source file name."""
    return regexp_extract(file_name, preset.service_pattern, 1)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can contain spaces, dots or accents."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
