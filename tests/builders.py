"""Builders for small synthetic test inputs: workbooks, facts and readings."""

import datetime
import io
import zipfile
from collections.abc import Iterable
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kpimart.preset import TELECOM

TARGET_METRIC = TELECOM.target_metric
ID_HEADERS = (TELECOM.entity_header, TELECOM.metric_header)

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
}


class RawXml(str):
    """XML markup written to a workbook without escaping."""


def cell(value, repeated: int = 1) -> RawXml:
    if isinstance(value, RawXml):
        return value
    tag_prefix = f'<table:table-cell table:number-columns-repeated="{repeated}"'
    if value is None:
        return RawXml(f"{tag_prefix}/>")
    if isinstance(value, datetime.date):
        return RawXml(
            f'{tag_prefix} office:value-type="date" office:date-value="{value}"/>'
        )
    if isinstance(value, str):
        return RawXml(
            f'{tag_prefix} office:value-type="string"><text:p>{escape(value)}</text:p></table:table-cell>'
        )
    return RawXml(f'{tag_prefix} office:value-type="float" office:value="{value}"/>')


def row(*values, repeated: int = 1) -> RawXml:
    cells = "".join(map(cell, values))
    return RawXml(
        f'<table:table-row table:number-rows-repeated="{repeated}">{cells}</table:table-row>'
    )


def make_zip(**members: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(f"{name}.xml", text)
    return buffer.getvalue()


def document(*sheets: Iterable[RawXml]) -> str:
    prefixes = ("office", "table", "text")
    namespaces = " ".join(
        f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
        for name in prefixes
    )
    tables = "".join(f"<table:table>{''.join(rows)}</table:table>" for rows in sheets)
    body = (
        f"<office:body><office:spreadsheet>{tables}</office:spreadsheet></office:body>"
    )
    return f"<office:document-content {namespaces}>{body}</office:document-content>"


def make_workbook(months: Iterable, *rows: RawXml) -> bytes:
    """Build a workbook in the published layout: eight preamble rows, the header, then ``rows``."""
    preamble = [row("A title"), row(None, repeated=7)]
    return make_zip(content=document([*preamble, row(*ID_HEADERS, *months), *rows]))


def month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


def make_arrow_table(ddl: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, ddl.split(", "))
    ]
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields)))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def facts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a facts DataFrame from ``("2015-01", service, entity, value)`` tuples."""
    typed_rows = (
        (month(period), *keys, None if value is None else Decimal(str(value)))
        for period, *keys, value in rows
    )
    return make_df(
        spark,
        "period date, service string, entity string, value decimal(10,4)",
        typed_rows,
    )


def make_reading(
    reading_id: int,
    period: str,
    service: str,
    entity: str | None,
    value: float | None,
    day: float,
) -> tuple:
    """Build a reading received ``day`` days after 2020-01-01."""
    received_at = datetime.datetime(2020, 1, 1) + datetime.timedelta(days=day)
    return reading_id, month(period), service, entity, value, received_at
