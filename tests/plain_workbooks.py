"""Cell-by-cell Python reference implementation of workbook parsing, independent of the library's parser."""

import datetime
import io
import math
import re
import zipfile
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from kpimart.preset import TELECOM


@dataclass(frozen=True)
class Cell:
    path: str
    row_no: int
    col_no: int
    kind: str
    held: str
    header: str | None
    period: datetime.date | None
    is_data: bool
    entity: str | None
    metric: str | None

    @property
    def service(self) -> str:
        return self.path.rpartition("/")[2][:3]

    @property
    def key(self) -> tuple:
        return self.period, self.service, self.entity

    @property
    def number(self) -> float | None:
        numeric_match = re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", self.held, re.ASCII
        )
        return (
            float(self.held)
            if numeric_match and math.isfinite(float(self.held))
            else None
        )

    @property
    def stored(self) -> Decimal:
        return Decimal(repr(self.number)).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    @property
    def is_observation(self) -> bool:
        is_target_metric = (self.metric or "").strip() == TELECOM.target_metric
        return (
            self.is_data
            and is_target_metric
            and None not in (self.period, self.entity, self.number)
        )

    @property
    def fits(self) -> bool:
        return (
            len(self.entity) <= 100
            and abs(self.number) < 1e7
            and abs(self.stored) < 10**6
        )


@dataclass(frozen=True)
class File:
    path: str
    landed_at: datetime.datetime
    size: int
    cells: list[Cell] | None

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]


def _extract_text(node) -> str:
    if node.nodeType == node.TEXT_NODE:
        return node.data
    if node.tagName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return (
        ""
        if node.tagName == "office:annotation"
        else "".join(map(_extract_text, node.childNodes))
    )


def _parse_cell_content(node) -> tuple[str, str] | None:
    value_type = node.getAttribute("office:value-type")
    if value_type in ("float", "percentage", "currency"):
        typed_value = "number", node.getAttribute("office:value")
    else:
        typed_value = (
            ("date", node.getAttribute("office:date-value"))
            if value_type == "date"
            else ("text", _extract_text(node))
        )
    return (
        typed_value
        if value_type
        and node.tagName == "table:table-cell"
        and typed_value[1] not in STR_NA_VALUES
        else None
    )


def _parse_grid(content: bytes) -> dict[int, dict[int, tuple[str, str]]]:
    """Return the non-empty cells of the first sheet, keyed by row and column number."""
    document = minidom.parseString(
        zipfile.ZipFile(io.BytesIO(content)).read("content.xml")
    )
    grid, row_offset = {}, 0
    for row_node in document.getElementsByTagName("table:table")[
        0
    ].getElementsByTagName("table:table-row"):
        cells = []
        for node in row_node.childNodes:
            cells += [_parse_cell_content(node)] * int(
                node.getAttribute("table:number-columns-repeated") or 1
            )
        non_empty_cells = {
            col_no: typed_value
            for col_no, typed_value in enumerate(cells, start=1)
            if typed_value
        }
        repeat_count = int(row_node.getAttribute("table:number-rows-repeated") or 1)
        if non_empty_cells:
            grid |= {row_offset + 1 + i: non_empty_cells for i in range(repeat_count)}
        row_offset += repeat_count
    return grid


def period_of(label_type: str | None, label: str | None) -> datetime.date | None:
    if label_type == "date":
        return datetime.date.fromisoformat(label[:7] + "-01")
    if label_type != "text":
        return None
    if match := re.fullmatch(r"(?!0000)([0-9]{4})-(0?[1-9]|1[012])", label):
        return datetime.date(int(match[1]), int(match[2]), 1)
    month_name, _, year = (
        part.strip() for part in label.lower().replace(".", "").partition("/")
    )
    if month_name in TELECOM.month_names and re.fullmatch("[0-9]{2}", year):
        return datetime.date(
            2000 + int(year), TELECOM.month_names.index(month_name) + 1, 1
        )
    return None


def _parse_cells(path: str, content: bytes) -> list[Cell] | None:
    try:
        grid = _parse_grid(content)
        header = grid[9]
    except (zipfile.BadZipFile, KeyError, IndexError, ExpatError):
        return None
    id_headers = (TELECOM.entity_header, TELECOM.metric_header)
    id_columns = [
        min((col_no for col_no in header if header[col_no][1] == name), default=None)
        for name in id_headers
    ]
    cells = []
    for row_no in grid.keys() - range(10):
        row = grid[row_no]
        for col_no, typed_value in row.items():
            label_type, label = header.get(col_no, (None, None))
            id_values = (row.get(column, (None, None))[1] for column in id_columns)
            is_data = col_no not in id_columns
            cells.append(
                Cell(
                    path,
                    row_no,
                    col_no,
                    *typed_value,
                    label,
                    period_of(label_type, label),
                    is_data,
                    *id_values,
                )
            )
    return cells


@cache
def read_files(data_dir: str) -> list[File]:
    """Read all archived files; ``cells`` is None for any file that is not a readable workbook."""
    archive = pq.read_table(f"{data_dir}/workbooks.parquet").to_pydict()
    return [
        File(
            path,
            landed_at,
            len(content),
            _parse_cells(path, content) if path.endswith(".ods") else None,
        )
        for path, landed_at, content in zip(
            archive["path"], archive["landed_at"], archive["content"]
        )
    ]


def load_cells(data_dir: str, *folders: str) -> list[Cell]:
    return [
        cell
        for file in read_files(data_dir)
        if file.folder in folders
        for cell in file.cells or []
    ]
