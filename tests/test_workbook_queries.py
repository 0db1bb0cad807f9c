"""Check workbook queries against a pure-Python reference parser."""

import pytest

from kpimart.operators.market import compute_relative_performance
from kpimart.queries import streams
from tests.builders import facts
from tests.compare import assert_rows
from tests.plain_workbooks import Cell, load_cells


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def observations(data_dir: str, *folders: str) -> list[Cell]:
    return [cell for cell in load_cells(data_dir, *folders) if cell.is_observation]


def test_stream_ingests_all_observations(spark, data_dir):
    cells = observations(data_dir, "landing")
    expected = [
        (cell.path, cell.row_no, cell.col_no, *cell.key, cell.number) for cell in cells
    ]
    assert_rows(streams.stream_workbook_ingest(spark, data_dir), expected)
