"""Generate an edge-case test dataset. All data is synthetic, including the corrupt files."""

import datetime
import itertools
import math
import random
import unicodedata
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from kpimart.preset import TELECOM
from kpimart.sources.tables import SCHEMAS
from tests.builders import (
    ID_HEADERS,
    TARGET_METRIC,
    RawXml,
    make_arrow_table,
    cell,
    document,
    month,
    row,
    make_workbook,
    make_zip,
)

ENTITIES = [
    "CLARO",
    "OI",
    "OI ",
    "oi",
    "TIM",
    "",
    " ",
    "null",
    "#1",
    'A, "B" \\',
    '""',
    "two\nlines",
    "dos\r\nline",
    "\rmac",
    "SÃO JOÃO",
    "sao\xa0 joao",
    "\N{SATELLITE ANTENNA}" * 100,
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
]
SERVICES = ["SCM", "SMP", "smp", "", "a/b=c", "007"]
MONTHS = [
    month(f"{year}-{number:02d}")
    for year in (2018, 2019)
    for number in range(1, 13)
    if number != 4
]
METRICS = [
    *[TARGET_METRIC, TELECOM.received_metric, TELECOM.answered_metric] * 4,
    f"\t{TARGET_METRIC}\N{EM SPACE}\x1f",
    TARGET_METRIC.lower(),
    unicodedata.normalize("NFD", TARGET_METRIC),
    "Linhas Ativas",
    "",
    None,
]
LABELS = [
    *[("jan/15", "text"), ("Fev./15", "text"), ("2015-03-17T00:00:00", "date")] * 6,
    (" DEZ /\xa019 ", "text"),
    ("2015-4", "text"),
    ("2015-04", "text"),
    ("jan/99", "text"),
    ("j.a.n/1.5", "text"),
    ("fev/2015", "text"),
    ("feb/15", "text"),
    ("jan/1/5", "text"),
    ("jan/ÓX", "text"),
    ("jan/", "text"),
    ("jan,fev/15", "text"),
    ("2015-13", "text"),
    ("2015-04\n", "text"),
    (" 2015-04", "text"),
    ("Total", "text"),
    ("", "text"),
    ("201502", "number"),
    ("2015-04", None),
    (None, None),
    (None, "date"),
    (None, "text"),
]
TEXTS = [
    "97.5",
    "0",
    "100",
    "5.",
    ".5",
    "+88.5",
    "-1",
    "9.75E1",
    " 91.2\t",
    "12.34565",
    "-0.00005",
    "999999.99994",
    "999999.99996",
    "1e300",
    "1e999",
    "100\xa0",
    "97,5",
    "97%",
    "1d",
    "0x1p3",
    "NaN",
    "inf",
    "ND",
    "",
    ".",
    None,
]
DOUBLES = [
    0.0,
    100.0,
    100.0,
    12.34565,
    -3.5,
    0.95,
    999999.99994,
    999999.99996,
    1e300,
    math.nan,
    math.inf,
    None,
]


def _generate_mart_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def sample_ids(count: int) -> list[int]:
        return rng.sample([*range(-3, count), *range(2**40, 2**40 + count)], count)

    def generate_value(period: datetime.date) -> Decimal | None:
        if period in (month("2018-06"), month("2018-09")):
            return None if period.month == 6 else Decimal(0)
        typical_values = [Decimal(rng.randrange(600_000, 990_000)) / 10_000] * 12
        outlier = Decimal("-999999.9999") if period.month == 11 else Decimal("0.95")
        return rng.choice(
            [*typical_values, Decimal(100), Decimal(100), Decimal(0), outlier, None]
        )

    periods = [
        (key, day, day.year, day.month)
        for key, day in zip(sample_ids(len(MONTHS)), MONTHS)
    ]
    services = list(zip(sample_ids(len(SERVICES)), SERVICES))
    entities = list(zip(sample_ids(len(ENTITIES)), ENTITIES))
    facts = [
        (period[0], service[0], entity[0], generate_value(period[1]))
        for period, service, entity in itertools.product(periods, services, entities)
        if rng.random() < (0.85 if service[1] == "SCM" else 0.08)
    ]
    # Orphan facts whose foreign keys equal the next available surrogate key of each dimension.
    facts.append((max(periods)[0] + 1, services[0][0], entities[0][0], Decimal(1)))
    facts.append((periods[0][0], services[0][0], max(entities)[0] + 1, Decimal(2)))
    facts.append((periods[0][0], max(services)[0] + 1, entities[0][0], Decimal(3)))
    facts = [(key, *fact) for key, fact in zip(sample_ids(len(facts)), facts)]

    staged_entities = [
        (900, "NEW"),
        (900, "NEW"),
        (901, "TWIN"),
        (902, "TWIN"),
        (903, "ONE"),
        (903, "OTHER"),
        (904, "OI"),
        (905, "x" * 101),
        (906, None),
        (None, "NO ID"),
        (None, None),
        (entities[1][0], "TAKEN ID"),
        (907, "FINE"),
    ]
    staged_facts = [
        (
            rng.choice([5000 + i] * 8 + [5000, facts[i][0], None]),
            rng.choice([*(period[0] for period in periods), 777, None]),
            rng.choice([services[0][0]] * 8 + [services[1][0], 777, None]),
            rng.choice([900, 900, 907, 907, entities[1][0], 901, 905, 777, None]),
            rng.choice([50.0] * 8 + DOUBLES),
        )
        for i in range(150)
    ]
    return {
        "mart_period": periods,
        "mart_service": services,
        "mart_entity": entities,
        "mart_fact": facts,
        "staged_entities": staged_entities,
        "staged_facts": staged_facts + staged_facts[:20],
    }


def generate_edge_case_readings(rng: random.Random, count: int = 900) -> list[tuple]:
    """Generate readings with duplicates, tied timestamps and very late arrivals; about a third share one hot key."""
    rows = []
    for reading_id in rng.sample(range(-count, count), count):
        period = rng.choice([*MONTHS[8:], month("2019-04"), month("2020-02")])
        service = rng.choice(["SCM"] * 6 + ["SMP", "STFC", "s" * 51])
        entity = rng.choice([*ENTITIES, "NEWCOMER", "x" * 101, None])
        value = rng.choice([rng.uniform(50, 100)] * 20 + DOUBLES)
        if rng.random() < 1 / 3:
            period = month("2019-03")
            service = "SCM"
            entity = "CLARO"
            value = rng.choice([80.0] * 9 + [81.0])
        delay = datetime.timedelta(
            days=rng.choice([31, 40, 59, 60, 61, 62, 400]),
            microseconds=rng.randrange(2),
        )
        received_at = datetime.datetime.combine(period, datetime.time()) + delay
        rows += [
            (reading_id, period, service, entity, value, received_at)
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_sheet_cells(rng: random.Random) -> list[tuple]:
    cells = []
    for file_name in [
        "SMP2015.ods",
        "SMP2015_01.ods",
        "SMP20150",
        "STFC2019.ods",
        "a",
        "2015.ods",
        "ÇÃO2015.ods",
    ]:
        labels = list(enumerate(rng.sample(LABELS, 20), start=3))
        for row_no in range(10, 45):
            id_values = rng.choice([*ENTITIES[:6], "x" * 101, None]), rng.choice(
                METRICS
            )
            for col_no, label in labels:
                raw_value = rng.choice([str(rng.randrange(1, 100))] * 20 + TEXTS)
                cells += [
                    (file_name, row_no, col_no, *id_values, *label, raw_value)
                ] * rng.choice([1, 1, 1, 2])
    return [*cells, ("SCM2013.ods", 10, 3, "OI", TARGET_METRIC, "jan/13", "text", None)]


def _generate_wide_table(
    rng: random.Random, columns: list[str], text_columns: set[str]
) -> tuple[str, list[tuple]]:
    choices = {"entity": [*ENTITIES[:6], *[None] * 6], "metric": METRICS}
    choices |= {
        name: TEXTS if name in text_columns else DOUBLES for name in columns[2:]
    }
    rows = [
        (
            file_name,
            row_no,
            *(rng.choice(choices[name]) if row_no % 7 else None for name in columns),
        )
        for file_name in ("SMP2018.ods", "STFC2018.ods", "x")
        for row_no in (*range(-3, 30), *range(65_530, 65_545), 2**31 - 1)
    ]
    rows.append(
        (
            "only NaN",
            1,
            *(math.nan if choices[name] is DOUBLES else None for name in columns),
        )
    )
    columns_ddl = ", ".join(
        f"{name} {'double' if choices[name] is DOUBLES else 'string'}"
        for name in columns
    )
    return f"file_name string, row_no int, {columns_ddl}", rows


def _generate_workbooks() -> list[tuple]:
    percent_cell = RawXml(
        '<table:table-cell office:value-type="percentage" office:value="0.95"/>'
    )
    covered_cell = RawXml(
        '<table:covered-table-cell office:value-type="float" office:value="1"/>'
    )
    untyped_cell = RawXml(
        "<table:table-cell><text:p>shown only</text:p></table:table-cell>"
    )
    rich_text_cell = RawXml(
        '<table:table-cell office:value-type="string"><office:annotation><text:p>note</text:p></office:annotation>'
        '<text:p>A<text:s text:c="2"/><text:span>B<text:s/></text:span>C</text:p><text:p>D</text:p></table:table-cell>'
    )
    header = RawXml(
        f"<table:table-header-rows>{row(None, 'jan/16', *ID_HEADERS[::-1])}</table:table-header-rows>"
    )
    reordered_xml = document(
        [row(None, repeated=8), header, row(None, 70, TARGET_METRIC, "OI")],
        [row("x", repeated=20)],
    )
    misplaced_header_rows = [
        row(*ID_HEADERS, "jan/19", repeated=8),
        row("OI", TARGET_METRIC, 1, repeated=3),
    ]
    valid_workbook = make_workbook(
        ["jan/15", "Fev./15", datetime.date(2015, 3, 17), "2015-5", "unused"],
        row("CLARO", TARGET_METRIC, 80, "100", 12.34565, percent_cell),
        row("CLARO", "Outra", cell(1, repeated=3), repeated=2),
        row(None, repeated=3),
        row("OI", f" {TARGET_METRIC}\xa0", cell(100, repeated=2), "ND", 0),
        row(
            covered_cell,
            TARGET_METRIC,
            7,
            untyped_cell,
            "N/A",
            datetime.date(2015, 1, 1),
        ),
        row("NULL", TARGET_METRIC, 7),
        row(rich_text_cell, TARGET_METRIC, "97,5", " 1e2 ", None, 5),
        row("A footnote"),
        row(cell(None, repeated=1024), repeated=1_000_000),
    )
    files = {
        "landing/SMP2015.ods": valid_workbook,
        "landing/STFC2016_007.ods": make_zip(content=reordered_xml),
        "landing/_SCM2015.ods": valid_workbook,
        "landing/.SCM2015.ods": valid_workbook,
        "landing/a:b [1]%20.ods": valid_workbook,
        "landing/SCM2014.ods": make_workbook(["jan/14"]),
        "landing/SCM2015.ods": b"",
        "landing/SCM2016.ods": valid_workbook[:-30],
        "landing/SCM2017.ods": make_zip(content=reordered_xml[:-9]),
        "landing/SCM2018.ods": make_zip(other=reordered_xml),
        "landing/SCM2019.ods": make_zip(
            content=document([row("x", repeated=8), row("#N/A"), row("x")])
        ),
        "landing/SMP2016.ODS": valid_workbook,
        "landing/.~lock.SMP2015.ods#": b"lock",
        "landing/old/SMP2017_1.ods": valid_workbook,
        "SMP2018.ods": make_workbook(
            ["jan/18"], row("OI", TARGET_METRIC, 1, repeated=2)
        ),
        "drafts/notes.txt": b"",
        "high/SMP2019.ods": make_zip(content=document(misplaced_header_rows)),
        "resent/SMP2015.ods": make_workbook(
            ["jan/15", "jan/15", "Total", None, TELECOM.entity_header],
            row("CLARO", TARGET_METRIC, 81, 82, 163, 1, "again"),
            row("OI", TARGET_METRIC, 1e6),
            row("x" * 101, TARGET_METRIC, 1),
        ),
        "resent/STFC2016_007.ods": make_workbook(
            ["jan/16"], row("OI", TARGET_METRIC, 71)
        ),
    }
    base_time = datetime.datetime(2020, 1, 1)
    offsets_us = {"resent/SMP2015.ods": 1, "resent/STFC2016_007.ods": -1}
    return [
        (
            path,
            base_time + datetime.timedelta(microseconds=offsets_us.get(path, 0)),
            data,
        )
        for path, data in files.items()
    ]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> Path:
    rng = random.Random(seed)
    rows_by_table = {
        **_generate_mart_tables(rng),
        "readings": generate_edge_case_readings(rng),
        "sheet_cells": _generate_sheet_cells(rng),
        "workbooks": _generate_workbooks(),
    }
    tables = {name: (SCHEMAS[name], rows) for name, rows in rows_by_table.items()}
    months_18, months_19 = (
        [f"{name}_{year}" for name in TELECOM.month_names] for year in (18, 19)
    )
    text_columns = {
        "fev_18",
        "mar_18",
        "jul_18",
        "nov_18",
        "jan_19",
        "mai_19",
        "jun_19",
        "out_19",
    }
    tables["wide_2018"] = _generate_wide_table(
        rng, ["entity", "metric", *months_18], text_columns
    )
    tables["wide_2019"] = _generate_wide_table(
        rng, ["metric", "entity", "dez_18", *months_19], text_columns
    )
    for name, (ddl, rows) in tables.items():
        pq.write_table(make_arrow_table(ddl, rows), output_dir / f"{name}.parquet")
    return output_dir
