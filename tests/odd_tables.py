"""Build a copy of the input tables with synthetic edge-case rows appended."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import FIRST_DELIVERY, HEADER, SECOND_DELIVERY

NAN, INF = float("nan"), float("inf")

# Edge cases that apply to both reports and stored events.
EDGE_CASE_VALUES = {
    "title": [None, "", "🌋" * 3000],
    "magnitude": [1e-05, 2.95, 3.0, 7.0, 10.0, 70.0],
    "cdi": [NAN, -INF, 99.0],
    "mmi": [None, INF, 12.0],
    "alert": ["", "GREEN", "red "],
    "tsunami": [None, 2, -1, 2**31 - 1],
    "net": [None, "", "XA", "xa "],
    "nst": [None, 0, -(2**31)],
    "gap": [NAN, -0.0, 360.0, 361.0],
    "mag_type": [None, " MWW ", ""],
    "depth": [NAN, INF, -999.0, 70.0],
    "latitude": [90.0, -90.0, 0.0, 5e-05, 135.0],
    "longitude": [180.0, -180.0, 0.0005, 359.5, -9999.0],
    "location": [None, "", ",", " ÉCHO ,x", "no comma"],
    "continent": [None, "", "NA", "as"],
    "country": [None, "", "unresolved", "Ünïcode ", "TL"],
}
REPORT_EDGE_CASES = {
    "magnitude": [None, NAN, INF, 0.0, -1.0],
    "date_time": [
        None,
        "10-3-2024 2:30",
        "31-12-1969 23:59",
        "01-01-1500 00:00",
        "31-12-9998 23:59",
    ],
    "latitude": [None, NAN, -INF],
    "longitude": [None, INF],
    "alert": [None],
}
EVENT_EDGE_CASES = {
    "date_time": [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 30)]
}

EDGE_CASE_FILES = [
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    SECOND_DELIVERY + HEADER,
    SECOND_DELIVERY.replace("latitude", "lat").replace("x,", "\\,"),
    '"title,x\n1,2',
    "\nstray\n \n",
    'Depth,depth,"a,""b"""\n1e2,x,NULL\n.5\n"7.",,',
    "nst\n1.5\n1e3\n 1\n0x1p3\n1,2",
]


def _make_variants(records: list[dict], *edge_cases: dict[str, list]) -> list[dict]:
    """For each edge-case value, return two copies of a random record with that value substituted."""
    rng = random.Random(9)
    overrides = [
        {column: value}
        for cases in edge_cases
        for column, values in cases.items()
        for value in values
    ]
    return [rng.choice(records) | override for override in overrides] * 2


def write_edge_case_tables(source: Path, target: Path) -> None:
    def copy_with_extra_rows(table_name: str, make_rows) -> None:
        source_table = pq.read_table(source / f"{table_name}.parquet")
        extra_table = pa.Table.from_pylist(
            make_rows(source_table.to_pylist()), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, extra_table]),
            target / f"{table_name}.parquet",
        )

    def make_reports(records):
        variants = _make_variants(
            [row for row in records if len(row["date_time"] or "") == 16],
            EDGE_CASE_VALUES,
            REPORT_EDGE_CASES,
        )
        return [row | {"report_id": -index} for index, row in enumerate(variants, 1)]

    def make_events(records):
        return [
            row | {"id": f"odd {index}"}
            for index, row in enumerate(
                _make_variants(records, EDGE_CASE_VALUES, EVENT_EDGE_CASES)
            )
        ]

    def make_solutions(records):
        variants = _make_variants(records, EDGE_CASE_VALUES, EVENT_EDGE_CASES)
        return [row | {"solution_id": -index} for index, row in enumerate(variants, 1)]

    def make_csv_lines(_records):
        return [
            {"file_id": file_id, "line_no": 3 * line_no, "line_text": line}
            for file_id, text in enumerate(EDGE_CASE_FILES, -2)
            for line_no, line in enumerate(text.splitlines())
        ]

    def make_places(records):
        variants = _make_variants(
            records,
            {
                "name": [None, "", "écho"],
                "lat": [90.0],
                "lon": [-180.0],
                "cc": ["", "TL"],
            },
        )
        return [row | {"place_id": -index} for index, row in enumerate(variants, 1)]

    copy_with_extra_rows("quake_reports", make_reports)
    copy_with_extra_rows("quake_catalog", make_events)
    copy_with_extra_rows("quake_bulletin", make_solutions)
    copy_with_extra_rows("quake_csv_lines", make_csv_lines)
    copy_with_extra_rows("places", make_places)
    copy_with_extra_rows(
        "countries",
        lambda _records: [{"cc": "", "country_name": "", "continent_code": "??"}],
    )
    copy_with_extra_rows(
        "place_updates",
        lambda records: [records[0] | {"update_id": -1, "removed": True}],
    )
