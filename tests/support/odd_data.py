"""Generate synthetic test tables with nulls, duplicates, ties and malformed records."""

import csv
import io
import math
import random
from datetime import datetime

from tallyard.rules import TAXONOMY
from tallyard.schema import INCIDENT_SHEET, PLANT_SHEET, SHEET_HEADERS
from tests.support.workbooks import make_workbook

_DATE_SERIALS = [None, math.nan, math.inf, -1.0, 20250815.0, 2958465.0]
_TEXTS = [
    None,
    "",
    " ",
    "007",
    'say "hi", twice',
    "two\r\nlines\n",
    "#1 \\ é🚚",
    "a",
    "B",
]
_VALUE_POOLS = {
    "task_text": [
        *(tasks[0] for tasks in TAXONOMY.values()),
        *TAXONOMY["Inventory"] * 2,
        *(
            None,
            "",
            "apex to command handoff",
            "command - interface errors",
            "Révision",
            "Audit",
        ),
    ],
    "plant": [
        *("101", "0101", "101.0", " 101 ", "1.01E+02", "102", "103", "104", "-5") * 2,
        *(
            None,
            "",
            "101D",
            "101.5",
            "NaN",
            "\t101",
            "1e99",
            *map(str, range(990, 997)),
        ),
    ],
    "work_item_text": [
        *(
            "Price 12 missing",
            "PRICE missing!",
            "Stock low",
            "Stock low at GR12",
            "12345",
            *_TEXTS,
        ),
        "Order 7 IS currently being-processed",
        "this\u00a0currently\u200bbeing \u2003processed",
        "is currently being processed1",
        "is currently being pro\u200bcessed",
    ],
    "ticket": [None, "", "7", "07", "8", "D1"],
    "document_no": [*[None] * 20, "", *(f"D{number}" for number in range(60))],
    "unit": ["TON", "TON", "TO", "YD3", "YD3", "EA", "ton", "TON ", None],
    "agent": ["A", "A", "A", "B", "B", "C", "NO_IDS", "a", "A ", "Z", "", None],
    "object_type": ["COMPLETED", "COMPLETED", "completed", "READY", None],
    "delivery_quantity": [None, math.nan, 0.0, -4.0, 0.25, 4.0, 30.0, 22000.0],
}
_CSV_NUMBERS = [
    "",
    "12",
    " 12.0 ",
    "1.5",
    "12,5",
    "9D",
    "1e3",
    "1e20",
    "NaN",
    "45870.5",
    "2958465",
]
_CSV_DATES = [
    *(
        "2025-03-09 02:30:00",
        "2025-08-01",
        " 8/1/2025",
        "02/30/2025",
        "9999-12-31",
        "2025-8-1",
    ),
    *(
        "2025-08-01T10:00:00",
        "2025-08-01 25:00:00",
        "13/01/2025",
        "1899-12-29",
        "1899-12-30",
    ),
]


def generate_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    files, records = _generate_extracts(rng)
    entries = [
        (category, task) for category, tasks in TAXONOMY.items() for task in tasks
    ]
    entries = [
        ("Other", "Révision"),
        ("STPO", entries[0][1]),
        *entries,
        ("a/b: 100%", "Audit"),
    ]
    return {
        "incidents": _generate_incidents(rng),
        "plants": _generate_plants(rng),
        "plant_snapshots": [
            {"saved_month": "2025-04", "plant": "none"},
            *(
                {"saved_month": month, **plant}
                for month in ("2025-01", "2025-02", "2025-03", "2025-06")
                for plant in _generate_plants(rng)
            ),
        ],
        "team_agents": [
            {"agent": agent} for agent in ("A", "B", "C", "A", "NO_IDS", "IDLE")
        ],
        "task_categories": [
            {"entry_no": 10 * index, "category": category, "task_text": task}
            for index, (category, task) in enumerate(entries)
        ],
        "extract_files": files,
        "extract_records": records,
        "incident_workbooks": _generate_incident_workbooks(rng),
        "plant_workbooks": _generate_plant_workbooks(rng),
    }


def _generate_sheet_row(rng: random.Random) -> dict:
    row = {
        column.name: rng.choice(_VALUE_POOLS.get(column.name, _TEXTS))
        for column in INCIDENT_SHEET
    }
    # Serial 45725 has a DST gap at 02:30 in the test time zone; 45656 is in ISO week 1 of the next year.
    start = rng.choice([45656, 45690, 45725, 45725, rng.randrange(45650, 45780)])
    start += rng.randrange(12) / 48
    dates = {
        "start_date": start,
        "ticket_date": math.floor(start) - rng.randrange(-1, 5),
        "end_date": start + rng.randrange(-4, 40) / 4,
    }
    for name, serial in dates.items():
        row[name] = rng.choice(_DATE_SERIALS) if rng.random() < 0.25 else float(serial)
    has_id = row["agent"] != "NO_IDS" and rng.random() > 0.05
    row["id"] = rng.choice([0, 0, 2**60]) + rng.randrange(-5, 200) if has_id else None
    return row


def _generate_incidents(rng: random.Random) -> list[dict]:
    rows = [_generate_sheet_row(rng) for _ in range(1200)]
    rows += [{**row, "stronghold": rng.choice(_TEXTS)} for row in rows[:100]] + rows[
        :150
    ]
    months = ["2024-12", "2025-01", "2025-03", "2025-04", "2025-07"]
    incidents = [
        {
            **row,
            "report_month": rng.choice(months),
            "extracted_at": _generate_timestamp(rng),
        }
        for row in rows
    ]
    out_of_scope_row = {
        "report_month": "2025-02",
        "extracted_at": _generate_timestamp(rng),
        "agent": "Z",
    }
    return [*incidents, *incidents[:60], out_of_scope_row]


def _generate_timestamp(rng: random.Random) -> datetime:
    return rng.choice(
        [datetime(2025, 3, 9, 2, 30), datetime(2025, 5, 1, 6, 0, 0, 123456)]
    )


def _generate_plants(rng: random.Random) -> list[dict]:
    rows = [
        {
            "plant": plant,
            "coordinator": rng.choice(["K1", "K1", "K2", "", None]),
            "region": rng.choice(["WEST", "WEST", "WEST", "west ", None]),
            "market_name": rng.choice(["Metro", None]),
            "stronghold": rng.choice(_TEXTS),
        }
        for plant in ("101", "101.0", "0102", "103", "104", "-5", "105", "x", None)
    ]
    return [*rows, rows[3]]


def _generate_header(rng: random.Random) -> list[str]:
    header = list(SHEET_HEADERS)
    shuffled = rng.sample(header, len(header))
    renamed = [*header[:10], "Message", *header[11:]]
    with_extra_columns = [*header, "ID", "", "Note", "Note"]
    return rng.choice([header, shuffled, shuffled[:7], renamed, with_extra_columns])


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_extracts(rng: random.Random) -> tuple[list[dict], list[dict]]:
    files = [
        {
            "file_id": file_id,
            "file_name": f"extract {rng.randrange(12)}.csv",
            "report_month": rng.choice(["2025-01", "2025-02", "2025-03"]),
            "received_at": _generate_timestamp(rng),
        }
        for file_id in range(24)
    ]
    records = []
    for file_id in range(1, 26):
        header = _generate_header(rng)
        lines = [rng.choice(["", "\ufeff"]) + _format_csv_line(header), "", "Page 2"]
        for _ in range(rng.randrange(25)):
            values = dict(zip(SHEET_HEADERS, _generate_sheet_row(rng).values()))
            values |= {
                name: rng.choice(_CSV_NUMBERS) for name in ("ID", "Delivery quantity")
            }
            values["Date"] = rng.choice(_CSV_NUMBERS + _CSV_DATES)
            values["Message"] = values["Work item text"]
            line = _format_csv_line(
                [values.get(name, rng.choice(_TEXTS)) for name in header]
            )
            lines.append(
                rng.choice(
                    [*[line] * 12, line[:-9], line + ",", '"' + line, line + '"x']
                )
            )
        if file_id == 2:
            lines[0] = 'Task "text'
        records += [
            {"file_id": file_id, "record_no": record_no, "record_text": line}
            for record_no, line in enumerate(lines, 2 if file_id == 3 else 1)
        ]
    return files, rng.sample(records, len(records))


def _generate_workbook_record(
    rng: random.Random, workbook_id: int, content: bytes
) -> dict:
    return {
        "workbook_id": workbook_id,
        "file_name": f"book {workbook_id}.xlsx",
        "report_month": rng.choice(["2025-01", "2025-02"]),
        "received_at": _generate_timestamp(rng),
        "content": content,
    }


def _generate_incident_workbooks(rng: random.Random) -> list[dict]:
    contents = [b"", b"<html>", make_workbook({"db": [["Plant"], [101]]})]
    for _ in range(9):
        header = _generate_header(rng)
        records = [
            dict(zip(SHEET_HEADERS, _generate_sheet_row(rng).values()))
            for _ in range(20)
        ]
        rows = [[record.get(name, "x") for name in header] for record in records]
        contents.append(
            make_workbook({"Notes": [["x"]], "DB": [header, *rows]}, rng.random() < 0.5)
        )
    contents += [contents[-1], contents[-1][:-30]]
    return [
        _generate_workbook_record(rng, index, content)
        for index, content in enumerate(contents)
    ]


def _generate_plant_workbooks(rng: random.Random) -> list[dict]:
    header = [column.header for column in PLANT_SHEET]
    contents = [
        make_workbook(
            {"Plants": [header, *(list(row.values()) for row in _generate_plants(rng))]}
        )
        for _ in range(3)
    ]
    contents += [make_workbook({"Plants": [["REGION"], ["WEST"]]}), b"PK"]
    return [
        _generate_workbook_record(rng, index, content)
        for index, content in enumerate(contents)
    ]
