"""Tests for workbook ingestion. All files, including the corrupt ones, are synthetic test data."""

import io
import random
import re
import zipfile
from collections import defaultdict
from datetime import datetime
from html import unescape

import pytest
from pyspark.errors import AnalysisException

from tallyard.operators.cleaning import normalize_column, without_lock_messages
from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.operators.scorecard import build_scorecard
from tallyard.plans import intake
from tallyard.queries import extracts, jobs, streams
from tallyard.queries.inputs import Inputs
from tallyard.schema import (
    INCIDENT_WORKBOOKS,
    PLANTS,
    SHEET_HEADERS,
    SHEET_COLUMN_NAMES,
)
from tallyard.sources.workbooks import (
    decode_incident_workbooks,
    decode_plant_workbooks,
    read_workbook_files,
)
from tallyard.sources.xlsx import (
    MissingSheetError,
    UnreadableWorkbookError,
    iter_sheet_rows,
)
from tests.support.compare import assert_rows_equal, rows
from tests.support.example import INCIDENT_ROWS
from tests.support.tables import make_dataframe
from tests.support.workbooks import RawCell, make_incident_sheet, make_workbook


def deliveries(spark, *contents):
    metadata = {
        "file_name": "x.xlsx",
        "report_month": "2025-08",
        "received_at": datetime.min,
    }
    files = [
        {"workbook_id": index, "content": data, **metadata}
        for index, data in enumerate(contents)
    ]
    return make_dataframe(spark, files, INCIDENT_WORKBOOKS)


@pytest.mark.parametrize("shared_strings", [True, False])
def test_rows_round_trip_in_any_sheet_and_column_order(spark, shared_strings):
    sheet = [row[::-1] for row in make_incident_sheet(INCIDENT_ROWS)]
    content = make_workbook({"Cover": [["ID"], [99]], "DB": sheet}, shared_strings)
    loaded_df = decode_incident_workbooks(deliveries(spark, content)).rows()
    assert_rows_equal(
        loaded_df.select(*SHEET_COLUMN_NAMES),
        make_dataframe(spark, INCIDENT_ROWS).select(*SHEET_COLUMN_NAMES),
    )


def test_parses_cell_types():
    cells = [
        RawCell('t="e"><v>#N/A</v>'),
        RawCell("><f>1+1</f><v>2</v>"),
        RawCell('t="str"><f>A1</f><v> text </v>'),
        RawCell(
            't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>'
        ),
        "",
        None,
        RawCell('s="3">'),
        "a_x000D_b_x005F_x000A_",
        RawCell("><v>1.01E+02</v>"),
    ]
    assert list(iter_sheet_rows(make_workbook({"DB": [[], cells]}), "DB")) == [
        (2, {1: "2", 2: " text ", 3: "rich", 7: "a\rb_x000A_", 8: "1.01E+02"})
    ]


def test_row_and_cell_references_are_optional():
    xml = '<row><c><v>1</v></c></row><row r="5"/><row><c r="AB6"><v>2</v></c><c><v>3</v></c></row>'
    assert list(iter_sheet_rows(make_workbook({"DB": xml}), None)) == [
        (1, {0: "1"}),
        (6, {27: "2", 28: "3"}),
    ]


def test_corrupt_workbook_raises_expected_error_or_parses_unchanged():
    content = make_workbook({"DB": make_incident_sheet(INCIDENT_ROWS)})
    expected = list(iter_sheet_rows(content, "DB"))
    rng = random.Random(1)
    for _ in range(500):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        try:
            assert list(iter_sheet_rows(bytes(corrupted), "DB")) == expected
        except (UnreadableWorkbookError, MissingSheetError):
            pass


def test_headers_match_exactly_and_first_duplicate_is_used(spark):
    sheet = [
        ["ID", "Note", "ID", "plant", None],
        ["9D", "n", 2, 101, "x"],
        [],
        [None] * 4 + ["y"],
    ]
    headerless_sheet = [[], ["ID"], [1]]
    contents = [
        make_workbook({"DB": sheet_rows}) for sheet_rows in (sheet, headerless_sheet)
    ]
    loaded_df = decode_incident_workbooks(deliveries(spark, *contents)).rows()
    assert rows(loaded_df, "workbook_id", "row_no", "id", "plant", "extras") == [
        (0, 2, None, None, ["Note=n", "plant=101"]),
        (0, 4, None, None, []),
        (1, 2, None, None, []),
        (1, 3, None, None, []),
    ]


def test_large_sheet_loads_atomically(spark):
    header = '<row><c t="inlineStr"><is><t>ID</t></is></c></row>'
    body = header + "".join(
        f"<row><c><v>{number}</v></c></row>" for number in range(25_000)
    )
    contents = make_workbook({"DB": body}), make_workbook({"DB": body + "<row><c>"})
    loaded_df = decode_incident_workbooks(deliveries(spark, *contents)).rows()
    assert rows(loaded_df, "workbook_id", "id") == [
        (0, number) for number in range(25_000)
    ]


def test_every_workbook_gets_a_load_status(spark, output):
    valid_content = make_workbook({"DB": [SHEET_HEADERS[2:]]})
    contents = (
        valid_content,
        valid_content[:-20],
        b"<html>",
        make_workbook({"db": [["ID"], [1]]}),
    )
    tables = intake.load_incident_workbooks(deliveries(spark, *contents), output)
    assert tables["rows"].isEmpty()
    assert rows(
        tables["workbooks"], "workbook_id", "status", "data_rows", "missing_headers"
    ) == [
        (0, "ok", 0, ["Task text", "Sales Office"]),
        (1, "unreadable", None, None),
        (2, "unreadable", None, None),
        (3, "no_sheet", None, None),
    ]


def test_lookup_requires_plant_column_on_first_sheet(spark):
    valid_sheet = [["REGION", "Plant"], ["WEST", 101], ["EAST", None]]
    contents = make_workbook({"Any": valid_sheet, "DB": []}), make_workbook(
        {"Any": [["PLANT"]], "Later": valid_sheet}
    )
    decoded = decode_plant_workbooks(deliveries(spark, *contents))
    assert rows(decoded.rows(), "plant", "region") == [(None, "EAST"), ("101", "WEST")]
    assert rows(decoded.outcomes(), "status", "reason") == [
        ("missing_column", "required columns ['Plant'] are missing; found ['PLANT']"),
        ("ok", None),
    ]


def test_directory_load_partitions_rows_by_month(spark, tmp_path, output):
    with pytest.raises(AnalysisException, match="absent"):
        read_workbook_files(spark, str(tmp_path / "absent"))
    for name in ("2025-07 west.xlsx", "east 2025-08.XLSX", "ignored.txt"):
        (tmp_path / name).write_bytes(make_workbook({"DB": [["ID"], [1]]}))
    (tmp_path / "south.ods").write_bytes(b"another format")
    tables = intake.load_incident_workbooks(
        read_workbook_files(spark, str(tmp_path)), output
    )
    assert rows(tables["rows"], "report_month", "id") == [
        ("2025-07", 1),
        ("2025-08", 1),
    ]
    assert rows(tables["workbooks"], "status") == [("ok",), ("ok",), ("unreadable",)]
    assert (tmp_path / "output/rows/report_month=2025-07").is_dir()


def test_sample_audit_matches_raw_files(spark, sample_dir):
    audit_by_id = {
        row.workbook_id: row
        for row in extracts.workbook_audit(spark, sample_dir).collect()
    }
    row_counts = dict(
        rows(
            extracts.ingest_workbooks(spark, sample_dir).groupBy("workbook_id").count()
        )
    )
    for workbook in Inputs(spark, sample_dir).read("incident_workbooks").collect():
        audit_row = audit_by_id.pop(workbook.workbook_id)
        content = io.BytesIO(workbook.content)
        assert (audit_row.data_rows or 0) == row_counts.get(workbook.workbook_id, 0)
        if not zipfile.is_zipfile(content):
            assert audit_row.status == "unreadable"
            continue
        workbook_xml = zipfile.ZipFile(content).read("xl/workbook.xml")
        assert audit_row.status == (
            "ok" if b'<sheet name="DB"' in workbook_xml else "no_sheet"
        )
    assert not audit_by_id


def reference_parse_cells(content, sheet_name):
    """Return a sheet's cell values keyed by row number and column letters.

    This is a brute-force reference parser that only handles workbooks with simple XML.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    xml_parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(fragment, tag):
        return unescape(
            "".join(re.findall(f"<{tag}(?: [^>]*)?>(.*?)</{tag}>", fragment, re.S))
        )

    relationship_id = re.search(
        f'name="{sheet_name}"[^>]* r:id="(.*?)"', xml_parts["xl/workbook.xml"]
    )[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]* Target="(.*?)"',
        xml_parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = xml_parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    cells = defaultdict(dict)
    cell_pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")? ?>(.*?)</c>'
    for column, row_no, cell_type, body in re.findall(
        cell_pattern, xml_parts[f"xl/{sheet_path}"], re.S
    ):
        value = extract_text(
            shared_strings[int(extract_text(body, "v"))] if cell_type == "s" else body,
            "[tv]",
        )
        if value and cell_type != "e":
            cells[int(row_no)][column] = value
    return cells


def test_every_sample_cell_maps_to_its_header_column(spark, sample_dir):
    workbooks_df = Inputs(spark, sample_dir).read("incident_workbooks")
    decoded = decode_incident_workbooks(workbooks_df)
    accepted_df = workbooks_df.join(
        decoded.outcomes().filter("status = 'ok'"), "workbook_id", "left_semi"
    )
    expected = []
    for workbook in accepted_df.collect():
        cells = reference_parse_cells(workbook.content, "DB")
        header = cells.pop(1).items()
        for row_no, row in cells.items():
            values_by_header = {
                name: row.get(column) for column, name in reversed(header)
            }
            extra_cells = [
                (name, row.get(column))
                for column, name in header
                if name not in SHEET_HEADERS
            ]
            extras = [f"{name}={value}" for name, value in extra_cells if value]
            expected.append(
                (
                    workbook.workbook_id,
                    row_no,
                    *map(values_by_header.get, SHEET_HEADERS),
                    extras,
                )
            )
    raw_rows_df = decoded.entries.filter("row_no IS NOT NULL")
    assert_rows_equal(
        raw_rows_df.select("workbook_id", "row_no", *SHEET_COLUMN_NAMES, "extras"),
        expected,
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def ingested(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, extracts.ingest_workbooks(spark, data_dir)


def test_union_extracts_contains_csv_and_xlsx_rows(spark, ingested):
    data_dir, ingested_df = ingested
    expected = [("csv", *row) for row in rows(extracts.scan_incidents(spark, data_dir))]
    expected += [("xlsx", *row) for row in rows(normalize_column(ingested_df))]
    history_df = extracts.union_extracts(spark, data_dir)
    assert_rows_equal(history_df.drop("extras"), expected)
    sources_with_extras_df = (
        history_df.filter("size(extras) > 0").select("source_kind").distinct()
    )
    assert rows(sources_with_extras_df) == [("csv",), ("xlsx",)]


def test_report_from_workbooks_uses_latest_accepted_lookup(spark, ingested):
    data_dir, ingested_df = ingested
    inputs = Inputs(spark, data_dir)
    lookups_df = extracts.scan_plants(spark, data_dir)
    accepted_df = inputs.read("plant_workbooks").join(
        lookups_df, "workbook_id", "left_semi"
    )
    _, latest_id = max(rows(accepted_df, "received_at", "workbook_id"))
    plants_df = lookups_df.filter(f"workbook_id = {latest_id}").select(*PLANTS.names)
    detail_df = build_report_detail(
        ingested_df,
        ReportScope(plants_df, inputs.read("team_agents"), inputs.taxonomy()),
    )
    expected = rows(build_scorecard(detail_df))
    assert expected
    assert_rows_equal(jobs.report_from_workbooks(spark, data_dir), expected)


def test_streaming_counts_match_batch_load(spark, ingested):
    data_dir, ingested_df = ingested
    row_counts = dict(rows(ingested_df.groupBy("report_month").count()))
    non_lock_counts = dict(
        rows(without_lock_messages(ingested_df).groupBy("report_month").count())
    )
    files_df = Inputs(spark, data_dir).read("incident_workbooks")
    audited_files = files_df.join(
        extracts.workbook_audit(spark, data_dir), "workbook_id"
    ).collect()
    expected = []
    for month in {file.report_month for file in audited_files}:
        month_files = [file for file in audited_files if file.report_month == month]
        rejected_count = sum(file.status != "ok" for file in month_files)
        last_received_at = max(f.received_at for f in month_files)
        row_count = row_counts.get(month, 0)
        expected.append(
            (
                month,
                len(month_files),
                rejected_count,
                row_count,
                row_count - non_lock_counts.get(month, 0),
                last_received_at,
            )
        )
    assert_rows_equal(streams.stream_workbook_intake(spark, data_dir), expected)
