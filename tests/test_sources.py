"""Tests for conforming source tables to the schema and splitting CSV files into records."""

import gzip
import random
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyard.plans.intake import load_csv_extracts, load_incident_workbooks
from tallyard.queries import extracts, jobs, preparation, reports
from tallyard.queries.inputs import Inputs
from tallyard.runtime import small_table
from tallyard.schema import (
    INCIDENTS,
    SHEET_HEADERS,
    SHEET_COLUMN_NAMES,
    TEAM_AGENTS,
    select_fields,
)
from tallyard.sources.conform import conform_to_schema
from tallyard.sources.csv_extracts import CsvExtracts
from tallyard.sources.csv_files import read_csv_files
from tallyard.sources.tables import read_with_schema, read_incidents, read_plants
from tallyard.sources.workbooks import read_workbook_files
from tallyard.storage.scratch import Workspace
from tests.support.compare import (
    assert_matches_statement,
    assert_rows_equal,
    get_physical_plan,
    rows,
)
from tests.support.example import INCIDENT_ROWS
from tests.support.tables import (
    make_incident,
    make_dataframe,
    write_parquet_file,
    write_data_dir,
)


@pytest.fixture(scope="module")
def sheet(spark):
    return make_dataframe(spark, INCIDENT_ROWS).select(*SHEET_COLUMN_NAMES)


def test_source_headers_are_renamed_in_any_order(sheet):
    conformed_df = conform_to_schema(
        sheet.select(*SHEET_COLUMN_NAMES[::-1]).toDF(*SHEET_HEADERS[::-1])
    )
    assert conformed_df.dtypes == sheet.dtypes
    assert_rows_equal(conformed_df, sheet)


def test_columns_can_be_mapped_by_position(sheet):
    unnamed_df = sheet.toDF(
        *(f"column {index}" for index in range(len(SHEET_COLUMN_NAMES)))
    )
    assert_rows_equal(conform_to_schema(unnamed_df, by_position=True), sheet)


def test_conform_casts_values_keeps_extra_columns_and_logs_missing_columns(
    spark, caplog
):
    source_df = small_table(
        spark,
        [(101, "7.0", "8", date(2025, 8, 1), "12,5", "a", "b", "c")],
        "a int, b string, c string, d date, e string, f string, g string, h string",
    ).toDF(
        "Plant",
        "ID",
        "ID",
        "Date",
        "Delivery quantity",
        "STRONGHOLD",
        "Stronghold",
        "No.",
    )
    row = conform_to_schema(source_df).first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "plant": "101",
        "id": 7,
        "start_date": 45870.0,
        "stronghold": "b",
        "ID_2": "8",
        "STRONGHOLD_5": "a",
        "No.": "c",
    }
    assert "Task text" in caplog.text


def test_reader_errors_include_missing_path_or_column(spark, sheet, output):
    with pytest.raises(AnalysisException, match="output"):
        read_incidents(spark, output)
    with pytest.raises(AnalysisException, match="output"):
        read_csv_files(spark, output)
    sheet.drop("plant", "agent").write.parquet(output)
    with pytest.raises(ValueError, match=r"\['plant', 'agent'\]"):
        read_incidents(spark, output)
    with pytest.raises(ValueError, match=r"\['plant'\]"):
        read_plants(spark, output)
    with pytest.raises(ValueError, match=r"\['agent'\]"):
        read_with_schema(spark, output, TEAM_AGENTS)


@pytest.mark.parametrize("short_file", ["a.parquet", "z.parquet"])
def test_schemas_are_merged_when_one_file_lacks_a_column(spark, tmp_path, short_file):
    table_dir = tmp_path / "incidents.parquet"
    write_parquet_file(
        table_dir / short_file, [{"id": 1}], select_fields(INCIDENTS, "id")
    )
    write_parquet_file(table_dir / "m.parquet", [make_incident(id=2, ticket="7")])
    cleaned_df = preparation.clean_incidents(spark, str(tmp_path))
    for incidents_df in (cleaned_df, Inputs(spark, str(tmp_path)).read("incidents")):
        assert rows(incidents_df, "id", "ticket") == [(1, None), (2, "7")]


def test_files_with_source_headers_and_canonical_names_are_read_as_one_table(
    spark, sheet, output
):
    sheet.write.parquet(output)
    sheet.toDF(*SHEET_HEADERS).write.parquet(output, mode="append")
    assert_rows_equal(read_incidents(spark, output), sheet.union(sheet))


@pytest.mark.parametrize("name", ["team_agents", "incidents"])
def test_missing_agent_column_raises_and_writes_no_report(
    spark, tmp_path, output, name
):
    data_dir = write_data_dir(tmp_path / "data", {"incidents": INCIDENT_ROWS})
    write_parquet_file(
        Path(data_dir, f"{name}.parquet"), [{"id": 1}], select_fields(INCIDENTS, "id")
    )
    with pytest.raises(ValueError, match="'agent'"):
        reports.agent_performance(spark, data_dir)
    with pytest.raises(ValueError, match="'agent'"):
        jobs.export_report(spark, data_dir, output)
    assert not Path(output).exists()


def test_identifiers_stored_as_doubles_read_as_plain_digits(spark):
    values = [820235055.0, 101.0, 101.5, float("nan"), None]
    tickets = (
        conform_to_schema(small_table(spark, zip(values), "Ticket double"))
        .select("ticket")
        .collect()
    )
    assert [row.ticket for row in tickets] == ["820235055", "101", "101.5", None, None]


def test_unreadable_files_are_reported(spark, tmp_path, output):
    for name, reader in (
        ("2025-08.txt", read_csv_files),
        ("2025-08 DB.xlsb", read_workbook_files),
    ):
        (tmp_path / name).write_text("ID\n1\n")
        with pytest.raises(ValueError, match=f"{name} cannot be read"):
            reader(spark, [str(tmp_path / name)])
    tables = load_incident_workbooks(read_workbook_files(spark, str(tmp_path)), output)
    assert rows(tables["workbooks"], "status") == [("unreadable",)]


def test_multiline_record_boundaries_depend_only_on_quoting(spark, tmp_path):
    multiline_value = "\n".join(["9,inner"] * 40_000)
    # The unbalanced quotes around record 4 are synthetic test data.
    (tmp_path / "long.csv").write_text(
        f'ID,Ticket\n1,"{multiline_value}"\n2,b\n3,"c\n4,"d"\n5,e"\n'
    )
    files_df, records_df = read_csv_files(spark, str(tmp_path))
    incidents_df = CsvExtracts(records_df).incidents(files_df)
    assert rows(incidents_df, "id", "ticket") == [
        (1, multiline_value),
        (2, "b"),
        (4, "d"),
    ]


def test_incidents_and_errors_share_a_single_parse(spark, odd_dir):
    files_df, records_df = map(
        Inputs(spark, odd_dir).read, ["extract_files", "extract_records"]
    )
    with Workspace() as workspace:
        incidents_df, errors_df = CsvExtracts(records_df).incidents_and_faults(
            files_df, ["report_month"], workspace
        )
        assert "extract_records" not in get_physical_plan(
            incidents_df
        ) + get_physical_plan(errors_df)
        assert_matches_statement(errors_df, "extract_quarantine", odd_dir)


def test_plant_lookup_can_be_read_from_csv(spark, tmp_path):
    (tmp_path / "plants.csv").write_text('REGION,Plant\n"WEST, upper",0101\n')
    plants_df = read_plants(spark, str(tmp_path / "plants.csv"))
    assert rows(plants_df) == [("0101", None, "WEST, upper", None, None)]


def test_csv_load_quarantines_malformed_records(spark, tmp_path, output):
    # The malformed records are synthetic test data.
    lines = [
        "\ufeffID,Work item text,Note",
        '1,"Two',
        'lines",n',
        '2,"cut',
        "9D,Price 5 missing,",
    ]
    (tmp_path / "2025-03 west.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "east.csv.gz").write_bytes(gzip.compress(b"Plant,ID\n0101,3\n"))
    (tmp_path / "notes.txt").write_text("ID\n4\n")

    files_df, records_df = read_csv_files(spark, str(tmp_path))
    tables = load_csv_extracts(files_df, records_df, output)

    assert rows(
        tables["incidents"], "record_no", "report_month", "id", "work_item_text"
    ) == [
        (2, None, 3, None),
        (2, "2025-03", 1, "two lines"),
        (5, "2025-03", None, "price missing"),
    ]
    assert (
        tables["incidents"].dtypes[3:] == small_table(spark, [], INCIDENTS).dtypes[:-2]
    )
    assert rows(tables["quarantine"].drop("file_id")) == [
        (4, "*", "bad_quoting", '2,"cut'),
        (5, "id", "bad_value", "9D"),
    ]
    missing_headers = dict(
        rows(tables["missing_headers"], "file_name", "missing_headers")
    )
    assert {name: len(headers) for name, headers in missing_headers.items()} == {
        "2025-03 west.csv": 21,
        "east.csv.gz": 21,
    }
    assert rows(CsvExtracts(records_df).incidents(files_df), "extras") == [
        ([],),
        ([],),
        (["Note=n"],),
    ]


def test_parsing_avoids_broadcast_above_size_threshold(spark, monkeypatch, odd_dir):
    monkeypatch.setattr("tallyard.sources.csv_extracts.MAX_BROADCAST_BYTES", 1000)
    dates_df = extracts.parse_dates(spark, odd_dir)
    assert "Broadcast" not in get_physical_plan(dates_df)
    assert_matches_statement(dates_df, "parse_dates", odd_dir)


def reference_parse_records(lines):
    """Yield (line number, record) pairs using a brute-force reference parser.

    Each record is the shortest run of lines that forms valid CSV, or a single line if none does.
    """
    record_pattern = re.compile(r'(,("([^"]|"")*"|[^",\n]*))+')
    start = 0
    while start < len(lines):
        candidate_ends = range(start + 1, len(lines) + 1)
        end = next(
            (
                e
                for e in candidate_ends
                if record_pattern.fullmatch("," + "\n".join(lines[start:e]))
            ),
            start + 1,
        )
        yield start + 1, "\n".join(lines[start:end])
        start = end


def test_records_do_not_depend_on_partition_boundaries(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "300")
    rng = random.Random(3)
    fields = ["a", "", '"b,c"', '"\n"', '",\n"', '"x\n\ny"', '"""\n""d""\n"', '"e\n,"']
    expected = []
    for name in ("one.csv", "two.csv"):
        text = "\n".join(",".join(rng.choices(fields, k=3)) for _ in range(120))
        (tmp_path / name).write_text(text)
        expected += [
            (name, *record) for record in reference_parse_records(text.split("\n"))
        ]

    files_df, records_df = read_csv_files(spark, str(tmp_path))
    assert len(expected) == 240
    assert_rows_equal(
        files_df.join(records_df, "file_id").select(
            "file_name", *records_df.columns[1:]
        ),
        expected,
    )
