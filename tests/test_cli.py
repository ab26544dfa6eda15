"""End-to-end tests for the CLI commands, from input files to stored results."""

import csv
import os
from pathlib import Path

import pytest

from tallyard.cli import main
from tallyard.models.category import CategoryModel
from tallyard.plans.report import read_manifest
from tallyard.plans.work_item_store import WorkItemStore
from tallyard.rules import TAXONOMY
from tests.support import example
from tests.support.compare import assert_rows_equal, rows
from tests.support.tables import make_dataframe, write_parquet_file, write_data_dir
from tests.support.workbooks import make_incident_sheet, make_workbook


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to the example data directory and returns stdout."""
    entries = [
        (category, task) for category, tasks in TAXONOMY.items() for task in tasks
    ]
    tables = {
        "incidents": example.INCIDENT_ROWS,
        "plants": example.PLANT_ROWS,
        "team_agents": [{"agent": agent} for agent in example.AGENTS],
        "task_categories": [
            {"entry_no": index, "category": category, "task_text": task}
            for index, (category, task) in enumerate(entries)
        ],
    }
    write_data_dir(tmp_path, tables)

    def run_command(command_line):
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


COMMON_ARGS = (
    "--incidents ~/incidents.parquet --plants ~/plants.parquet --output ~/output"
)


def test_report_writes_csv_with_display_headers(run, output):
    assert "Resumen" in run(
        f"report {COMMON_ARGS} --agents B --format csv --display-headers"
    )
    (file,) = Path(output, "Plants").glob("*.csv")
    assert file.read_text().splitlines() == [
        "Biller,Plants,Category,Porcentaje,N-veces",
        "B,103,Inventory,66.67%,2",
        "B,104,Inventory,33.33%,1",
    ]


def test_report_from_workbook_files(run, spark, tmp_path, output):
    lookup = [["Plant", "BILLING COORDINATORS", "REGION"]]
    lookup += [list(row.values()) for row in example.PLANT_ROWS]
    (tmp_path / "db.xlsx").write_bytes(
        make_workbook({"DB": make_incident_sheet(example.INCIDENT_ROWS)})
    )
    (tmp_path / "lookup.xlsx").write_bytes(make_workbook({"Sheet1": lookup}))
    command = "report-workbooks --incidents ~/db.xlsx --agents A B C --output ~/output --plants"

    run(f"{command} ~/lookup.xlsx")
    row_counts = rows(read_manifest(spark, output), "table_name", "row_count")
    assert dict(row_counts) == example.EXPECTED_ROW_COUNTS
    assert_rows_equal(
        spark.read.parquet(f"{output}/Billing Coordinators"), example.EXPECTED_SCORECARD
    )

    (tmp_path / "useless.xlsx").write_bytes(make_workbook({"Sheet1": [["REGION"]]}))
    with pytest.raises(ValueError, match="no lookup workbook"):
        run(f"{command} ~/useless.xlsx")
    assert "ok" in run("load-workbooks ~/db.xlsx --month 2025-08 --output ~/loaded")


def test_monthly_commands(run):
    lookup_args = "--team ~/team_agents.parquet --taxonomy ~/task_categories.parquet"
    assert (
        run(f"publish {COMMON_ARGS} {lookup_args} --months 2025-08").count("2025-08")
        == 7
    )
    assert "contract missing" in run(
        f"scorecard {COMMON_ARGS}/cumulative {lookup_args}"
    )


def test_clean_upsert_and_load_csv(run, spark, tmp_path, output):
    run("clean --incidents ~/incidents.parquet --output ~/cleaned")
    run("upsert --incidents ~/cleaned --batch august --output ~/output")
    assert WorkItemStore(spark, output).read().count() == 15
    (tmp_path / "extract.csv").write_text("ID\n1\n1,2\n")
    assert "field_count" in run("load-csv ~/extract.csv --output ~/loaded")


def test_publish_writes_monthly_csv_with_display_headers(run, output):
    run(
        f"publish {COMMON_ARGS} --agents B --months 2025-07 2025-08 --format csv --display-headers"
    )
    july, august = (
        file.read_text() for file in sorted(Path(output).glob("Plants/*/*.csv"))
    )
    assert july == "Biller,Plants,Category,Porcentaje,N-veces\n"
    assert august == f"{july}B,103,Inventory,66.67%,2\nB,104,Inventory,33.33%,1\n"


def test_raw_deliveries_can_be_reported_and_upserted(run, spark, tmp_path, output):
    sheet = make_incident_sheet(example.INCIDENT_ROWS)
    with (tmp_path / "2025-08.csv").open("w", newline="") as file:
        csv.writer(file).writerows(sheet)
    scope_args = "--plants ~/plants.parquet --agents A B C"
    run(f"report-csv --incidents ~/2025-08.csv {scope_args} --output ~/output")
    assert_rows_equal(
        spark.read.parquet(f"{output}/Billing Coordinators"), example.EXPECTED_SCORECARD
    )

    (tmp_path / "2025-09.xlsx").write_bytes(make_workbook({"DB": [["ID"], [777]]}))
    run("load-workbooks ~/2025-09.xlsx --output ~/loaded")
    for source_dir in ("output/intake/incidents", "loaded/rows"):
        run(f"upsert --incidents ~/{source_dir} --output ~/store")
    stored_df = (
        WorkItemStore(spark, f"{tmp_path}/store").read().dropna(subset="extracted_at")
    )
    ids = {row.get("id") for row in example.INCIDENT_ROWS} - {None}
    assert rows(stored_df, "id") == list(zip(sorted({*ids, 777})))


def test_corrected_csv_replaces_earlier_delivery(run, spark, tmp_path, output):
    for day, incidents in enumerate(
        [example.INCIDENT_ROWS, example.INCIDENT_ROWS[7:10]], 1
    ):
        path = tmp_path / f"day{day}" / "2025-08.csv"
        path.parent.mkdir()
        with path.open("w", newline="") as file:
            csv.writer(file).writerows(make_incident_sheet(incidents))
        os.utime(path, (day * 86_400,) * 2)
    scope_args = "--plants ~/plants.parquet --agents A B C"
    run(f"report-csv --incidents ~/day2 ~/day1 {scope_args} --output ~/output")
    assert_rows_equal(
        spark.read.parquet(f"{output}/Billing Coordinators"),
        example.EXPECTED_SCORECARD[1:2],
    )
    assert (
        spark.read.parquet(f"{output}/Resumen").dropna(subset="extracted_at").count()
        == 3
    )
    deliveries_df = spark.read.parquet(f"{output}/intake/deliveries").orderBy(
        "received_at"
    )
    assert [row.status for row in deliveries_df.collect()] == ["replaced", "loaded"]

    (tmp_path / "2025-09.xlsx").write_bytes(make_workbook({"DB": [["ID"], [777]]}))
    run("merge-deliveries --csv ~/day1 --workbooks ~/2025-09.xlsx --output ~/store")
    assert "replaced" in run("merge-deliveries --csv ~/day2 --output ~/store")
    stored_df = WorkItemStore(spark, f"{tmp_path}/store").read()
    assert rows(stored_df, "id") == [(8,), (9,), (10,), (777,)]


def test_restates_months_published_without_lookup_snapshot(run):
    input_args = "--incidents ~/incidents.parquet --agents B --output ~/output --plants"
    assert (
        run(f"publish-as-saved {input_args} ~/plant_snapshots.parquet").count("true")
        == 7
    )
    assert run(f"restate {input_args} ~/plants.parquet").count("added") == 2
    assert "Billing_Coordinator" in run(
        f"publish-dashboard {COMMON_ARGS}-csv --agents B"
    )


def test_query_command_retains_job_outputs(run, spark, tmp_path, output):
    run("query split_by_category --data ~ --output ~/output")
    assert (
        spark.read.parquet(f"{output}/subsets").count()
        == example.EXPECTED_ROW_COUNTS["Resumen"]
    )
    assert spark.read.parquet(f"{output}/result").count() > 1

    two_month_rows = (
        example.with_report_month("2025-07")[:9] + example.INCIDENT_ROWS[9:]
    )
    write_parquet_file(tmp_path / "incidents.parquet", two_month_rows)
    run("query suggest_category --data ~ --output ~/suggested")
    model = CategoryModel.load(spark, f"{tmp_path}/suggested/model")
    assert (
        model.suggest(make_dataframe(spark, two_month_rows)).first().suggested_category
    )


def test_filter_query_logs_row_counts(run, caplog):
    run("query clean_incidents --data ~")
    assert "'rows_kept': 17" in caplog.text and "'rows_removed': 1" in caplog.text


def test_stream_matches_batch_query(run, spark, tmp_path, output):
    write_parquet_file(tmp_path / "inbox" / "august.parquet", example.INCIDENT_ROWS)
    scope_args = "--plants ~/plants.parquet --agents C"
    assert "99.99%" in run(
        f"stream issue-mix --watch ~/inbox {scope_args} --output ~/mix"
    )
    assert "99.99%" in run("query issue_mix --data ~ --output ~/output")
    assert spark.read.parquet(output).count() == 3


def test_report_requires_team_or_agents(run):
    with pytest.raises(SystemExit):
        run(f"report {COMMON_ARGS}")
