"""Test the output layout, reruns and failure recovery of the report jobs."""

import csv
import logging
from pathlib import Path

import pytest

from tallyard.operators.detail import build_report_detail
from tallyard.plans import exports, monthly_reports, report
from tallyard.plans.monthly_reports import (
    publish_dashboard,
    publish_months,
    read_monthly_audit,
    read_monthly_manifest,
)
from tallyard.plans.report import export_report, read_audit, read_manifest
from tallyard.schema import SHEET_HEADERS
from tests.support import example
from tests.support.compare import assert_rows_equal, rows
from tests.support.example import INCIDENT_ROWS, EXPECTED_ROW_COUNTS, with_report_month
from tests.support.faults import inject_failure_before
from tests.support.tables import make_dataframe


def get_row_counts(manifest_df, month=None):
    filtered_df = (
        manifest_df.filter(manifest_df.report_month == month) if month else manifest_df
    )
    return dict(rows(filtered_df, "table_name", "row_count"))


def parse_audit_sections(audit_df):
    sections = {}
    for section, item, value in rows(audit_df, "section", "item", "figure"):
        sections.setdefault(section, {})[item] = value
    return sections


def list_partition_files(output_dir, month):
    return sorted(Path(output_dir).glob(f"*/report_month={month}/*.parquet"))


def test_export_overwrites_report_and_writes_manifest_only_on_success(
    spark, output, caplog
):
    incidents_df = make_dataframe(spark, INCIDENT_ROWS)
    tables = export_report(incidents_df, example.scope(spark), output)
    assert get_row_counts(read_manifest(spark, output)) == EXPECTED_ROW_COUNTS
    assert [
        tuple(row) for row in tables["Billing Coordinators"].collect()
    ] == example.EXPECTED_SCORECARD
    assert [row.incidents for row in tables["Plants"].collect()] == [
        2,
        2,
        1,
        2,
        1,
        1,
        1,
        1,
    ]
    audit = parse_audit_sections(read_audit(spark, output))
    assert audit["rows_out"] == {
        "loaded": 18,
        "cleaned": 17,
        "joined": 15,
        "allowed": 13,
    }
    assert audit["unlisted_plant"] == {"999": 1}
    assert "[999]" in caplog.text
    assert audit["match"]["rows_after"] == 15
    assert audit["source"]["apex_rows"] == EXPECTED_ROW_COUNTS["APEX"]
    assert audit["coverage"] == {"categorized_rows": 12, "uncategorized_rows": 1}
    assert sum(audit["category"].values()) == EXPECTED_ROW_COUNTS["Resumen"]
    assert audit["agent"] == {"A": 7, "B": 3, "C": 3}

    no_agents_scope = example.scope(spark, agents=[])
    with inject_failure_before(report, "derived_tables"):
        export_report(incidents_df, no_agents_scope, output)
    assert read_manifest(spark, output).isEmpty()

    export_report(incidents_df, no_agents_scope, output)
    assert (
        rows(read_manifest(spark, output), "row_count", "is_empty") == [(0, True)] * 7
    )
    for name, original_df in tables.items():
        assert spark.read.parquet(f"{output}/{name}").dtypes == original_df.dtypes


def test_rerun_overwrites_only_target_month_even_when_result_is_empty(
    spark, output, caplog
):
    caplog.set_level(logging.INFO, "tallyard")
    incidents_df = make_dataframe(
        spark, with_report_month("2025-07") + with_report_month("2025-08")
    )
    manifest_df = publish_months(incidents_df, example.scope(spark), output)
    assert (
        get_row_counts(manifest_df, "2025-07")
        == get_row_counts(manifest_df, "2025-08")
        == EXPECTED_ROW_COUNTS
    )
    july_files = list_partition_files(output, "2025-07")

    manifest_df = publish_months(
        incidents_df, example.scope(spark, agents=[]), output, ["2025-08"]
    )
    assert get_row_counts(manifest_df, "2025-08") == dict.fromkeys(
        EXPECTED_ROW_COUNTS, 0
    )
    assert list_partition_files(output, "2025-07") == july_files
    scorecards_df = spark.read.parquet(f"{output}/Billing Coordinators")
    assert_rows_equal(scorecards_df.drop("report_month"), example.EXPECTED_SCORECARD)
    august_audit = parse_audit_sections(
        read_monthly_audit(spark, output).filter("report_month = '2025-08'")
    )
    assert august_audit["rows_removed"] == {
        "loaded": 0,
        "cleaned": 1,
        "joined": 2,
        "allowed": 15,
    }
    assert set(august_audit["source"].values()) == {0} and "agent" not in august_audit
    assert "2025-07 agent: {'A': 7.0, 'B': 3.0, 'C': 3.0}" in caplog.text


def test_dashboard_csv_files_contain_all_columns_and_sorted_rows(spark, output):
    def read_csv_partition(table_name, month):
        files = sorted(Path(output, table_name, f"period={month}").glob("*.csv"))
        parts = [list(csv.reader(file.read_text().splitlines())) for file in files]
        return parts[0][0], [row for part in parts for row in part[1:]]

    incidents_df = make_dataframe(spark, INCIDENT_ROWS)
    scope = example.scope(spark)
    columns_df = publish_dashboard(incidents_df, scope, output, ["2025-07", "2025-08"])
    assert rows(columns_df.groupBy("report_month").count()) == [
        ("2025-07", 121),
        ("2025-08", 121),
    ]
    header, detail_rows = read_csv_partition("Resumen", "2025-08")
    assert (
        header[:25] == [*SHEET_HEADERS, "report_month", "extracted_at"]
        and len(header) == 30
    )
    assert [row[23] for row in detail_rows] == ["2025-08"] * EXPECTED_ROW_COUNTS[
        "Resumen"
    ]
    assert read_csv_partition("Resumen", "2025-07") == (header, [])
    ranked = [row[0] + row[-1] for row in read_csv_partition("Plants", "2025-08")[1]]
    assert ranked == ["A2", "A2", "A1", "B2", "B1", "C1", "C1", "C1"]
    assert (
        read_monthly_audit(spark, output).filter("report_month = '2025-07'").count()
        == 22
    )
    with pytest.raises(ValueError, match="was published with"):
        publish_months(incidents_df, scope, output)


def test_resume_publishes_only_incomplete_months(spark, output):
    incidents_df = make_dataframe(
        spark,
        with_report_month("2025-06")
        + with_report_month("2025-07")
        + with_report_month("2025-08"),
    )
    scope = example.scope(spark)
    publish_months(incidents_df, scope, output, ["2025-06", "2025-07"])
    june_files = list_partition_files(output, "2025-06")
    with inject_failure_before(monthly_reports, "count_rows"):
        publish_months(incidents_df, scope, output, ["2025-07", "2025-08"])
    assert (
        rows(read_monthly_manifest(spark, output), "report_month") == [("2025-06",)] * 7
    )

    manifest_df = publish_months(incidents_df, scope, output, resume=True)
    assert (
        get_row_counts(manifest_df, "2025-07")
        == get_row_counts(manifest_df, "2025-08")
        == EXPECTED_ROW_COUNTS
    )
    assert list_partition_files(output, "2025-06") == june_files


def test_category_partitions_are_self_contained_and_rerun_removes_stale_ones(
    spark, output
):
    detail_df = build_report_detail(
        make_dataframe(spark, INCIDENT_ROWS), example.scope(spark)
    )
    exports.split_by_category(detail_df, output)
    pricing_df = spark.read.parquet(f"{output}/subset=Pricing")
    assert_rows_equal(pricing_df, detail_df.filter("category = 'Pricing'"))

    summary_df = exports.split_by_category(detail_df.filter("agent = 'B'"), output)
    assert rows(summary_df) == [("Inventory", 1, 3)]
    assert [partition_dir.name for partition_dir in Path(output).glob("subset=*")] == [
        "subset=Inventory"
    ]


def test_export_cleaned_returns_row_counts(spark, output):
    assert exports.export_cleaned(
        make_dataframe(spark, INCIDENT_ROWS), output, agents=["B"]
    ) == {
        "cleaning": {"rows_before": 18, "rows_kept": 17, "rows_removed": 1},
        "agent filter": {"rows_before": 17, "rows_kept": 3, "rows_removed": 14},
    }
    assert spark.read.parquet(output).count() == 3
