"""Test restatement of published months after the plant lookup is corrected."""

from dataclasses import replace
from pathlib import Path

import pytest

from tallyard.plans import monthly_reports, restatement
from tallyard.plans.monthly_reports import (
    get_complete_months,
    publish_dashboard,
    publish_months,
)
from tallyard.plans.restatement import publish_as_saved, restate_months
from tallyard.schema import PLANT_SNAPSHOTS
from tests.support import example
from tests.support.compare import assert_rows_equal, rows
from tests.support.example import (
    INCIDENT_ROWS,
    PLANT_ROWS,
    EXPECTED_ROW_COUNTS,
    with_report_month,
)
from tests.support.faults import inject_failure_after, inject_failure_before
from tests.support.tables import make_dataframe

# Plant 103 is reassigned to another coordinator, 104 is removed and 999 is added.
CORRECTED_PLANT_ROWS = [
    *PLANT_ROWS[:2],
    {**PLANT_ROWS[2], "coordinator": "COORD_3"},
    {"plant": "999", "coordinator": "COORD_1"},
]
EXPECTED_CHANGES = [
    ("2025-08", 103, "COORD_2", "changed", 4, 0),
    ("2025-08", 103, "COORD_3", "changed", 0, 4),
    ("2025-08", 104, "COORD_2", "removed", 1, 0),
    ("2025-08", 999, "COORD_1", "added", 0, 1),
]


@pytest.fixture
def incidents(spark):
    """Return July and August incidents. July has only plant 101, which no correction affects."""
    return make_dataframe(
        spark, with_report_month("2025-07", INCIDENT_ROWS[:4]) + INCIDENT_ROWS
    )


def collect_change_log(changes_df):
    change_columns = "change_kind", "published_rows", "restated_rows"
    return rows(changes_df, "report_month", "plant", "coordinator", *change_columns)


def list_output_files(output_dir, pattern="*"):
    return sorted(Path(output_dir).rglob(pattern))


def test_restatement_matches_fresh_publish_and_is_idempotent(
    spark, incidents, output, tmp_path
):
    snapshot_rows = [{**row, "saved_month": "2025-06"} for row in PLANT_ROWS]
    snapshot_scope = replace(
        example.scope(spark),
        plants=make_dataframe(spark, snapshot_rows, PLANT_SNAPSHOTS),
    )
    publish_as_saved(incidents, snapshot_scope, output)
    july_files = list_output_files(output, "report_month=2025-07/*")

    corrected_scope = example.scope(spark, plants=CORRECTED_PLANT_ROWS)
    changes_df = restate_months(incidents, corrected_scope, output)
    assert collect_change_log(changes_df) == EXPECTED_CHANGES
    assert set(rows(changes_df, "restatement", "saved_month")) == {(1, "2025-06")}
    assert list_output_files(output, "report_month=2025-07/*") == july_files
    publish_months(incidents, corrected_scope, fresh_dir := str(tmp_path / "fresh"))
    for name in (*EXPECTED_ROW_COUNTS, "audit", "manifest"):
        assert_rows_equal(
            spark.read.parquet(f"{output}/{name}"),
            spark.read.parquet(f"{fresh_dir}/{name}"),
        )

    files_before_rerun = list_output_files(output)
    reformatted_plants = [
        {**row, "plant": f"0{row['plant']}.0"} for row in reversed(CORRECTED_PLANT_ROWS)
    ]
    rerun_changes_df = restate_months(
        incidents, example.scope(spark, plants=reformatted_plants), output
    )
    assert (
        collect_change_log(rerun_changes_df) == EXPECTED_CHANGES
        and list_output_files(output) == files_before_rerun
    )


def test_failures_do_not_lose_or_duplicate_change_log_rows(spark, incidents, output):
    publish_months(incidents, example.scope(spark), output)
    corrected_scope = example.scope(spark, plants=CORRECTED_PLANT_ROWS)
    with inject_failure_before(monthly_reports, "derived_tables"):
        restate_months(incidents, corrected_scope, output)
    assert get_complete_months(spark, output) == {"2025-07"}
    with pytest.raises(ValueError, match="2025-08"):
        restate_months(
            incidents.filter("report_month = '2025-07'"), corrected_scope, output
        )
    with inject_failure_after(restatement, "publish_months"):
        restate_months(incidents, corrected_scope, output)

    assert (
        collect_change_log(restate_months(incidents, corrected_scope, output))
        == EXPECTED_CHANGES
    )
    assert get_complete_months(spark, output) == {"2025-07", "2025-08"}


def test_restatement_preserves_csv_format_and_logs_each_correction(
    spark, incidents, output
):
    with pytest.raises(FileNotFoundError, match="no published"):
        restate_months(incidents, example.scope(spark), output)
    publish_dashboard(incidents, example.scope(spark), output)
    restate_months(incidents, example.scope(spark, plants=CORRECTED_PLANT_ROWS), output)
    changes_df = restate_months(
        incidents, example.scope(spark, plants=CORRECTED_PLANT_ROWS[:-1]), output
    )
    assert collect_change_log(changes_df.filter("restatement = 1")) == EXPECTED_CHANGES
    second_run_changes = collect_change_log(changes_df.filter("restatement = 2"))
    assert second_run_changes == [("2025-08", 999, "COORD_1", "removed", 1, 0)]
    assert not list_output_files(f"{output}/Resumen", "*.parquet")
