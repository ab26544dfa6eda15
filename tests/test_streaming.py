"""Tests for streaming jobs across failures and restarts, with late and duplicate rows."""

import os
from itertools import count
from pathlib import Path

import pytest

from tallyard.queries.inputs import Inputs
from tallyard.storage.folder import HadoopDirectory
from tallyard.streaming.arrivals import arriving_files, arriving_workbooks, backfill
from tallyard.streaming.lock_bursts import LockBurstStream
from tallyard.streaming.open_items import OpenItemStream
from tallyard.streaming.rows import DetailStream, DistinctRowStream
from tallyard.streaming.totals import DailyCountStream, InventoryStream, IssueMixStream
from tallyard.streaming.workbook_intake import WorkbookStream
from tests.support import example
from tests.support.compare import assert_matches_statement, get_physical_plan, rows
from tests.support.faults import inject_failure_before
from tests.support.tables import (
    make_incident,
    count_rows_written,
    make_dataframe,
    write_parquet_file,
)
from tests.support.workbooks import make_incident_sheet, make_workbook

JOBS = {
    "stream_report_detail": (DetailStream, Inputs.scope),
    "stream_issue_mix": (IssueMixStream, Inputs.scope),
    "stream_inventory_totals": (InventoryStream, Inputs.scope),
    "stream_daily_counts": (DailyCountStream, Inputs.taxonomy),
    "stream_open_items": (OpenItemStream, Inputs.taxonomy),
    "stream_dedup_rows": (DistinctRowStream,),
    "stream_lock_bursts": (LockBurstStream,),
}


def test_backfill_resumes_from_checkpoint_and_preserves_session_config(
    spark, odd_dir, output
):
    original_conf = spark.conf.getAll
    inputs = Inputs(spark, odd_dir)
    job = OpenItemStream(spark, output, inputs.taxonomy())
    with inject_failure_before(
        OpenItemStream, "apply", lambda _job, _changes, batch_id: batch_id == "1"
    ):
        backfill(job, inputs.path("incidents"))
    assert not job.read().isEmpty()
    assert_matches_statement(
        backfill(job, inputs.path("incidents")), "stream_open_items", odd_dir
    )
    assert HadoopDirectory(spark, output).names("checkpoint/commits") == ["0", "1", "2"]
    assert spark.conf.getAll == original_conf


def test_rows_are_duplicates_only_if_all_columns_match(spark, tmp_path, output):
    distinct_rows = [
        make_incident(ticket="a", unit=None),
        make_incident(ticket=None, unit="a"),
        make_incident(ticket="a", unit=""),
        make_incident(ticket='a","unit":"'),
        make_incident(delivery_quantity=0.0),
    ]
    write_parquet_file(
        tmp_path / "inbox" / "rows.parquet",
        [*distinct_rows, make_incident(delivery_quantity=-0.0)],
    )
    deduplicated_df = DistinctRowStream(spark, output).catch_up(
        arriving_files(spark, str(tmp_path / "inbox"))
    )
    assert deduplicated_df.count() == len(distinct_rows)


def test_late_lock_message_merges_two_bursts(spark, tmp_path, output):
    job = LockBurstStream(spark, output)
    file_counter = count()

    def ingest_lock_messages(*offset_seconds):
        lock_messages = [
            make_incident(
                plant="101",
                id=1,
                work_item_text=example.LOCK_MESSAGE,
                start_date=45870 + s / 86400,
            )
            for s in offset_seconds
        ]
        write_parquet_file(
            tmp_path / "inbox" / f"{next(file_counter)}.parquet", lock_messages
        )
        bursts_df = job.catch_up(arriving_files(spark, str(tmp_path / "inbox")))
        return [
            (f"{start:%X}", f"{end:%X}", *rest)
            for _, start, end, *rest in rows(bursts_df)
        ]

    assert len(ingest_lock_messages(0, 3600, 5401)) == 3
    assert ingest_lock_messages(1800) == [
        ("00:00:00", "01:00:00", 3, 1),
        ("01:30:01", "01:30:01", 1, 1),
    ]


def test_deduplication_runs_in_two_stages_in_the_jvm(spark, tmp_path, output):
    plan = get_physical_plan(
        DistinctRowStream(spark, output).new_rows(arriving_files(spark, str(tmp_path)))
    )
    assert "Pandas" not in plan and plan.count(") StreamingDeduplicate") == 2


@pytest.mark.parametrize("history", [40, 400])
@pytest.mark.parametrize(
    "kind, text", [(LockBurstStream, example.LOCK_MESSAGE), (OpenItemStream, "open")]
)
def test_single_row_batch_rewrites_one_file(spark, output, kind, text, history):
    job = kind(spark, output, rows_per_file=20)

    def apply_batch(ids, batch_id):
        common_fields = {"plant": "1", "work_item_text": text}
        incidents = [
            make_incident(id=n, start_date=n / 2, **common_fields) for n in ids
        ]
        job.apply(job.changes(make_dataframe(spark, incidents)), batch_id)

    apply_batch(range(history), "0")
    assert count_rows_written(output, lambda: apply_batch([7], "1")) == 20 + 1


def test_workbook_stream_loads_exactly_once_and_tolerates_corrupt_files(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    content = make_workbook({"DB": make_incident_sheet(example.INCIDENT_ROWS)})
    input_dir.mkdir()
    job = WorkbookStream(spark, output)

    def run_stream():
        return job.catch_up(arriving_workbooks(spark, str(input_dir)))

    (input_dir / "2025-08 west.xlsx").write_bytes(content)
    run_stream()
    (input_dir / "2025-08 east.xlsx").write_bytes(content)
    # This file is intentionally truncated.
    (input_dir / "2025-07 late.xlsx").write_bytes(content[:100])
    with inject_failure_before(
        HadoopDirectory,
        "create_text",
        lambda directory, *_: "/tally/" in directory.path,
    ):
        run_stream()

    monthly_counts_df = run_stream().drop("last_received_at")
    assert rows(monthly_counts_df) == [
        ("2025-07", 1, 1, 0, 0),
        ("2025-08", 2, 0, 36, 2),
    ]
    assert job.rows().count() == 36
    assert rows(job.outcomes().where("reason IS NOT NULL"), "file_name") == [
        ("2025-07 late.xlsx",)
    ]
