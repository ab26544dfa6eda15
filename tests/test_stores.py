"""Tests for incrementally updated tables with late, replayed and interrupted batches."""

from datetime import datetime
from pathlib import Path

import pytest

from tallyard.operators.detail import build_report_detail
from tallyard.operators.scorecard import build_scorecard
from tallyard.plans.extract_store import ExtractStore
from tallyard.plans.lookup_store import LookupStore
from tallyard.plans.scorecard_store import ScorecardStore
from tallyard.plans.work_item_store import WorkItemStore
from tallyard.queries import jobs, lifecycle
from tallyard.queries.inputs import Inputs
from tallyard.runtime import small_table
from tallyard.schema import EXTRACT_FILES, EXTRACT_RECORDS, PLANT_SNAPSHOTS
from tallyard.storage.folder import HadoopDirectory
from tests.support import example
from tests.support.compare import assert_matches_statement, assert_rows_equal, rows
from tests.support.example import INCIDENT_ROWS, with_report_month
from tests.support.faults import inject_failure_before
from tests.support.tables import (
    make_incident,
    count_rows_written,
    make_dataframe,
    write_data_dir,
)


def test_work_items_do_not_depend_on_batching_replays_or_failures(
    spark, odd_dir, output
):
    incidents_df = Inputs(spark, odd_dir).read("incidents")
    batches = [
        incidents_df.filter(f"pmod(hash(stronghold), 3) = {batch_id}")
        for batch_id in range(3)
    ]
    store = WorkItemStore(spark, output)
    store.merge(batches[2], "2")
    with inject_failure_before(
        HadoopDirectory,
        "create_text",
        lambda directory, *_: "/items/" in directory.path,
    ):
        store.merge(batches[0], "0")
    for batch_id, batch_df in enumerate(batches):
        WorkItemStore(spark, output).merge(batch_df, str(batch_id))
    assert_rows_equal(store.rows_without_id(), incidents_df.filter("id IS NULL"))

    store.merge(batches[1], "1 again")
    assert_matches_statement(store.read(), "upsert_work_items", odd_dir)


def test_closing_an_open_item_does_not_rewrite_completed_month_partitions(
    spark, output
):
    july_incidents = [
        make_incident(id=1, end_date=45850.0),
        make_incident(id=2, agent="A"),
    ]
    store = WorkItemStore(spark, output)
    store.merge(
        make_dataframe(spark, with_report_month("2025-07", july_incidents)), "july"
    )
    store.merge(
        make_dataframe(spark, [make_incident(id=2, end_date=45880.0)]), "august"
    )
    assert rows(store.read(), "id", "agent", "end_date") == [
        (1, None, 45850),
        (2, None, 45880),
    ]
    assert len(list(Path(output).glob("items/data/*/partition=2025-07"))) == 1


def test_rerun_upserts_late_rows_without_duplicating_null_id_rows(
    spark, tmp_path, output
):
    def run_upsert(incidents):
        data_dir = write_data_dir(
            tmp_path / str(len(incidents)), {"incidents": incidents}
        )
        return rows(jobs.upsert_work_items(spark, data_dir, output), "id")

    monthly_batches = [
        with_report_month(
            f"2025-0{month}",
            [make_incident(id=month), make_incident(), make_incident()],
        )
        for month in range(1, 5)
    ]
    assert run_upsert(monthly_batches[0] + monthly_batches[1] + monthly_batches[2]) == [
        (1,),
        (2,),
        (3,),
    ]
    late_incidents = with_report_month("2025-01", [make_incident(id=9)])
    assert run_upsert(sum(monthly_batches, late_incidents)) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]
    assert WorkItemStore(spark, output).rows_without_id().count() == 8


@pytest.mark.parametrize("history", [100, 1_000])
def test_updating_one_id_rewrites_one_file_regardless_of_table_size(
    spark, output, history
):
    store = WorkItemStore(spark, output, rows_per_file=50)
    store.merge(
        make_dataframe(
            spark,
            [make_incident(id=2**60 + n, end_date=45880.0) for n in range(history)],
        )
    )
    update_df = make_dataframe(spark, [make_incident(id=2**60 + 7, end_date=45881.0)])
    assert count_rows_written(output, lambda: store.merge(update_df)) == 50
    assert rows(store.read().groupBy("end_date").count()) == [
        (45881, 1),
        (45880, history - 1),
    ]


def test_backlog_queries_can_read_from_the_store(spark, odd_dir, output):
    with pytest.raises(FileNotFoundError):
        lifecycle.unposted_stock(spark, odd_dir, output)
    WorkItemStore(spark, output).merge(Inputs(spark, odd_dir).read("incidents"))
    stock_df = lifecycle.unposted_stock(spark, odd_dir, output)
    assert_matches_statement(stock_df, "unposted_stock", odd_dir)


def make_extract(spark, file_id, file_name, received_day, *ids, month="2025-08"):
    records = [
        (file_id, record_no, str(text))
        for record_no, text in enumerate(["ID", *ids], 1)
    ]
    files_df = small_table(
        spark,
        [(file_id, file_name, month, datetime(2025, 9, received_day))],
        EXTRACT_FILES,
    )
    return files_df, small_table(spark, records, EXTRACT_RECORDS)


def test_corrected_file_replaces_only_its_earlier_version(spark, output):
    store = ExtractStore(spark, output)
    store.load(*make_extract(spark, 1, "west.csv", 2, 10, 11, month="2025-07"))
    store.load(*make_extract(spark, 2, "east.csv", 2, 20, 20, month="2025-07"))

    correction = make_extract(spark, 3, "west.csv", 5, 12)
    with inject_failure_before(
        HadoopDirectory,
        "create_text",
        lambda directory, *_: "/deliveries/" in directory.path,
    ):
        store.load(*correction)
    for _ in range(2):
        store.load(*correction)
    store.load(*make_extract(spark, 4, "west.csv", 1, 9))
    assert rows(store.read(), "file_id", "id") == [(2, 20), (2, 20), (3, 12)]

    store.load(*make_extract(spark, 5, "east.csv", 2))
    assert rows(store.read(), "file_id", "id") == [(3, 12)]
    statuses = [status for _, status in rows(store.deliveries(), "file_id", "status")]
    assert statuses == ["replaced", "replaced", "loaded", "replaced", "loaded"]


@pytest.mark.parametrize("history", [5, 50])
def test_correction_writes_only_its_own_rows_until_compaction(spark, output, history):
    files = [(n, f"{n}.csv", "2025-08", datetime(2025, 9, 1)) for n in range(history)]
    records = [
        (n, *record)
        for n in range(history)
        for record in enumerate(["ID", "1", "2"], 1)
    ]
    store = ExtractStore(spark, output)
    store.load(
        small_table(spark, files, EXTRACT_FILES),
        small_table(spark, records, EXTRACT_RECORDS),
    )
    data_and_log_row_count = 2
    correction = make_extract(spark, 99, "0.csv", 2, 7)
    assert (
        count_rows_written(output, lambda: store.load(*correction))
        == data_and_log_row_count
    )
    rows_before_compaction = rows(store.read())
    assert (
        count_rows_written(output, store.compact)
        == len(rows_before_compaction) - 1
        == 2 * (history - 1)
    )
    assert rows(store.read()) == rows_before_compaction


def test_load_accepts_narrower_file_id_type(spark, output):
    files_df, records_df = make_extract(spark, 1, "west.csv", 2, 10, 11)
    store = ExtractStore(spark, output)
    store.load(files_df.withColumn("file_id", files_df.file_id.cast("int")), records_df)
    assert rows(store.read(), "id") == [(10,), (11,)]


def test_scorecards_accumulate_from_single_months_in_any_order(spark, output):
    incidents_by_month = {
        "2025-06": with_report_month("2025-06", INCIDENT_ROWS[:9]),
        "2025-07": with_report_month("2025-07", INCIDENT_ROWS[15:]),
        "2025-08": with_report_month("2025-08", INCIDENT_ROWS[7:]),
    }
    scope = example.scope(spark)
    store = ScorecardStore(spark, output)
    assert store.read().isEmpty()
    store.add_months(make_dataframe(spark, incidents_by_month["2025-08"]), scope)
    with inject_failure_before(HadoopDirectory, "create_text"):
        store.add_months(make_dataframe(spark, incidents_by_month["2025-06"]), scope)
    assert store.finished_months() == ["2025-08"]
    for month in ("2025-07", "2025-06", "2025-06"):
        store.add_months(make_dataframe(spark, incidents_by_month[month]), scope)

    expected, cumulative_incidents = [], []
    for month, incidents in incidents_by_month.items():
        cumulative_incidents += incidents
        detail_df = build_report_detail(
            make_dataframe(spark, cumulative_incidents), scope
        )
        expected += [(month, *row) for row in rows(build_scorecard(detail_df))]
    assert_rows_equal(store.read(), expected)


def test_new_lookup_snapshot_updates_assignment_validity_intervals(spark, output):
    def make_snapshot(month, coordinator):
        record = {"saved_month": month, "plant": "0101", "coordinator": coordinator}
        return make_dataframe(spark, [record, record], PLANT_SNAPSHOTS)

    store = LookupStore(spark, output)
    store.merge(make_snapshot("2025-01", "K1"))
    store.merge(make_snapshot("2025-05", "K1"))
    assert rows(store.read()) == [(101, "K1", None, "2025-01", None)]
    for _ in range(2):
        store.merge(make_snapshot("2025-03", None))
    assert rows(store.read(), "valid_from", "valid_to", "coordinator") == [
        ("2025-01", "2025-03", "K1"),
        ("2025-03", "2025-05", None),
        ("2025-05", None, "K1"),
    ]
