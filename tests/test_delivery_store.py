"""Tests for ``DeliveryStore``: corrections, rejected rows, replays and failure recovery."""

from datetime import datetime

import pytest

from tallyard.plans.delivery_store import DeliveryStore
from tallyard.queries import extracts, jobs
from tallyard.queries.inputs import Inputs
from tallyard.runtime import small_table
from tallyard.schema import (
    EXTRACT_FILES,
    EXTRACT_RECORDS,
    INCIDENT_WORKBOOKS,
    INCIDENTS,
)
from tallyard.storage.folder import HadoopDirectory
from tests.support.compare import assert_rows_equal, rows
from tests.support.faults import inject_failure_before
from tests.support.tables import count_rows_written
from tests.support.workbooks import make_workbook


def batch(spark, files=(), workbooks=()):
    """Build delivery DataFrames from (ID, name, arrival day, CSV lines or workbook bytes) tuples."""

    def make_metadata(source_id, name, day):
        return source_id, name, "2025-08", datetime(2025, 9, day)

    records = [
        (f[0], *line) for f in files for line in enumerate(["ID,Ticket", *f[3]], 1)
    ]
    return (
        small_table(spark, [make_metadata(*file[:3]) for file in files], EXTRACT_FILES),
        small_table(spark, records, EXTRACT_RECORDS),
        small_table(
            spark,
            [(*make_metadata(*w[:3]), w[3]) for w in workbooks],
            INCIDENT_WORKBOOKS,
        ),
    )


def sheet(*data_rows):
    return make_workbook({"DB": [["ID", "Ticket"], *data_rows]})


def test_correction_deletes_ids_or_falls_back_to_other_deliveries(spark, output):
    store = DeliveryStore(spark, output)
    first_batch = batch(
        spark,
        [(1, "west", 3, ["1,csv", "2,csv", "3,csv", ",no id", "cut"])],
        [(1, "west", 2, sheet([2, "sheet"], [4, "sheet"]))],
    )
    store.load(*first_batch)
    assert rows(store.read(), "id", "ticket") == [
        (1, "csv"),
        (2, "csv"),
        (3, "csv"),
        (4, "sheet"),
    ]

    # The synthetic corrupt workbook must not supersede the readable one.
    later_files = [(2, "west", 3, ["1,corrected"]), (3, "west", 1, ["9,outdated"])]
    store.load(*batch(spark, later_files, [(2, "west", 9, b"not a workbook")]))
    assert count_rows_written(output, lambda: store.load(*first_batch)) == 0
    assert rows(store.read(), "id", "ticket") == [
        (1, "corrected"),
        (2, "sheet"),
        (4, "sheet"),
    ]
    assert rows(store.faults(), "source_id", "row_no", "reason") == [
        (1, 6, "field_count")
    ]
    assert rows(store.rows_without_id(), "ticket") == [("no id",)]
    assert rows(store.deliveries(), "source_kind", "source_id", "status") == [
        ("csv", 1, "replaced"),
        ("csv", 2, "loaded"),
        ("csv", 3, "replaced"),
        ("xlsx", 1, "loaded"),
        ("xlsx", 2, "unreadable"),
    ]

    store.load(*batch(spark, workbooks=[(3, "west", 4, sheet())]))
    assert rows(store.read(), "id", "ticket") == [(1, "corrected")]


@pytest.mark.parametrize("step", ["/deliveries/", "/items/"])
def test_failed_load_leaves_table_intact_and_recovers_on_retry(spark, output, step):
    store = DeliveryStore(spark, output)
    store.load(*batch(spark, [(1, "west", 1, ["1,old", "2,old"])]))
    correction = batch(spark, [(2, "west", 2, ["1,new", ",no id", "cut"])])
    with inject_failure_before(
        HadoopDirectory, "create_text", lambda directory, *_: step in directory.path
    ):
        store.load(*correction)
    assert rows(store.read(), "id", "ticket") == [(1, "old"), (2, "old")]

    DeliveryStore(spark, output).load(*correction)
    assert rows(store.read(), "id", "ticket") == [(1, "new")]
    assert (store.faults().count(), store.rows_without_id().count()) == (1, 1)


def test_sample_deliveries_match_brute_force_reference(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    readable_df = extracts.workbook_audit(spark, sample_dir).filter("status = 'ok'")
    workbooks = inputs.read("incident_workbooks").join(
        readable_df, "workbook_id", "left_semi"
    )
    deliveries = {
        "csv": rows(
            inputs.read("extract_files"), "received_at", "file_id", "file_name"
        ),
        "xlsx": rows(workbooks, "received_at", "workbook_id", "file_name"),
    }
    latest_by_file = {
        (kind, name): (kind, key)
        for kind in deliveries
        for _, key, name in deliveries[kind]
    }
    active_sources = set(latest_by_file.values())
    versions = [
        tuple(row[name] for name in INCIDENTS.names[:-1]) + (received_at,)
        for row in extracts.union_extracts(spark, sample_dir)
        .dropna(subset="id")
        .collect()
        if (row.source_kind, row.source_id) in active_sources
        for received_at, key, _ in deliveries[row.source_kind]
        if key == row.source_id
    ]
    versions.sort(
        key=lambda row: (row[-2:], [(value is not None, value) for value in row])
    )
    latest_by_id = {row[INCIDENTS.names.index("id")]: row for row in versions}
    assert len(active_sources) < sum(map(len, deliveries.values()))
    assert_rows_equal(
        jobs.work_items_from_deliveries(spark, sample_dir), list(latest_by_id.values())
    )


def test_empty_input_returns_empty_table(spark, empty_dir):
    items_df = jobs.work_items_from_deliveries(spark, empty_dir)
    assert items_df.isEmpty() and items_df.schema == INCIDENTS
