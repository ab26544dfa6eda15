"""Tests for table writes: round trips, reruns, partition overwrites, atomic batches and scratch space."""

import csv
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyard.runtime import collect_distinct_labels, small_table
from tallyard.storage.batch_table import BatchTable
from tallyard.storage.folder import HadoopDirectory
from tallyard.storage.ranged_table import RangePartitionedTable
from tallyard.storage.scratch import Workspace, materialize, create_scratch_dir
from tallyard.storage.tables import read_table, overwrite_partitions, write_table
from tests.support.compare import assert_rows_equal, rows
from tests.support.faults import inject_failure_before

MONTHLY_SCHEMA = "report_month string, n bigint"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    'a\\"',
    "\r",
    "\r\n",
    "a\n",
    "#",
    "007",
    "null",
    "\ufeff",
]


def make_monthly_df(spark, *records):
    return small_table(spark, records, MONTHLY_SCHEMA)


@given(st.lists(st.none() | st.text(' a,"\\\r\n\x00#é🚚'), min_size=50))
@example(EDGE_CASE_STRINGS)
def test_csv_round_trip_preserves_strings(spark, output, strings):
    df = small_table(
        spark, zip(strings, reversed(strings)), "first string, last string"
    )
    assert rows(write_table(df, output, file_format="csv")) == rows(df)


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, output):
    doubles = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -math.inf,
        math.inf,
        math.nan,
        None,
    ]
    records = [
        (2**63 - 1, value, datetime(2025, 3, 9, 2, 30, 0, 1)) for value in doubles
    ]
    df = small_table(spark, records, "id bigint, value double, moment timestamp_ntz")
    assert repr(rows(write_table(df, output, file_format="csv"))) == repr(rows(df))


def test_empty_csv_write_overwrites_table_and_includes_display_headers(spark, output):
    options = {"file_format": "csv", "headers": {"n": "No. of rows"}}
    write_table(make_monthly_df(spark, ("a", 1)), output, **options)
    result_df = write_table(make_monthly_df(spark), output, **options)
    assert (result_df.columns, rows(result_df)) == (["report_month", "n"], [])
    (file,) = Path(output).glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["report_month", "No. of rows"]
    ]


def test_write_refuses_to_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(make_monthly_df(spark), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_write_refuses_to_overwrite_its_own_input(spark, output):
    stored_df = write_table(
        make_monthly_df(spark, ("a", 1)), output, partition_by=["report_month"]
    )
    with pytest.raises(ValueError, match="own input"):
        write_table(stored_df, output)
    assert rows(stored_df) == [("a", 1)]


def test_rerun_drops_old_partitions_despite_dynamic_overwrite_mode(
    spark, configure, output
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_table(make_monthly_df(spark, ("a", 1)), output, partition_by=["report_month"])
    rerun_df = write_table(
        make_monthly_df(spark, ("007", 2)), output, partition_by=["report_month"]
    )
    assert rows(rerun_df) == [("007", 2)]


def test_overwrite_replaces_only_listed_partitions_even_with_no_rows(spark, output):
    special_value = "2025/03 = 100% é"
    overwrite_partitions(
        make_monthly_df(spark, ("a", 1), ("b", 2), (special_value, 3)),
        output,
        ["a", "b", special_value],
    )
    overwritten_df = overwrite_partitions(
        make_monthly_df(spark, ("a", 8), ("b", 9)), output, ["b", special_value, "c"]
    )
    assert rows(overwritten_df) == [("b", 9)]
    assert rows(read_table(spark, output, MONTHLY_SCHEMA)) == [("a", 1), ("b", 9)]
    assert spark.read.parquet(f"{output}/report_month=c").columns == ["n"]


def test_batches_are_idempotent_and_rewrite_only_affected_partitions(spark, output):
    table = BatchTable(spark, output, MONTHLY_SCHEMA, "report_month")
    assert rows(table.read()) == []
    for _ in range(2):
        table.append(
            make_monthly_df(spark, ("a", 1), ("b/% é+", 2), (None, 3), ("", 4)),
            "first batch/1",
        )
    partition_a_files = table.read(["a"]).inputFiles()
    table.upsert(
        make_monthly_df(spark, ("b/% é+", 5), ("c", 6)), ["report_month"], "second"
    )
    assert_rows_equal(
        table.read(), [("a", 1), ("b/% é+", 5), (None, 3), ("", 4), ("c", 6)]
    )
    assert table.read(["a"]).inputFiles() == partition_a_files
    assert len(table.unused_folders()) == 1


def test_batch_failure_before_commit_leaves_table_unchanged(spark, output):
    table = BatchTable(spark, output, MONTHLY_SCHEMA)
    table.append(make_monthly_df(spark, ("a", 1)))
    doubled_df = table.read().selectExpr("report_month", "n * 2 AS n")
    with inject_failure_before(HadoopDirectory, "create_text"):
        table.replace(doubled_df, "double")
    assert rows(table.read()) == [("a", 1)] and not table.has_batch("double")
    table.replace(doubled_df, "double")
    assert rows(BatchTable(spark, output, MONTHLY_SCHEMA).read()) == [("a", 2)]


def test_read_prunes_files_by_key_range(spark, output):
    table = RangePartitionedTable(
        spark, output, "id bigint", key="id", rows_per_file=10
    )
    table.append(spark.range(0, 200, 2))
    keys_df = small_table(spark, zip([-5, 18, 19, 181, None]), "id bigint")
    assert rows(table.read_around(keys_df)) == list(
        zip([*range(0, 20, 2), *range(180, 200, 2)])
    )


def test_cleanup_removes_only_superseded_data_written_by_the_same_instance(
    spark, output
):
    BatchTable(spark, output, MONTHLY_SCHEMA).replace(
        make_monthly_df(spark, ("earlier run", 0))
    )
    table = BatchTable(spark, output, MONTHLY_SCHEMA, tidy=True)
    for version in (1, 2, 3):
        table.replace(make_monthly_df(spark, ("this run", version)))
    (unused_dir,) = table.unused_folders()
    assert rows(spark.read.parquet(unused_dir), "n") + rows(table.read(), "n") == [
        (0,),
        (3,),
    ]


def test_workspace_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    external_df = materialize(spark.range(1))
    initial_paths = set(checkpoint_dir.iterdir())
    with Workspace() as workspace:
        first_df = workspace.store(spark.range(1))
        second_df = workspace.store(spark.range(2))
        workspace.release(first_df, external_df)
        assert (
            len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
            and second_df.count() == 2
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths and external_df.count() == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_collect_distinct_labels_enforces_limit(spark):
    assert collect_distinct_labels(spark.range(3), "id", bound=3) == [0, 1, 2]
    with pytest.raises(ValueError, match="at most 2"):
        collect_distinct_labels(spark.range(3), "id", bound=2)
