"""Maintain the current work items table directly from CSV and workbook deliveries."""

import logging
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.operators.batches import union_by_name
from tallyard.operators.cleaning import normalize_column
from tallyard.operators.lookups import filter_by_lookup
from tallyard.operators.work_items import get_latest_rows
from tallyard.plans.work_item_store import WorkItemStore
from tallyard.runtime import run_concurrently, small_table
from tallyard.schema import (
    EXTRACT_FILES,
    EXTRACT_RECORDS,
    INCIDENT_WORKBOOKS,
    INCIDENTS,
    as_schema,
)
from tallyard.sources.csv_extracts import CsvExtracts
from tallyard.sources.csv_files import read_csv_files
from tallyard.sources.deliveries import LOADED, REPLACED, get_latest_versions
from tallyard.sources.sheet_decoder import ACCEPTED
from tallyard.sources.workbooks import decode_incident_workbooks, read_workbook_files
from tallyard.storage.batch_table import BatchTable
from tallyard.storage.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from tallyard.storage.scratch import Workspace

log = logging.getLogger(__name__)

CSV = "csv"
XLSX = "xlsx"

_SOURCE_KEY = ["source_kind", "source_id"]
_LOAD_KEY = [*_SOURCE_KEY, "load_id"]
_LOAD_SCHEMA = "source_kind string, source_id bigint, load_id string"
_LOG_SCHEMA = (
    f"{_LOAD_SCHEMA}, file_name string, report_month string, received_at timestamp_ntz,"
    " status string, reason string, missing_headers array<string>"
)
_ERRORS_SCHEMA = f"{_LOAD_SCHEMA}, row_no bigint, column_name string, reason string, raw_value string"


class DeliveryStore:
    """Stores the latest row per id across the active deliveries, regardless of load order.

    The active delivery is the latest readable one for each format and file name. Every delivery's
    version of an item is retained, so an id omitted from a corrected file falls back to its other
    versions, or is deleted if it has none.

    A load appends rows and rejected records, which become visible only once the load is logged, and
    then updates the items in a single commit. If a run fails before that commit, the next load
    applies the pending update.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        row_schema = StructType(
            [*as_schema(f"{_LOAD_SCHEMA}, row_no bigint"), *INCIDENTS]
        )
        table_options = {"rows_per_file": rows_per_file, "partition": "report_month"}
        self._spark = spark
        self._items = WorkItemStore(spark, path, rows_per_file)
        self._versions = RangePartitionedTable(
            spark, f"{path}/versions", row_schema, "id", **table_options
        )
        self._without_id = BatchTable(spark, f"{path}/set_aside/without_id", row_schema)
        self._faults = BatchTable(spark, f"{path}/set_aside/faults", _ERRORS_SCHEMA)
        self._log = BatchTable(spark, f"{path}/deliveries", _LOG_SCHEMA)

    def load_paths(
        self,
        csv_paths: list[str],
        workbook_paths: list[str],
        report_month: str | None = None,
    ) -> None:
        """Read and ``load`` the files at the given paths. Either list may be empty."""
        create_empty_df = partial(small_table, self._spark, [])
        files, records, workbooks = map(
            create_empty_df, (EXTRACT_FILES, EXTRACT_RECORDS, INCIDENT_WORKBOOKS)
        )
        if csv_paths:
            files, records = read_csv_files(self._spark, csv_paths, report_month)
        if workbook_paths:
            workbooks = read_workbook_files(self._spark, workbook_paths, report_month)
        self.load(files, records, workbooks)

    def load(self, files: DataFrame, records: DataFrame, workbooks: DataFrame) -> None:
        """Upsert and delete work items, skipping deliveries that are already logged."""
        self._update_items()
        load_id = uuid4().hex
        with Workspace() as workspace:
            readers = {
                CSV: partial(self._read_extracts, files, records, workspace),
                XLSX: partial(self._read_workbooks, workbooks, workspace),
            }
            parsed = run_concurrently(self._spark, readers)

            def union_sources(name: str) -> DataFrame:
                kinds = (kind for kind in parsed if name in parsed[kind])
                return union_by_name(
                    _with_load_metadata(parsed[kind][name], kind, load_id)
                    for kind in kinds
                )

            log_entries = workspace.store(
                union_sources("entries").dropDuplicates(_SOURCE_KEY)
            )
            if log_entries.isEmpty():
                return
            self._append(
                union_sources("rows"), union_sources("faults"), log_entries, workspace
            )
            self._log.append(log_entries, load_id)
        self._update_items()

    def read(self) -> DataFrame:
        """Return the current row for each id, as of the last completed load."""
        return self._items.read()

    def deliveries(self) -> DataFrame:
        """Return all deliveries with a ``status`` of 'loaded', 'replaced' or a rejection reason."""
        log_df = self._log.read()
        active_loads = _get_active_loads(log_df).withColumn("in_force", F.lit(True))
        rejection_status = F.when(F.col("status") != ACCEPTED, F.col("status"))
        status = rejection_status.when(F.col("in_force"), LOADED).otherwise(REPLACED)
        flagged_df = log_df.join(active_loads, _LOAD_KEY, "left")
        return flagged_df.withColumn("status", status).drop("in_force", "load_id")

    def faults(self) -> DataFrame:
        """Return the rejected records and unparseable values of each CSV delivery, exactly once."""
        return (
            self._faults.read()
            .join(self._log.read(), _LOAD_KEY, "left_semi")
            .drop("load_id")
        )

    def rows_without_id(self) -> DataFrame:
        """Return the rows of each delivery that were excluded for a null id, exactly once."""
        return (
            self._without_id.read()
            .join(self._log.read(), _LOAD_KEY, "left_semi")
            .drop("load_id")
        )

    def _unlogged(
        self, deliveries: DataFrame, source_kind: str, join_key: str
    ) -> DataFrame:
        log_df = self._log.read().filter(F.col("source_kind") == source_kind)
        return deliveries.join(
            log_df.select(F.col("source_id").alias(join_key)), join_key, "left_anti"
        )

    def _read_extracts(
        self, files: DataFrame, records: DataFrame, workspace: Workspace
    ) -> dict[str, DataFrame]:
        new_files = workspace.store(
            self._unlogged(files, CSV, "file_id").dropDuplicates(["file_id"])
        )
        extracts = CsvExtracts(filter_by_lookup(records, "file_id", new_files))
        rows, errors = extracts.incidents_and_faults(
            new_files, ["report_month", "received_at"], workspace
        )
        log_entries = extracts.missing_headers(new_files).withColumn(
            "status", F.lit(ACCEPTED)
        )
        return {"entries": log_entries, "rows": rows, "faults": errors}

    def _read_workbooks(
        self, workbooks: DataFrame, workspace: Workspace
    ) -> dict[str, DataFrame]:
        decoded = decode_incident_workbooks(
            self._unlogged(workbooks, XLSX, "workbook_id")
        )
        decoded = replace(decoded, entries=workspace.store(decoded.entries))
        rows = normalize_column(decoded.rows("report_month", "received_at"))
        return {"entries": decoded.outcomes(), "rows": rows}

    def _append(
        self,
        rows: DataFrame,
        errors: DataFrame,
        log_entries: DataFrame,
        workspace: Workspace,
    ) -> None:
        """Append the rejected records, and one row per id for each delivery that will be active."""
        renamed_df = rows.withColumnRenamed("received_at", "extracted_at")
        rows = renamed_df.select(*INCIDENTS.names, *_LOAD_KEY, "row_no")

        def append_versions() -> None:
            active_loads = workspace.store(
                _get_active_loads(union_by_name([self._log.read(), log_entries]))
            )
            self._versions.append(
                get_latest_rows(
                    rows.join(active_loads, _LOAD_KEY, "left_semi"), _SOURCE_KEY
                )
            )

        append_tasks = {
            "versions": append_versions,
            "without_id": partial(self._without_id.append, rows.filter("id IS NULL")),
            "faults": partial(self._faults.append, errors),
        }
        run_concurrently(self._spark, append_tasks)

    def _update_items(self) -> None:
        """Recompute the items in deliveries that the last load activated or superseded."""
        load_id = self._log.last_batch()
        if not load_id or self._items.has_batch(load_id):
            return
        log_df = self._log.read()
        with Workspace() as workspace:
            active_loads = workspace.store(_get_active_loads(log_df))
            previous_loads = _get_active_loads(
                log_df.filter(F.col("load_id") != load_id)
            )
            changed_keys = (
                active_loads.union(previous_loads)
                .groupBy(*_LOAD_KEY)
                .count()
                .filter("count = 1")
            )
            changed_loads = workspace.store(
                log_df.join(changed_keys, _LOAD_KEY, "left_semi")
            )
            partition_rows = self._versions.read(
                self._versions.partitions_of(changed_loads)
            )
            affected_rows = partition_rows.join(changed_loads, _LOAD_KEY, "left_semi")
            affected_ids = workspace.store(affected_rows.select("id").distinct())
            versions = self._versions.read_around(affected_ids).join(
                active_loads, _LOAD_KEY, "left_semi"
            )
            self._items.reset(
                affected_ids, filter_by_lookup(versions, "id", affected_ids), load_id
            )
        log.info("applied load %s", load_id)


def _with_load_metadata(df: DataFrame, source_kind: str, load_id: str) -> DataFrame:
    column_mapping = {
        "file_id": "source_id",
        "workbook_id": "source_id",
        "record_no": "row_no",
    }
    metadata_columns = {"source_kind": F.lit(source_kind), "load_id": F.lit(load_id)}
    return df.withColumnsRenamed(column_mapping).withColumns(metadata_columns)


def _get_active_loads(log_df: DataFrame) -> DataFrame:
    accepted_df = log_df.filter(F.col("status") == ACCEPTED)
    latest_df = get_latest_versions(
        accepted_df, ["source_id", "load_id"], within=["source_kind"]
    )
    return latest_df.select(*_LOAD_KEY)
