"""Persistent table of CSV deliveries, where a corrected file supersedes its earlier version."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyard.operators.lookups import filter_by_lookup
from tallyard.schema import (
    EXTRACT_FILES,
    EXTRACT_RECORDS,
    INCIDENTS,
    SHEET_COLUMN_NAMES,
    select_fields,
)
from tallyard.sources.csv_extracts import CsvExtracts
from tallyard.sources.deliveries import get_latest_versions, with_status
from tallyard.storage.batch_table import BatchTable
from tallyard.storage.scratch import materialize

_LOAD_ID_FIELD = StructField("load_id", StringType())
_ROWS_SCHEMA = StructType(
    [
        *select_fields(EXTRACT_RECORDS, "file_id", "record_no"),
        *select_fields(EXTRACT_FILES, "file_name", "report_month"),
        *select_fields(INCIDENTS, *SHEET_COLUMN_NAMES),
        _LOAD_ID_FIELD,
    ]
)
_LOG_SCHEMA = StructType([*EXTRACT_FILES, _LOAD_ID_FIELD])
_VERSION_KEY = ["file_id", "load_id"]


class ExtractStore:
    """Exposes the rows of the latest delivery for each file name, regardless of load order.

    Loads are append-only: rows are written first, then the log entries. The log alone determines
    which rows are active, so a correction writes only its own rows. If a run fails between the two
    writes, its rows never become visible and the next run reloads them. ``compact`` removes
    inactive rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._rows = BatchTable(spark, f"{path}/rows", _ROWS_SCHEMA, "report_month")
        self._log = BatchTable(spark, f"{path}/deliveries", _LOG_SCHEMA)

    def load(self, files: DataFrame, records: DataFrame) -> None:
        """Load the given deliveries. Those already logged or superseded are not parsed."""
        log_df = self._log.read()
        typed_files = files.select(
            *(F.col(field.name).cast(field.dataType) for field in EXTRACT_FILES)
        )
        new_files = materialize(
            typed_files.join(log_df, "file_id", "left_anti").withColumn(
                "load_id", F.lit(uuid4().hex)
            )
        )
        if new_files.isEmpty():
            return
        active_files = materialize(
            filter_by_lookup(
                new_files,
                "file_id",
                _get_active_versions(log_df.unionByName(new_files)),
            )
        )
        extracts = CsvExtracts(filter_by_lookup(records, "file_id", active_files))
        self._rows.append(
            extracts.incidents(active_files, ["file_name", "report_month", "load_id"])
        )
        self._log.append(new_files)

    def read(self) -> DataFrame:
        """Return the accepted records of the active deliveries."""
        return self._shown(self._rows.read()).drop("load_id")

    def deliveries(self) -> DataFrame:
        """Return all logged deliveries with a ``status`` of 'loaded' or 'replaced'."""
        return with_status(self._log.read().select(*EXTRACT_FILES.names))

    def compact(self) -> None:
        """Remove the rows of superseded deliveries and failed loads by rewriting their folders."""
        stored_versions = self._rows.read().select(*_VERSION_KEY).distinct()
        self._rows.merge(
            stored_versions.join(
                _get_active_versions(self._log.read()), _VERSION_KEY, "anti"
            ),
            self._shown,
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.join(
            _get_active_versions(self._log.read()), _VERSION_KEY, "left_semi"
        )


def _get_active_versions(log_df: DataFrame) -> DataFrame:
    return get_latest_versions(log_df, _VERSION_KEY)
