"""Ingest delivered CSV extracts and workbooks into typed tables, quarantining invalid data.

Stored rows use the delivery's arrival time as ``extracted_at`` so that they can be merged into a
work item store. The DataFrames returned by the loaders omit that column.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.cleaning import normalize_column
from tallyard.runtime import run_concurrently
from tallyard.sources.csv_extracts import CsvExtracts
from tallyard.sources.sheet_decoder import ACCEPTED
from tallyard.sources.workbooks import (
    DecodedWorkbooks,
    decode_incident_workbooks,
    decode_plant_workbooks,
)
from tallyard.storage.scratch import Workspace
from tallyard.storage.tables import write_table, write_tables

log = logging.getLogger(__name__)


def load_csv_extracts(
    files: DataFrame, records: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write the accepted ``incidents`` and the ``quarantine`` and ``missing_headers`` tables."""
    stored_tables = store_csv_extracts(files, records, output)
    return stored_tables | {
        "incidents": stored_tables["incidents"].drop("extracted_at")
    }


def store_csv_extracts(
    files: DataFrame, records: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Like ``load_csv_extracts``, but return the tables with every stored column."""
    extracts = CsvExtracts(records)
    timestamped_files = files.withColumn("extracted_at", F.col("received_at"))
    with Workspace() as workspace:
        rows, errors = extracts.incidents_and_faults(
            timestamped_files, ["report_month", "extracted_at"], workspace
        )
        missing_headers = extracts.incomplete_headers(files)
        tables = {
            "incidents": rows,
            "quarantine": errors,
            "missing_headers": missing_headers,
        }
        stored_tables = write_tables(tables, output)
    error_count = stored_tables["quarantine"].count()
    incomplete_count = stored_tables["missing_headers"].count()
    if error_count or incomplete_count:
        log.warning(
            "%d faults found, %d files lack headers; see %s",
            error_count,
            incomplete_count,
            output,
        )
    return stored_tables


def load_incident_workbooks(workbooks: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write typed ``rows`` partitioned by month, and each file's status to ``workbooks``."""
    decoded = decode_incident_workbooks(workbooks)
    return _store_workbooks(decoded, output, partition_by=["report_month"])


def load_plant_workbooks(workbooks: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the ``rows`` of accepted plant lookups, and each file's status to ``workbooks``."""
    return _store_workbooks(decode_plant_workbooks(workbooks), output, partition_by=[])


def union_extracts(
    files: DataFrame, records: DataFrame, workbooks: DataFrame, output: str
) -> DataFrame:
    """Write all CSV and workbook rows to one history table, partitioned by month.

    Duplicates and extra columns are preserved.
    """
    workbook_rows = decode_incident_workbooks(workbooks).rows("report_month")
    sources = {
        "csv": CsvExtracts(records).incidents(files),
        "xlsx": normalize_column(workbook_rows),
    }
    column_mapping = {
        "file_id": "source_id",
        "workbook_id": "source_id",
        "record_no": "row_no",
    }
    history = union_by_name(
        df.withColumnsRenamed(column_mapping).select(
            F.lit(kind).alias("source_kind"), "*"
        )
        for kind, df in sources.items()
    )
    return write_table(history, output, partition_by=["report_month"])


def _store_workbooks(
    decoded: DecodedWorkbooks, output: str, partition_by: list[str]
) -> dict[str, DataFrame]:
    with Workspace() as workspace:
        decoded = replace(decoded, entries=workspace.store(decoded.entries))
        rows = decoded.rows(*partition_by, "received_at").drop("extras")
        rows = rows.withColumnRenamed("received_at", "extracted_at")
        write_tasks = {
            "rows": lambda: write_table(
                rows, f"{output}/rows", partition_by=partition_by
            ),
            "outcomes": lambda: write_table(decoded.outcomes(), f"{output}/workbooks"),
        }
        stored_rows, outcomes = run_concurrently(
            rows.sparkSession, write_tasks
        ).values()
    rejected_count, incomplete_count = outcomes.agg(
        F.count_if(F.col("status") != ACCEPTED),
        F.count_if(F.size("missing_headers") > 0),
    ).first()
    if rejected_count or incomplete_count:
        log.warning(
            "%d workbooks rejected, %d lack headers; see %s",
            rejected_count,
            incomplete_count,
            output,
        )
    return {"rows": stored_rows.drop("extracted_at"), "workbooks": outcomes}
