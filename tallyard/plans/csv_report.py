"""Build the performance report directly from delivered CSV extracts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.detail import ReportScope
from tallyard.operators.lookups import filter_by_lookup
from tallyard.plans.intake import store_csv_extracts
from tallyard.plans.report import export_report, read_manifest, invalidate_manifest
from tallyard.schema import require_columns
from tallyard.sources.csv_files import read_csv_files
from tallyard.sources.deliveries import LOADED, REPLACED, with_status
from tallyard.storage.tables import write_table

log = logging.getLogger(__name__)


def run_csv_report(
    spark: SparkSession,
    paths: str | list[str],
    scope: ReportScope,
    output: str,
    **options,
) -> DataFrame:
    """Run ``report_from_extracts`` on the CSV files at ``paths`` and return the manifest."""
    report_from_extracts(*read_csv_files(spark, paths), scope, output, **options)
    return read_manifest(spark, output)


def report_from_extracts(
    files: DataFrame, records: DataFrame, scope: ReportScope, output: str, **options
) -> dict[str, DataFrame]:
    """Export the report for the latest delivery of each file name and return the stored tables.

    The ``intake`` folder under ``output`` holds the ``deliveries`` with their status, plus the rows,
    rejected records and missing headers of those loaded. ``options`` are passed to ``export_report``.
    """
    require_columns(scope.plants, ["plant"], "plants")
    intake_path = f"{output}/intake"
    invalidate_manifest(files.sparkSession, output)
    deliveries = write_table(with_status(files), f"{intake_path}/deliveries")
    if replaced_count := deliveries.filter(F.col("status") == REPLACED).count():
        log.warning(
            "%d files are replaced by later ones of their name; see %s",
            replaced_count,
            intake_path,
        )
    loaded_files = deliveries.filter(F.col("status") == LOADED)
    intake_tables = store_csv_extracts(
        loaded_files, filter_by_lookup(records, "file_id", loaded_files), intake_path
    )
    return export_report(
        intake_tables["incidents"].drop("file_id", "record_no"),
        scope,
        output,
        **options,
    )
