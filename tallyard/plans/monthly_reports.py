"""Monthly performance reports, partitioned so each month can be rerun or resumed independently.

Every table, the audit and the manifest have one partition per month. A month is complete if and
only if the manifest has rows for it.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.operators.reconciliation import count_rows_by_plant
from tallyard.operators.run_audit import compute_audit_metrics
from tallyard.plans.monthly_tables import MonthlyTables
from tallyard.plans.report import (
    AUDIT,
    AUDIT_SCHEMA,
    MANIFEST,
    MANIFEST_SCHEMA,
    count_rows,
    log_audit,
)
from tallyard.plans.report_tables import DETAIL, derived_tables
from tallyard.runtime import collect_distinct_labels, run_concurrently, small_table
from tallyard.schema import require_columns
from tallyard.storage.scratch import Workspace
from tallyard.storage.tables import read_if_present, overwrite_partitions

COLUMN_MANIFEST = "columns"

_BY_MONTH = ("report_month",)
_MANIFEST_SCHEMA = f"report_month string, {MANIFEST_SCHEMA}"
_COLUMNS_SCHEMA = "table_name string, column_no int, header string, row_count bigint, filled_cells bigint"


def publish_months(
    incidents: DataFrame,
    scope: ReportScope,
    output: str,
    months: Sequence[str] | None = None,
    resume: bool = False,
    *,
    plants_by_month: bool = False,
    **layout,
) -> DataFrame:
    """Publish the given months (default: all in ``incidents``) and return the full manifest.

    Other months are left unchanged, as are complete months when resuming. All pending months are
    computed together. With ``plants_by_month``, the lookup has a ``report_month`` column and each
    of its rows applies only to that month.

    ``file_format`` and ``display_headers`` set the layout, which must be the same for all runs
    that write to the same folder.
    """
    require_columns(incidents, _BY_MONTH, "incidents")
    spark = incidents.sparkSession
    manifest_path = f"{output}/{MANIFEST}"
    detail = build_report_detail(incidents, scope, _BY_MONTH if plants_by_month else ())
    tables = MonthlyTables(spark, output, **layout)
    tables.record_layout()
    requested_months = set(
        collect_distinct_labels(incidents, "report_month") if months is None else months
    )
    complete_months = get_complete_months(spark, output)
    if pending_months := sorted(
        requested_months - complete_months if resume else requested_months
    ):
        if rerun_months := sorted(complete_months.intersection(pending_months)):
            overwrite_partitions(
                small_table(spark, [], _MANIFEST_SCHEMA), manifest_path, rerun_months
            )
        plant_counts = _monthly_plant_counts(
            incidents, scope, pending_months, plants_by_month
        )
        overwrite_partitions(
            _write_months(detail, plant_counts, scope, tables, pending_months),
            manifest_path,
            pending_months,
        )
    return read_monthly_manifest(spark, output)


def publish_dashboard(
    incidents: DataFrame,
    scope: ReportScope,
    output: str,
    months: Sequence[str] | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run ``publish_months`` as CSV with display headers, and return the column manifest."""
    layout = {"file_format": "csv", "display_headers": True}
    publish_months(incidents, scope, output, months, resume, **layout)
    return read_column_manifest(incidents.sparkSession, output)


def read_monthly_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return the row counts of the seven tables for each complete month."""
    return read_if_present(spark, f"{output}/{MANIFEST}", _MANIFEST_SCHEMA)


def get_complete_months(spark: SparkSession, output: str) -> set[str]:
    """Return the months whose tables and audit are fully written."""
    return set(
        collect_distinct_labels(read_monthly_manifest(spark, output), "report_month")
    )


def read_monthly_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored ``compute_audit_metrics`` output for each complete month."""
    return _read_for_complete_months(spark, output, AUDIT, AUDIT_SCHEMA)


def read_column_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return each column's header, row count and non-null count for complete CSV months."""
    return _read_for_complete_months(spark, output, COLUMN_MANIFEST, _COLUMNS_SCHEMA)


def _read_for_complete_months(
    spark: SparkSession, output: str, name: str, schema: str
) -> DataFrame:
    stored_df = read_if_present(
        spark, f"{output}/{name}", f"report_month string, {schema}"
    )
    return stored_df.join(
        read_monthly_manifest(spark, output), "report_month", "left_semi"
    )


def _monthly_plant_counts(
    incidents: DataFrame,
    scope: ReportScope,
    months: Sequence[str],
    plants_by_month: bool,
) -> DataFrame:
    """Run ``count_rows_by_plant`` per month, adding a row of zeros so that no month is missing."""
    if not plants_by_month:
        month_col = F.explode(F.lit(list(months)))
        scope = replace(
            scope, plants=scope.plants.withColumn("report_month", month_col)
        )
    plant_counts = count_rows_by_plant(incidents, scope, _BY_MONTH).filter(
        F.col("report_month").isin(months)
    )
    placeholder_rows = small_table(
        incidents.sparkSession, zip(months), "report_month string"
    )
    return union_by_name([plant_counts, placeholder_rows]).fillna(
        0, plant_counts.drop("plant").columns
    )


def _write_months(
    detail: DataFrame,
    traffic: DataFrame,
    scope: ReportScope,
    tables: MonthlyTables,
    months: Sequence[str],
) -> DataFrame:
    """Write the tables and audits for the given months, and return their manifest entries."""
    is_parquet = tables.file_format == "parquet"
    with Workspace() as workspace:

        def store_detail() -> DataFrame:
            if is_parquet:
                return tables.write({DETAIL: detail}, months)[DETAIL]
            return workspace.store(detail.filter(F.col("report_month").isin(months)))

        materialize_tasks = {
            "detail": store_detail,
            "traffic": partial(workspace.store, traffic),
        }
        stored_detail, plant_counts = run_concurrently(
            tables.spark, materialize_tasks
        ).values()
        pending_tables = (
            {} if is_parquet else {DETAIL: stored_detail}
        ) | derived_tables(stored_detail, _BY_MONTH)
        audit = compute_audit_metrics(
            plant_counts, stored_detail, scope.taxonomy, _BY_MONTH
        )
        write_tasks = {
            "tables": partial(tables.write, pending_tables, months),
            "audit": partial(
                _write_monthly_metrics, audit, f"{tables.output}/{AUDIT}", months
            ),
        }
        stored_tables, stored_audit = run_concurrently(
            tables.spark, write_tasks
        ).values()
    log_audit(stored_audit, f"{tables.output}/{AUDIT}")
    if is_parquet:
        return count_rows({DETAIL: stored_detail, **stored_tables}, months)
    # Derive the table manifest from the column manifest so the CSV files are parsed only once.
    column_manifest = tables.column_manifest(stored_tables, months)
    return (
        _write_monthly_metrics(
            column_manifest, f"{tables.output}/{COLUMN_MANIFEST}", months
        )
        .filter("column_no = 1")
        .selectExpr(
            "report_month", "table_name", "row_count", "row_count = 0 AS is_empty"
        )
    )


def _write_monthly_metrics(
    figures: DataFrame, path: str, months: Sequence[str]
) -> DataFrame:
    return overwrite_partitions(figures.hint("rebalance", "report_month"), path, months)
