"""Build and write the seven performance report tables from incidents and the plant lookup.

The output folder has one subfolder per table, plus ``audit`` and ``manifest``. The manifest is
cleared first and written last, so a report is complete if and only if its manifest lists all seven
tables.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.operators.enrichment import Agents, Taxonomy
from tallyard.operators.reconciliation import count_rows_by_plant
from tallyard.operators.run_audit import UNLISTED_PLANT, compute_audit_metrics
from tallyard.plans.report_tables import DETAIL, DISPLAY_HEADERS, derived_tables
from tallyard.rules import TAXONOMY
from tallyard.runtime import run_concurrently, small_table
from tallyard.sources.tables import read_incidents, read_plants
from tallyard.storage.folder import HadoopDirectory
from tallyard.storage.scratch import materialize
from tallyard.storage.tables import read_if_present, write_table, write_tables

log = logging.getLogger(__name__)

AUDIT = "audit"
AUDIT_SCHEMA = "section string, item string, figure double"
MANIFEST = "manifest"
MANIFEST_SCHEMA = "table_name string, row_count bigint, is_empty boolean"

# These limits apply only to log output. The stored audit is never truncated.
_MAX_LOGGED_METRICS = 10_000
_MAX_LOGGED_PLANTS = 5


def run_report(
    spark: SparkSession,
    incidents_path: str,
    plants_path: str,
    agents: Agents,
    output: str,
    taxonomy: Taxonomy = TAXONOMY,
    **options,
) -> DataFrame:
    """Validate and read the inputs, pass ``options`` to ``export_report``, return the manifest."""
    incidents = read_incidents(spark, incidents_path)
    scope = ReportScope(read_plants(spark, plants_path), agents, taxonomy)
    export_report(incidents, scope, output, **options)
    return read_manifest(spark, output)


def export_report(
    incidents: DataFrame, scope: ReportScope, output: str, **options
) -> dict[str, DataFrame]:
    """Write the report, overwriting any existing one, and return its tables as read back.

    ``options`` are passed to ``write_report_tables``.
    """
    spark = incidents.sparkSession
    detail = build_report_detail(incidents, scope)
    invalidate_manifest(spark, output)
    tasks = {
        "tables": partial(write_report_tables, detail, output, **options),
        "traffic": lambda: materialize(count_rows_by_plant(incidents, scope)),
    }
    tables, plant_counts = run_concurrently(spark, tasks).values()
    tasks = {
        "sizes": count_rows(tables).collect,
        "audit": partial(
            _write_audit, plant_counts, tables[DETAIL], scope, f"{output}/{AUDIT}"
        ),
    }
    manifest = small_table(
        spark, run_concurrently(spark, tasks)["sizes"], MANIFEST_SCHEMA
    )
    write_table(manifest.coalesce(1), f"{output}/{MANIFEST}")
    return tables


def write_report_tables(
    detail: DataFrame,
    output: str,
    *,
    file_format: str = "parquet",
    display_headers: bool = False,
) -> dict[str, DataFrame]:
    """Write the seven report tables from a prepared detail table, and return them as read back.

    The detail is materialized first and the other tables are derived from that copy, so it is
    computed only once, even if executors are lost.
    """
    headers = DISPLAY_HEADERS if display_headers else None
    write = partial(
        write_tables, folder=output, file_format=file_format, headers=headers
    )
    if file_format == "parquet":
        stored_tables = write({DETAIL: detail})
        return stored_tables | write(derived_tables(stored_tables[DETAIL]))
    stored_detail = materialize(detail)
    return write({DETAIL: stored_detail, **derived_tables(stored_detail)})


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count of each report table, or no rows if the report is incomplete."""
    return read_if_present(spark, f"{output}/{MANIFEST}", MANIFEST_SCHEMA)


def read_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return the stored ``compute_audit_metrics`` output for a report."""
    return read_if_present(spark, f"{output}/{AUDIT}", AUDIT_SCHEMA)


def invalidate_manifest(spark: SparkSession, output: str) -> None:
    """Mark an existing report as incomplete before any part of it is overwritten."""
    if HadoopDirectory(spark, output).exists(MANIFEST):
        write_table(small_table(spark, [], MANIFEST_SCHEMA), f"{output}/{MANIFEST}")


def count_rows(
    tables: Mapping[str, DataFrame], months: Sequence[str] | None = None
) -> DataFrame:
    """Return a manifest of row counts per table, or per month and table if ``months`` is given."""
    spark = next(iter(tables.values())).sparkSession
    entries = small_table(spark, zip(tables), "table_name string")
    if months is not None:
        entries = entries.select(
            F.explode(F.lit(list(months))).alias("report_month"), "table_name"
        )
    group_keys = entries.columns
    row_markers = [
        df.withColumn("table_name", F.lit(name)).select(
            *group_keys, F.lit(1).alias("row")
        )
        for name, df in tables.items()
    ]
    return (
        union_by_name([entries, *row_markers])
        .groupBy(*group_keys)
        .agg(F.count("row").alias("row_count"), (F.count("row") == 0).alias("is_empty"))
    )


def log_audit(audit: DataFrame, path: str) -> None:
    """Log one line per audit section (and month, if present), and warn about unlisted plants."""
    is_unlisted = F.col("section") == UNLISTED_PLANT
    metrics = (
        audit.filter(~is_unlisted).orderBy(*audit.columns).take(_MAX_LOGGED_METRICS)
    )
    for group_key, rows in groupby(metrics, lambda row: row[:-2]):
        log.info("%s: %s", " ".join(group_key), {row.item: row.figure for row in rows})
    unlisted_plants = audit.filter(is_unlisted).select(
        F.col("item").try_cast("long").alias("plant")
    )
    if examples := [
        row.plant
        for row in unlisted_plants.distinct().orderBy("plant").take(_MAX_LOGGED_PLANTS)
    ]:
        log.warning("plants missing from the lookup include %s; see %s", examples, path)


def _write_audit(
    traffic: DataFrame, detail: DataFrame, scope: ReportScope, path: str
) -> None:
    audit = compute_audit_metrics(traffic, detail, scope.taxonomy)
    log_audit(write_table(audit.hint("rebalance"), path), path)
