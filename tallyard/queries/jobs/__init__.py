"""Batch jobs that persist their output. Each returns a result read back from storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import summaries
from tallyard.operators.detail import ReportScope
from tallyard.operators.lookup_versions import with_incident_counts
from tallyard.plans import (
    csv_report,
    exports,
    monthly_reports,
    report,
    restatement,
    workbook_report,
)
from tallyard.plans.delivery_store import DeliveryStore
from tallyard.plans.extract_store import ExtractStore
from tallyard.plans.lookup_store import LookupStore
from tallyard.plans.report_tables import (
    DISPLAY_HEADERS,
    INVENTORY,
    SCORECARD,
    build_agent_overview,
    derived_tables,
)
from tallyard.plans.scorecard_store import ScorecardStore
from tallyard.plans.work_item_store import WorkItemStore
from tallyard.queries.inputs import Inputs
from tallyard.runtime import collect_distinct_labels
from tallyard.sources.tables import read_incidents, read_plants
from tallyard.storage import tables
from tallyard.storage.scratch import create_scratch_dir


def export_report(
    spark: SparkSession, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Write the seven report tables for all months combined, and return their manifest."""
    inputs = Inputs(spark, data_dir)
    return report.run_report(
        spark,
        inputs.path("incidents"),
        inputs.path("plants"),
        inputs.read("team_agents"),
        output or create_scratch_dir(spark, "report"),
        inputs.taxonomy(),
        **options,
    )


def export_report_as_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report as CSV with display headers, and return the manifest."""
    return export_report(
        spark, data_dir, output, file_format="csv", display_headers=True
    )


def publish_monthly_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the seven report tables for each month, and return their manifest."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "monthly-reports")
    return monthly_reports.publish_months(
        _load_incidents(inputs), _scope(inputs), output
    )


def publish_dashboard_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each month's tables as CSV with display headers, and list their columns."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "dashboard-reports")
    return monthly_reports.publish_dashboard(
        _load_incidents(inputs), _scope(inputs), output
    )


def report_run_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every month, and return the stage, join, source, category and agent metrics."""
    output = output or create_scratch_dir(spark, "monthly-reports")
    publish_monthly_reports(spark, data_dir, output)
    return monthly_reports.read_monthly_audit(spark, output)


def restate_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish with point-in-time lookups, restate with the current one, and return the changes."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "restated-reports")
    incidents = _load_incidents(inputs)
    current_scope = _scope(inputs)
    snapshot_scope = replace(current_scope, plants=inputs.read("plant_snapshots"))
    restatement.publish_as_saved(incidents, snapshot_scope, output)
    return restatement.restate_months(incidents, current_scope, output).drop(
        "restatement"
    )


def report_from_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report from the latest CSV deliveries, and return a per-agent overview."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "report")
    deliveries = inputs.read("extract_files"), inputs.read("extract_records")
    return build_agent_overview(
        csv_report.report_from_extracts(*deliveries, _scope(inputs), output)
    )


def report_from_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report from the delivered workbooks, and return its scorecard."""
    inputs = Inputs(spark, data_dir)
    written_tables = workbook_report.report_from_workbooks(
        inputs.read("incident_workbooks"),
        inputs.read("plant_workbooks"),
        inputs.read("team_agents"),
        output or create_scratch_dir(spark, "report"),
        inputs.taxonomy(),
    )
    return written_tables[SCORECARD]


def export_dashboard_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the detail table losslessly as CSV for dashboards."""
    output = output or create_scratch_dir(spark, "dashboard")
    return exports.export_dashboard_csv(
        Inputs(spark, data_dir).detail(), f"{output}/detail"
    )


def split_by_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one detail subset per category for the team that owns it, and list the subsets."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "categories")
    return exports.split_by_category(
        inputs.detail(), f"{output}/subsets", inputs.taxonomy()
    )


def dropped_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every incident excluded from the report, by drop reason."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "dropped")
    incidents = inputs.read("incidents")
    return exports.quarantine_dropped_rows(
        incidents, inputs.scope(), f"{output}/quarantine"
    )


def write_inventory_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write only the inventory report table, as CSV with display headers."""
    output = output or create_scratch_dir(spark, "inventory")
    inventory = derived_tables(Inputs(spark, data_dir).detail())[INVENTORY]
    return tables.write_table(
        inventory,
        f"{output}/{INVENTORY}",
        file_format="csv",
        headers=DISPLAY_HEADERS[INVENTORY],
    )


def write_coordinator_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the coordinator summary and category crosstab, and return their row counts."""
    detail = Inputs(spark, data_dir).detail()
    tables_by_name = {
        "coordinator_summary": summaries.build_coordinator_summary(detail),
        "category_crosstab": summaries.build_category_crosstab(detail),
    }
    output = output or create_scratch_dir(spark, "coordinators")
    return report.count_rows(tables.write_tables(tables_by_name, output))


def write_monthly_top_plants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite each input month's partition with its top plants, preserving other partitions."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "periods")
    monthly_top_plants = summaries.get_top_plants(
        inputs.detail(), by=["report_month", "agent"]
    )
    months = collect_distinct_labels(inputs.read("incidents"), "report_month")
    return tables.overwrite_partitions(
        monthly_top_plants, f"{output}/top_plants", months
    )


def upsert_work_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the extracts in batches into a table with the current row of each work item."""
    store = WorkItemStore(spark, output or create_scratch_dir(spark, "work-items"))
    for name, batch in Inputs(spark, data_dir).month_batches("incidents", 3).items():
        store.merge(batch, name)
    return store.read()


def work_items_from_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge CSV and workbook deliveries in arrival order into a table of current work items."""
    inputs = Inputs(spark, data_dir)
    store = DeliveryStore(spark, output or create_scratch_dir(spark, "delivered-items"))
    for files, workbooks in inputs.arrival_batches(
        ["extract_files", "incident_workbooks"], 3
    ):
        store.load(files, inputs.read("extract_records"), workbooks)
    return store.read()


def replace_redelivered_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV deliveries in batches; a corrected file replaces its earlier version."""
    inputs = Inputs(spark, data_dir)
    store = ExtractStore(spark, output or create_scratch_dir(spark, "extracts"))
    for files in inputs.month_batches("extract_files", 2).values():
        store.load(files, inputs.read("extract_records"))
    return store.read()


def incremental_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally build and store the cumulative scorecard through each month."""
    inputs = Inputs(spark, data_dir)
    store = ScorecardStore(spark, output or create_scratch_dir(spark, "scorecards"))
    for batch in inputs.month_batches("incidents", 2).values():
        store.add_months(batch, inputs.scope())
    return store.read()


def lookup_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge lookup snapshots into an assignment history, and count incidents per assignment."""
    inputs = Inputs(spark, data_dir)
    store = LookupStore(spark, output or create_scratch_dir(spark, "lookup-history"))
    store.merge(inputs.read("plant_snapshots"))
    return with_incident_counts(store.read(), inputs.read("incidents"))


def _load_incidents(inputs: Inputs) -> DataFrame:
    return read_incidents(inputs.spark, inputs.path("incidents"))


def _scope(inputs: Inputs) -> ReportScope:
    plants = read_plants(inputs.spark, inputs.path("plants"))
    return ReportScope(plants, inputs.read("team_agents"), inputs.taxonomy())
