"""Build the performance report directly from delivered workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.detail import ReportScope
from tallyard.operators.enrichment import Agents, Taxonomy
from tallyard.plans.intake import load_incident_workbooks, load_plant_workbooks
from tallyard.plans.report import export_report, read_manifest, invalidate_manifest
from tallyard.rules import TAXONOMY
from tallyard.runtime import run_concurrently
from tallyard.schema import PLANTS
from tallyard.sources.sheet_decoder import ACCEPTED
from tallyard.sources.workbooks import read_workbook_files


def run_workbook_report(
    spark: SparkSession,
    incident_folder: str,
    plant_folder: str,
    agents: Agents,
    output: str,
    taxonomy: Taxonomy = TAXONOMY,
    **options,
) -> DataFrame:
    """Run ``report_from_workbooks`` on two folders of ``.xlsx`` files and return the manifest."""
    workbooks = [
        read_workbook_files(spark, folder) for folder in (incident_folder, plant_folder)
    ]
    report_from_workbooks(*workbooks, agents, output, taxonomy, **options)
    return read_manifest(spark, output)


def report_from_workbooks(
    incident_workbooks: DataFrame,
    plant_workbooks: DataFrame,
    agents: Agents,
    output: str,
    taxonomy: Taxonomy = TAXONOMY,
    **options,
) -> dict[str, DataFrame]:
    """Build the report from all incident workbooks and the latest accepted lookup workbook.

    Loaded rows and file rejection reasons are written under ``intake`` in the output directory.
    ``options`` are passed to ``export_report``.
    """
    spark = incident_workbooks.sparkSession
    intake_dir = f"{output}/intake"
    invalidate_manifest(spark, output)
    loaders = {
        "incidents": lambda: load_incident_workbooks(
            incident_workbooks, f"{intake_dir}/incidents"
        ),
        "plants": lambda: _load_latest_lookup(plant_workbooks, f"{intake_dir}/plants"),
    }
    loaded = run_concurrently(spark, loaders)
    incidents = loaded["incidents"]["rows"].drop("workbook_id", "row_no")
    return export_report(
        incidents, ReportScope(loaded["plants"], agents, taxonomy), output, **options
    )


def _load_latest_lookup(workbooks: DataFrame, output: str) -> DataFrame:
    loaded = load_plant_workbooks(workbooks, output)
    accepted = loaded["workbooks"].filter(F.col("status") == ACCEPTED)
    latest = accepted.orderBy(F.desc("received_at"), F.desc("workbook_id")).first()
    if latest is None:
        raise ValueError(
            f"no lookup workbook was accepted; the reasons are in {output}/workbooks"
        )
    return (
        loaded["rows"]
        .filter(F.col("workbook_id") == latest.workbook_id)
        .select(*PLANTS.names)
    )
