"""Ingest and validate the CSV extracts and workbooks that branches deliver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans import intake
from tallyard.queries.inputs import Inputs
from tallyard.sources.csv_extracts import CsvExtracts
from tallyard.sources.workbooks import decode_incident_workbooks
from tallyard.storage.scratch import create_scratch_dir
from tallyard.storage.tables import write_table


def scan_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV extracts as typed incidents, and write rejects and missing headers alongside."""
    output = output or create_scratch_dir(spark, "csv-intake")
    return intake.load_csv_extracts(*_read_deliveries(spark, data_dir), output)[
        "incidents"
    ]


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the found, missing and extra headers of each CSV extract."""
    files, records = _read_deliveries(spark, data_dir)
    return CsvExtracts(records).header_report(files)


def extract_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected CSV records and unparseable values so that branches can correct them."""
    output = output or create_scratch_dir(spark, "csv-intake")
    errors = CsvExtracts(Inputs(spark, data_dir).read("extract_records")).faults()
    return write_table(errors, f"{output}/quarantine")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV date fields into timestamps, from either serial numbers or text."""
    return CsvExtracts(Inputs(spark, data_dir).read("extract_records")).dates()


def resolve_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-lock CSV messages, resolving the column by position if its header was renamed."""
    return CsvExtracts(
        Inputs(spark, data_dir).read("extract_records")
    ).unlocked_messages()


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load incident workbooks into a typed table partitioned by month, recording file statuses."""
    output = output or create_scratch_dir(spark, "workbook-intake")
    workbooks = Inputs(spark, data_dir).read("incident_workbooks")
    return intake.load_incident_workbooks(workbooks, output)["rows"]


def scan_plants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the rows of every valid lookup workbook, recording file statuses."""
    output = output or create_scratch_dir(spark, "lookup-intake")
    workbooks = Inputs(spark, data_dir).read("plant_workbooks")
    return intake.load_plant_workbooks(workbooks, output)["rows"]


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status, row count and missing headers of each incident workbook."""
    decoded = decode_incident_workbooks(
        Inputs(spark, data_dir).read("incident_workbooks")
    )
    missing_headers = F.array_join("missing_headers", "|").alias("missing_headers")
    return decoded.outcomes().select(
        "workbook_id", "file_name", "status", "data_rows", missing_headers
    )


def union_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union all CSV and workbook rows into one history table, partitioned by month."""
    output = output or create_scratch_dir(spark, "extract-history")
    workbooks = Inputs(spark, data_dir).read("incident_workbooks")
    return intake.union_extracts(
        *_read_deliveries(spark, data_dir), workbooks, f"{output}/history"
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("extract_files"), inputs.read("extract_records")
