"""Read input tables from a directory in the library's standard layout, or from individual paths."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard import schema
from tallyard.sources.conform import conform_to_schema

log = logging.getLogger(__name__)

# Incident columns required to build the seven report tables.
REPORT_COLUMNS = (
    "task_text",
    "plant",
    "work_item_text",
    "id",
    "start_date",
    "delivery_quantity",
    "unit",
    "agent",
    "end_date",
)

TABLE_SCHEMAS = {
    "incidents": schema.INCIDENTS,
    "plants": schema.PLANTS,
    "plant_snapshots": schema.PLANT_SNAPSHOTS,
    "team_agents": schema.TEAM_AGENTS,
    "task_categories": schema.TASK_CATEGORIES,
    "extract_files": schema.EXTRACT_FILES,
    "extract_records": schema.EXTRACT_RECORDS,
    "incident_workbooks": schema.INCIDENT_WORKBOOKS,
    "plant_workbooks": schema.PLANT_WORKBOOKS,
}

# These tables require only the listed columns. All other tables require their full schema.
_REQUIRED_COLUMNS = {
    "incidents": REPORT_COLUMNS,
    "plants": ("plant",),
    "plant_snapshots": ("saved_month", "plant"),
}


@dataclass(frozen=True)
class DataFolder:
    """A directory with one ``<name>.parquet`` file or subdirectory per ``TABLE_SCHEMAS`` entry."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema.

        No Spark job runs if all columns are present. A required column that is missing from every
        file raises an error. Missing optional columns are logged and read as null.
        """
        path = self.path(name)
        expected_schema = TABLE_SCHEMAS[name]
        df = self.spark.read.schema(expected_schema).parquet(path)
        if not _first_file_has_all_columns(df):
            merged_df = _read_with_merged_schema(self.spark, path)
            schema.require_columns(
                merged_df, _REQUIRED_COLUMNS.get(name, expected_schema.names), path
            )
            if missing := schema.missing_columns(merged_df, expected_schema.names):
                log.warning("%s: columns %s are missing", path, missing)
        return df


def read_incidents(
    spark: SparkSession, path: str, required: Iterable[str] = REPORT_COLUMNS
) -> DataFrame:
    """Read, validate and conform incidents stored with source headers or canonical column names."""
    df = _read_with_merged_schema(spark, path, schema.INCIDENT_SHEET)
    return conform_to_schema(df, required=required, role=f"incidents at {path}")


def read_plants(spark: SparkSession, path: str) -> DataFrame:
    """Read the plant lookup table from Parquet or a ``.csv`` file. Only ``plant`` is required."""
    if path.lower().endswith(".csv"):
        df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    else:
        df = _read_with_merged_schema(spark, path, schema.PLANT_SHEET)
    return conform_to_schema(
        df, schema.PLANT_SHEET, required=["plant"], role=f"plants at {path}"
    )


def read_with_schema(
    spark: SparkSession, path: str, expected_schema: StructType
) -> DataFrame:
    """Read a table and cast it to ``expected_schema``, raising if any column is missing."""
    df = _read_with_merged_schema(spark, path)
    schema.require_columns(df, expected_schema.names, path)
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in expected_schema)
    )


def _read_with_merged_schema(
    spark: SparkSession, path: str, sheet_columns: Sequence[schema.SheetColumn] = ()
) -> DataFrame:
    """Read Parquet with schema merging, coalescing columns stored under both name and header."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    for column in sheet_columns:
        if {column.name, column.header} <= set(df.columns):
            coalesced = F.coalesce(column.name, schema.quoted(column.header))
            df = df.withColumn(column.name, coalesced).drop(column.header)
    return df


def _first_file_has_all_columns(df: DataFrame) -> bool:
    """Check whether the first Parquet footer has every column, to avoid a schema-merging job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return True
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, path
    )
    return all(map(footer.getFileMetaData().getSchema().containsField, df.columns))
