"""Bulk-load ``.xlsx`` workbooks into DataFrames.

Workbooks are not splittable, but the format limits a sheet to about a million rows. Executors
decode whole files into strings, which are parsed by the same Spark expressions as CSV extracts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.rules import INCIDENT_SHEET_NAME
from tallyard.schema import INCIDENT_SHEET, PLANT_SHEET, SheetColumn
from tallyard.sources import sheet_decoder, xlsx
from tallyard.sources.conform import find_missing_headers, parse_typed_columns
from tallyard.sources.deliveries import as_deliveries, validate_file_extensions
from tallyard.sources.sheet_decoder import SheetDecoder

# The glob also matches unsupported formats (.xls, .xlsb, .ods) so that they get a status row.
WORKBOOK_READ_OPTIONS = {
    "pathGlobFilter": "*.{[xX][lL][sS],[xX][lL][sS][xXmMbB],[oO][dD][sS]}",
    "recursiveFileLookup": True,
}

# Serialize the decoder with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sheet_decoder)


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Decoded workbooks, with all data rows and one status row per file in ``entries``.

    Materialize ``entries`` before using both ``rows`` and ``outcomes`` to avoid decoding twice.
    """

    entries: DataFrame
    sheet: Sequence[SheetColumn]
    file_columns: Sequence[str]

    def rows(self, *file_columns: str) -> DataFrame:
        """Return the typed rows of accepted workbooks, with their ``row_no`` and ``extras``."""
        data_columns = [column.name for column in self.sheet]
        return (
            self.entries.where(F.col("row_no").isNotNull())
            .select("workbook_id", "row_no", *file_columns, *data_columns, "extras")
            .withColumns(parse_typed_columns(self.sheet))
        )

    def outcomes(self) -> DataFrame:
        """Return each file's ``status`` with its rejection reason or row count and missing headers.

        The status is 'ok', 'unreadable', 'no_sheet' or 'missing_column'.
        """
        return self.entries.where(F.col("row_no").isNull()).select(
            *self.file_columns,
            "status",
            "reason",
            "data_rows",
            find_missing_headers("header", self.sheet).alias("missing_headers"),
        )


def read_workbook_files(
    spark: SparkSession, paths: str | list[str], report_month: str | None = None
) -> DataFrame:
    """Read the spreadsheets at ``paths`` into a DataFrame with one row per workbook.

    Raises if a path does not exist or points to a file with an unsupported extension.
    """
    validate_file_extensions(spark, paths, (".xlsx", ".xlsm"))
    return as_workbooks(
        spark.read.load(paths, "binaryFile", **WORKBOOK_READ_OPTIONS), report_month
    )


def as_workbooks(binary_files: DataFrame, report_month: str | None = None) -> DataFrame:
    """Convert a ``binaryFile`` source to a DataFrame with one row per workbook."""
    return as_deliveries(binary_files, report_month).withColumnRenamed(
        "file_id", "workbook_id"
    )


def decode_incident_workbooks(
    workbooks: DataFrame, sheet_name: str | None = INCIDENT_SHEET_NAME
) -> DecodedWorkbooks:
    """Decode the named sheet of worklist extracts, filling missing columns with null."""
    return decode_workbooks(workbooks, INCIDENT_SHEET, sheet_name)


def decode_plant_workbooks(workbooks: DataFrame) -> DecodedWorkbooks:
    """Decode the first sheet of lookup workbooks, rejecting those without the plant column."""
    return decode_workbooks(workbooks, PLANT_SHEET, required=["plant"])


def decode_workbooks(
    workbooks: DataFrame,
    columns: Sequence[SheetColumn],
    sheet_name: str | None = None,
    required: Sequence[str] = (),
) -> DecodedWorkbooks:
    """Decode the named or first sheet of each workbook. Invalid ``content`` never fails the job."""
    file_schema = workbooks.drop("content").schema
    decoder = SheetDecoder(
        sheet_name, {column.name: column.header for column in columns}, required
    )
    schema = StructType([*file_schema, *StructType.fromDDL(decoder.output_ddl())])
    decode = partial(decoder.decode, to_arrow_schema(schema))
    return DecodedWorkbooks(
        _repartition_for_decoding(workbooks).mapInArrow(decode, schema),
        columns,
        file_schema.names,
    )


def _repartition_for_decoding(workbooks: DataFrame) -> DataFrame:
    """Repartition to use all cores. Decoding costs far more per byte than scan sizing assumes."""
    parallelism = workbooks.sparkSession.sparkContext.defaultParallelism
    if len(workbooks.inputFiles()) >= parallelism:
        return workbooks
    return workbooks.repartition(parallelism, "workbook_id")
