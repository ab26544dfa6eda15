"""Write tables as Parquet or lossless CSV, overwriting them in full or by partition."""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyard.runtime import run_concurrently, small_table
from tallyard.schema import as_schema, quoted
from tallyard.storage.folder import HadoopDirectory

FORMATS = ("parquet", "csv")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, and each file should fit on one worksheet.
_CSV_ROWS_PER_FILE = 1_000_000

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Entries that Spark writes to a table directory: data files, markers and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|_|[^=]+=")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table with an explicit schema, returning the columns in schema order."""
    schema = as_schema(schema)
    reader = spark.read.format(file_format).schema(schema)
    if file_format == "csv":
        # Use a null marker that matches no value, so only unquoted empty fields are read as null.
        reader = reader.options(**_CSV_DIALECT, multiLine=True, nullValue=uuid4().hex)
    table = reader.load(path)
    return (
        table
        if table.columns == schema.names
        else table.select(*map(quoted, schema.names))
    )


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if HadoopDirectory(spark, path).exists():
        return read_table(spark, path, schema)
    return small_table(spark, [], schema)


def write_table(
    table: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    headers: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads the written data.

    ``headers`` renames columns in the output files. To prevent data loss from a mistyped path, this
    raises if the directory contains non-table files or this table's own input.
    """
    spark, headers = table.sparkSession, headers or {}
    _check_safe_to_overwrite(HadoopDirectory(spark, path), table)

    output_df = table.withColumnsRenamed(dict(headers))
    writer = _create_overwrite_writer(output_df, file_format, "static")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    partition_columns = [headers.get(name, name) for name in partition_by]
    writer.partitionBy(*partition_columns).save(path)
    return read_table(spark, path, output_df.schema, file_format).toDF(*table.columns)


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    *,
    file_format: str = "parquet",
    headers: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>`` and return DataFrames that read the written data."""
    if not tables:
        return {}
    headers = headers or {}
    write = partial(write_table, file_format=file_format)
    write_tasks = {
        name: partial(write, table, f"{folder}/{name}", headers=headers.get(name))
        for name, table in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)


def overwrite_partitions(
    table: DataFrame,
    path: str,
    periods: Sequence[str],
    column: str = "report_month",
    *,
    file_format: str = "parquet",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the partitions for ``periods`` and return a DataFrame that reads them back.

    Other partitions are unchanged. A listed period with no rows is written as an empty partition
    that preserves the schema, because dynamic overwrite alone would leave its stale rows in place.
    """
    spark = table.sparkSession
    folder = HadoopDirectory(spark, path)
    partition_dirs = [partition_dir_name(column, period) for period in periods]
    files_before = {name: folder.names(name) for name in partition_dirs}

    output_df = table.filter(F.col(column).isin(*periods)).withColumnsRenamed(
        dict(headers or {})
    )
    _create_overwrite_writer(output_df, file_format, "dynamic").partitionBy(
        column
    ).save(path)

    unchanged_dirs = [
        name for name in partition_dirs if folder.names(name) == files_before[name]
    ]
    if unchanged_dirs:
        empty_df = small_table(spark, [], output_df.drop(column).schema)
        write_tables(
            dict.fromkeys(unchanged_dirs, empty_df), path, file_format=file_format
        )
    return read_partitions(
        table, path, periods, column, file_format=file_format, headers=headers
    )


def read_partitions(
    template_df: DataFrame,
    path: str,
    periods: Sequence[str],
    column: str = "report_month",
    *,
    file_format: str = "parquet",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given periods written by ``overwrite_partitions``, with ``template_df``'s schema."""
    schema = template_df.withColumnsRenamed(dict(headers or {})).schema
    df = read_table(template_df.sparkSession, path, schema, file_format).toDF(
        *template_df.columns
    )
    filled_df = df.fillna({column: ""}) if "" in periods else df
    return filled_df.filter(F.col(column).isin(*periods))


def check_format(file_format: str) -> None:
    """Raise if the output format is not supported."""
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")


def partition_dir_name(column: str, value: str) -> str:
    """Return the directory name that Spark uses for a partition value."""
    encoded = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={encoded or _EMPTY_PARTITION_VALUE}"


def _create_overwrite_writer(
    table: DataFrame, file_format: str, overwrite_mode: str
) -> DataFrameWriter:
    check_format(file_format)
    writer = table.write.format(file_format).mode("overwrite")
    if file_format == "csv":
        writer = writer.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
    return writer.option("partitionOverwriteMode", overwrite_mode)


def _check_safe_to_overwrite(folder: HadoopDirectory, table: DataFrame) -> None:
    names = folder.names()
    if unexpected_names := [
        name for name in names if not _TABLE_ENTRY_PATTERN.match(name)
    ]:
        raise FileExistsError(
            f"{folder.path} is not a table: it holds {unexpected_names[0]!r}"
        )
    if names and folder.holds_any(table.inputFiles()):
        raise ValueError(
            f"a table cannot be written over its own input in {folder.path}"
        )
