"""Streaming file sources, and backfills that replay historical data through a streaming job."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyard.schema import INCIDENTS
from tallyard.sources.workbooks import WORKBOOK_READ_OPTIONS, as_workbooks
from tallyard.storage.folder import HadoopDirectory
from tallyard.storage.tables import read_table, write_table
from tallyard.streaming.job import StreamJob

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_STAGED_BATCH = 4
_STAGING_COMPLETE_MARKER = "_copied"


def arriving_files(
    spark: SparkSession,
    folder: str,
    schema: StructType = INCIDENTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from existing Parquet files in a directory and from new ones moved into it."""
    return _create_stream_reader(spark, schema, files_per_batch).parquet(folder)


def arriving_workbooks(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing ``.xlsx`` workbooks in a directory and new ones moved into it."""
    reader = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return as_workbooks(reader.load(folder, "binaryFile", **WORKBOOK_READ_OPTIONS))


def backfill(job: StreamJob, path: str, num_batches: int = 3) -> DataFrame:
    """Replay a table through a job in about ``num_batches`` micro-batches and return the result.

    A rerun resumes after the last completed batch. File streams advance by whole files, so a table
    with too few files is first staged, once, as smaller files in the job's directory.
    """
    spark, schema = job.spark, job.input_schema
    df = read_table(spark, path, schema)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = f"{job.path}/backfill"
        staging_dir = HadoopDirectory(spark, path)
        if not staging_dir.exists(_STAGING_COMPLETE_MARKER):
            rows_per_file = ceil(df.count() / (num_batches * _FILES_PER_STAGED_BATCH))
            write_table(df, path, rows_per_file=rows_per_file)
            staging_dir.create_text(_STAGING_COMPLETE_MARKER)
        df = read_table(spark, path, schema)
    files_per_batch = ceil(len(df.inputFiles()) / num_batches)
    return job.catch_up(arriving_files(spark, path, schema, files_per_batch))


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
