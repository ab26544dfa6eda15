"""Derive metadata from a delivered file's path and modification time, and track its versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.lookups import flag_listed
from tallyard.storage.folder import HadoopDirectory

LOADED = "loaded"
REPLACED = "replaced"

_FILE_MONTH_PATTERN = r"(?<![0-9])[0-9]{4}-(?:0[1-9]|1[0-2])(?![0-9])"


def validate_file_extensions(
    spark: SparkSession, paths: str | list[str], extensions: tuple[str, ...]
) -> None:
    """Raise if a path points to a file that the reader would skip because of its extension."""
    for path in [paths] if isinstance(paths, str) else paths:
        if (
            not path.lower().endswith(extensions)
            and HadoopDirectory(spark, path).is_file()
        ):
            raise ValueError(
                f"{path} cannot be read: save it as {' or '.join(extensions)}"
            )


def file_id() -> Column:
    """Return the ID of a row's source file. The ID changes whenever the file is saved again."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")


def as_deliveries(
    binary_files: DataFrame, report_month: str | None = None
) -> DataFrame:
    """Select delivery metadata from a ``binaryFile`` source. ``content`` is only read if used.

    ``report_month`` defaults to the ``yyyy-MM`` in the file name.
    """
    file_name = F.substring_index("path", "/", -1)
    month = F.coalesce(
        F.lit(report_month), F.regexp_substr(file_name, F.lit(_FILE_MONTH_PATTERN))
    )
    return binary_files.select(
        file_id().alias("file_id"),
        file_name.alias("file_name"),
        month.alias("report_month"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


def get_latest_versions(
    deliveries: DataFrame,
    key_columns: Sequence[str] = ("file_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the key of the latest delivery per file name, breaking ties by the highest key."""
    latest = F.max(F.struct("received_at", *key_columns)).alias("latest")
    latest_df = deliveries.groupBy(*within, "file_name").agg(latest)
    return latest_df.select(*within, *(f"latest.{name}" for name in key_columns))


def with_status(files_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'loaded' for each file's latest version, otherwise 'replaced'."""
    flagged_df = flag_listed(
        files_df, "file_id", get_latest_versions(files_df), "status"
    )
    return flagged_df.withColumn(
        "status", F.when(F.col("status"), LOADED).otherwise(REPLACED)
    )
