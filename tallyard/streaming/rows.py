"""Append-only streams for the detail table and deduplicated incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.digests import row_digest
from tallyard.operators.detail import ReportScope, build_report_detail
from tallyard.schema import INCIDENTS, SHEET_COLUMN_NAMES, select_fields
from tallyard.streaming.job import AppendingStreamJob


class DetailStream(AppendingStreamJob):
    """Cleans, enriches and categorizes incidents into the detail table, partitioned by month."""

    partition_by = ("report_month",)

    def __init__(self, spark: SparkSession, path: str, scope: ReportScope):
        super().__init__(spark, path)
        self._scope = scope

    def new_rows(self, stream: DataFrame) -> DataFrame:
        return build_report_detail(stream, self._scope)


class DistinctRowStream(AppendingStreamJob):
    """Deduplicates sheet rows across extracts, appending each distinct row once.

    The state store holds a SHA-256 digest instead of the full row. A single ``dropDuplicates``
    would shuffle every duplicate of a row to one task, so rows are first deduplicated per input
    partition to avoid skew.
    """

    input_schema = select_fields(INCIDENTS, *SHEET_COLUMN_NAMES)
    large_state = True

    def new_rows(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select(
                *SHEET_COLUMN_NAMES, row_digest(self.input_schema).alias("digest")
            )
            .withColumn("origin", F.spark_partition_id())
            .dropDuplicates(["digest", "origin"])
            .dropDuplicates(["digest"])
            .drop("digest", "origin")
        )
