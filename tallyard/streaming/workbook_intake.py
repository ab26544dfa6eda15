"""Ingest each incoming workbook exactly once and maintain monthly ingestion counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyard.functions.text import is_lock_message
from tallyard.runtime import cached, run_concurrently, small_table
from tallyard.schema import INCIDENT_WORKBOOKS
from tallyard.sources.sheet_decoder import ACCEPTED
from tallyard.sources.workbooks import DecodedWorkbooks, decode_incident_workbooks
from tallyard.storage.batch_table import BatchTable
from tallyard.streaming.job import StreamJob

_COUNT_COLUMNS = ("workbooks", "rejected_workbooks", "loaded_rows", "lock_rows")


class WorkbookStream(StreamJob):
    """Appends typed rows, logs each file's load status and updates the monthly counts."""

    input_schema = INCIDENT_WORKBOOKS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        empty_batch = decode_incident_workbooks(
            small_table(spark, [], INCIDENT_WORKBOOKS)
        )
        row_schema = empty_batch.rows("report_month").schema
        self._rows = BatchTable(spark, f"{path}/rows", row_schema, "report_month")
        self._outcomes = BatchTable(
            spark, f"{path}/workbooks", empty_batch.outcomes().schema
        )
        self._tally = BatchTable(spark, f"{path}/tally", _tally(empty_batch).schema)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def read(self) -> DataFrame:
        return self._tally.read()

    def rows(self) -> DataFrame:
        """Return the typed rows of all workbooks loaded so far."""
        return self._rows.read()

    def outcomes(self) -> DataFrame:
        """Return the status and rejection reason, if any, of every workbook processed so far."""
        return self._outcomes.read()

    def _load(self, workbooks: DataFrame, batch_id: int) -> None:
        decoded = decode_incident_workbooks(workbooks)
        batch = str(batch_id)
        monthly_counts = (
            self._tally.read()
            .unionByName(_tally(decoded))
            .groupBy("report_month")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        updates = {
            "rows": partial(self._rows.append, decoded.rows("report_month"), batch),
            "outcomes": partial(self._outcomes.append, decoded.outcomes(), batch),
            "tally": partial(self._tally.replace, monthly_counts, batch),
        }
        with cached(decoded.entries):
            # Materialize the cache first, or each concurrent job would miss it and decode again.
            decoded.entries.count()
            run_concurrently(self.spark, updates)


def _tally(decoded: DecodedWorkbooks) -> DataFrame:
    return decoded.entries.groupBy("report_month").agg(
        F.count("status").alias("workbooks"),
        F.count_if(F.col("status") != ACCEPTED).alias("rejected_workbooks"),
        F.count("row_no").alias("loaded_rows"),
        F.count_if(is_lock_message("work_item_text")).alias("lock_rows"),
        F.max("received_at").alias("last_received_at"),
    )
