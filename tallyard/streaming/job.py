"""Base classes for streaming jobs: output directory, checkpoint location and query startup."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.runtime import cached, configured, small_table
from tallyard.schema import INCIDENTS
from tallyard.storage.scratch import is_local
from tallyard.storage.tables import read_if_present

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same path."""

    # Required input columns.
    input_schema = INCIDENTS

    # Set when state grows with the input, to store it on disk (RocksDB) instead of on the heap.
    large_state = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        # A streaming query copies the session config when it starts.
        with _QUERY_START_LOCK, configured(self.spark, self._settings()):
            return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    def _settings(self) -> dict[str, str]:
        conf, settings = self.spark.conf, {}
        if self.large_state:
            settings = {
                key: conf.get(key, default)
                for key, default in _ROCKSDB_STATE_STORE_CONF.items()
            }
        if is_local(self.spark):
            # State partitions are never coalesced, so cap them at the core count in local mode.
            cores = self.spark.sparkContext.defaultParallelism
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                min(cores, int(conf.get(_SHUFFLE_PARTITIONS_KEY)))
            )
        return settings


class AppendingStreamJob(StreamJob):
    """An append-only job that writes to ``rows``. The file sink's metadata log prevents duplicates."""

    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def new_rows(self, stream: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.new_rows(stream).writeStream.format("parquet")
        return writer.partitionBy(*self.partition_by).option(
            "path", f"{self.path}/rows"
        )

    def read(self) -> DataFrame:
        schema = self.new_rows(small_table(self.spark, [], self.input_schema)).schema
        return read_if_present(self.spark, f"{self.path}/rows", schema)


class MergingStreamJob(StreamJob):
    """A job that merges each micro-batch into its target tables.

    Writes are idempotent: after a restart Spark replays the unfinished batch with the same batch
    ID, and any ``BatchTable`` that has already committed that ID skips it.
    """

    output_mode = "update"

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the stream of changes to apply. For an aggregation, these are the updated groups."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch: str) -> None:
        """Apply one micro-batch of changes to the target tables."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.changes(stream).writeStream
        return writer.outputMode(self.output_mode).foreachBatch(self._on_batch)

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            # count() evaluates the whole batch, so its state is committed even if the tables skip it.
            if changes.count():
                self.apply(changes, str(batch_id))
