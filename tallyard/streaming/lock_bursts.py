"""Detect per-plant bursts of lock messages, which indicate contention between batch runs and users."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import seconds_to_timestamp, serial_to_seconds
from tallyard.functions.numbers import normalize_plant_number
from tallyard.functions.text import is_lock_message
from tallyard.schema import INCIDENTS, select_fields
from tallyard.storage.ranged_table import ROWS_PER_FILE, RangePartitionedTable
from tallyard.storage.scratch import Workspace
from tallyard.streaming.job import MergingStreamJob

_LOCKS_SCHEMA = "plant bigint, second bigint, id bigint, row_count bigint"
_BURSTS_SCHEMA = (
    "plant bigint, first bigint, last bigint, row_count bigint, work_items bigint"
)


class LockBurstStream(MergingStreamJob):
    """Sessionizes lock messages into bursts, which end after more than ``gap_seconds`` of inactivity.

    ``session_window`` would shuffle all of a plant's messages to one task. Instead, time is split
    into buckets of ``gap_seconds``. Messages in a bucket always belong to the same burst, so bursts
    are merged from at most one interval per bucket, and only those affected by a batch are
    recounted. Late data may merge two bursts. Messages and bursts are range-partitioned by time,
    so a batch reads only the files around its own buckets.
    """

    input_schema = select_fields(
        INCIDENTS, "plant", "work_item_text", "id", "start_date"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_seconds: int = 30 * 60,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(spark, path)
        self._gap = gap_seconds
        bucket = _time_bucket("second", gap_seconds)
        self._locks = RangePartitionedTable(
            spark, f"{path}/locks", _LOCKS_SCHEMA, bucket, bucket, rows_per_file
        )
        # Widen the range by one bucket on each side: a message in either can extend the burst.
        bounds = (
            _time_bucket("first", gap_seconds) - 1,
            _time_bucket("last", gap_seconds) + 1,
        )
        self._bursts = RangePartitionedTable(
            spark, f"{path}/bursts", _BURSTS_SCHEMA, *bounds, rows_per_file
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(is_lock_message("work_item_text"))
            .withColumns(
                {
                    "plant": normalize_plant_number(),
                    "second": serial_to_seconds("start_date"),
                }
            )
            .filter("plant IS NOT NULL AND second IS NOT NULL")
            .select("plant", "second", "id")
        )

    def apply(self, changes: DataFrame, batch: str) -> None:
        locks = changes.groupBy("plant", "second", "id").agg(
            F.count("*").alias("row_count")
        )
        self._locks.append(locks, batch)
        intervals = changes.groupBy(
            "plant", _time_bucket("second", self._gap).alias("slot")
        ).agg(F.min("second").alias("first"), F.max("second").alias("last"))

        def update_bursts(existing: DataFrame) -> DataFrame:
            bursts = workspace.store(
                self._merged(existing.unionByName(intervals, allowMissingColumns=True))
            )
            unchanged = bursts.filter("NOT is_touched").drop("is_touched")
            affected = bursts.filter("is_touched").select("plant", "first", "last")
            return unchanged.unionByName(self._recounted(affected))

        with Workspace() as workspace:
            self._bursts.rewrite_around(intervals.select("slot"), update_bursts, batch)

    def read(self) -> DataFrame:
        return self._bursts.read().select(
            "plant",
            seconds_to_timestamp("first").alias("first_ts"),
            seconds_to_timestamp("last").alias("last_ts"),
            "row_count",
            "work_items",
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge existing bursts and new intervals that are at most ``gap_seconds`` apart."""
        plant_window = Window.partitionBy("plant").orderBy("first")
        max_prior_end = F.max("last").over(
            plant_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "follows_pause", F.col("first") - max_prior_end > self._gap
            )
            .withColumn("burst_no", F.count_if("follows_pause").over(plant_window))
            .groupBy("plant", "burst_no")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("row_count").alias("row_count"),
                F.sum("work_items").alias("work_items"),
                (F.count("slot") > 0).alias("is_touched"),
            )
            .drop("burst_no")
        )

    def _recounted(self, bursts: DataFrame) -> DataFrame:
        """Recount each burst's messages and distinct IDs, reading only the overlapping files."""
        burst_buckets = bursts.withColumn("slot", _explode_time_buckets(self._gap))
        return (
            self._locks.read_around(burst_buckets.select("slot"))
            .withColumn("slot", _time_bucket("second", self._gap))
            .join(burst_buckets, ["plant", "slot"])
            .groupBy("plant", "first", "last")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count_distinct("id").alias("work_items"),
            )
        )


def _time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains a time given in seconds."""
    return F.floor(F.col(time_col) / bucket_seconds)


def _explode_time_buckets(bucket_seconds: int) -> Column:
    return F.explode(
        F.sequence(
            _time_bucket("first", bucket_seconds), _time_bucket("last", bucket_seconds)
        )
    )
