"""SCD Type 2 history of plant coordinator assignments, built from plant lookup snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.lookup_versions import build_assignment_history
from tallyard.schema import PLANT_SNAPSHOTS
from tallyard.storage.batch_table import BatchTable

_HISTORY_SCHEMA = "plant bigint, coordinator string, region string, valid_from string, valid_to string"


class LookupStore:
    """Stores the history and its snapshots, so late or corrected snapshots are applied in order."""

    def __init__(self, spark: SparkSession, path: str):
        self._copies = BatchTable(
            spark, f"{path}/copies", PLANT_SNAPSHOTS, "saved_month"
        )
        self._history = BatchTable(spark, f"{path}/history", _HISTORY_SCHEMA)

    def merge(self, snapshots: DataFrame) -> None:
        """Merge full snapshots, closing ended assignments and opening new ones.

        A snapshot overwrites any existing snapshot saved in the same month.
        """
        self._copies.replace(
            snapshots, partitions=self._copies.partitions_of(snapshots)
        )
        self._history.replace(build_assignment_history(self._copies.read()))

    def read(self) -> DataFrame:
        """Return each assignment with its ``valid_from`` and ``valid_to`` months."""
        return self._history.read()
