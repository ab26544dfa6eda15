"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyard.storage.folder import TemporaryHadoopDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that all executors can access until the application exits.

    It is created under ``spark.checkpoint.dir``, which may only be unset in local mode.
    """
    return _create_temp_dir(spark, label).path


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    Besides truncating the lineage, this gives the planner accurate size statistics. A join
    broadcasts the result only if it is under the session's threshold. Otherwise both sides are
    reshuffled, which is the only join plan in which adaptive query execution splits skewed keys.
    """
    return _write_and_reload(df, _create_temp_dir(df.sparkSession, "step"))


class Workspace:
    """Context manager that stores a computation's intermediate tables and deletes them on exit.

    DataFrames used after the block must not depend on them: call ``materialize`` on those first.
    """

    def __init__(self):
        self._held: list[tuple[DataFrame, TemporaryHadoopDirectory]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*(df for df, _ in self._held))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame, keeping its files until it is released or the block exits."""
        folder = _create_temp_dir(df.sparkSession, "step")
        materialized_df = _write_and_reload(df, folder)
        self._held.append((materialized_df, folder))
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files behind DataFrames returned by ``store``. Do not read them afterwards."""
        released_ids = {id(df) for df in dfs}
        for df, folder in self._held:
            if id(df) in released_ids:
                folder.remove()
        self._held = [entry for entry in self._held if id(entry[0]) not in released_ids]


def _create_temp_dir(spark: SparkSession, label: str) -> TemporaryHadoopDirectory:
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return TemporaryHadoopDirectory(
        spark, root or tempfile.gettempdir(), f"tallyard-{label}"
    )


def _write_and_reload(df: DataFrame, folder: TemporaryHadoopDirectory) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
