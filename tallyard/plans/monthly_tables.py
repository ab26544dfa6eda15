"""Storage layout of the seven monthly report tables: one partition per table and month."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.plans.report_tables import DETAIL_TABLES, DISPLAY_HEADERS
from tallyard.runtime import run_concurrently, small_table
from tallyard.schema import quoted
from tallyard.storage.folder import HadoopDirectory
from tallyard.storage.tables import check_format, read_partitions, overwrite_partitions

_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class MonthlyTables:
    """Reads and writes tables with a ``report_month`` column, using the output folder's layout.

    Parquet is partitioned by that column. CSV files are opened standalone, so they are partitioned
    by ``period`` instead and contain exactly their table's columns, including ``report_month`` for
    the detail tables.
    """

    spark: SparkSession
    output: str
    file_format: str = "parquet"
    display_headers: bool = False

    @classmethod
    def published_in(cls, spark: SparkSession, output: str) -> "MonthlyTables":
        """Open a folder of published monthly reports using its recorded layout."""
        output_dir = HadoopDirectory(spark, output)
        if not output_dir.exists(_LAYOUT_FILE):
            raise FileNotFoundError(f"{output} holds no published monthly reports")
        return cls(spark, output, **json.loads(output_dir.read_text(_LAYOUT_FILE)))

    @property
    def layout(self) -> dict:
        """The options that define this layout."""
        return {
            "file_format": self.file_format,
            "display_headers": self.display_headers,
        }

    def record_layout(self) -> None:
        """Record the layout in a new folder. Raises if a different layout is already recorded."""
        check_format(self.file_format)
        output_dir = HadoopDirectory(self.spark, self.output)
        if not output_dir.exists(_LAYOUT_FILE):
            output_dir.create_text(_LAYOUT_FILE, json.dumps(self.layout))
        elif (
            existing_layout := json.loads(output_dir.read_text(_LAYOUT_FILE))
        ) != self.layout:
            raise ValueError(
                f"{self.output} was published with {existing_layout}, not {self.layout}"
            )

    def write(
        self, tables: Mapping[str, DataFrame], months: Sequence[str]
    ) -> dict[str, DataFrame]:
        """Overwrite the given month partitions of each table, and return them as read back."""
        write_tasks = {
            name: partial(self._write, name, df, months) for name, df in tables.items()
        }
        return run_concurrently(self.spark, write_tasks)

    def read(
        self, name: str, template_df: DataFrame, months: Sequence[str]
    ) -> DataFrame:
        """Read the given months of a stored table, using the schema of ``template_df``."""
        stored_df = read_partitions(
            self._filed(name, template_df), periods=months, **self._place(name)
        )
        return self._unfiled(stored_df, template_df)

    def column_manifest(
        self, tables: Mapping[str, DataFrame], months: Sequence[str]
    ) -> DataFrame:
        """Return each column's position, header, and row and non-null counts by month and table."""
        return union_by_name(
            self._columns(name, df, months) for name, df in tables.items()
        )

    def _write(self, name: str, df: DataFrame, months: Sequence[str]) -> DataFrame:
        stored_df = overwrite_partitions(
            self._filed(name, df), periods=months, **self._place(name)
        )
        return self._unfiled(stored_df, df)

    def _columns(self, name: str, df: DataFrame, months: Sequence[str]) -> DataFrame:
        columns = _output_columns(name, df)
        headers = F.lit([self._headers(name).get(column, column) for column in columns])
        counts = df.groupBy("report_month").agg(
            F.count("*").alias("rows"),
            F.array(*(F.count(quoted(column)) for column in columns)).alias("filled"),
        )
        return (
            small_table(self.spark, zip(months), "report_month string")
            .join(counts, "report_month", "left")
            .select("*", F.posexplode(headers).alias("at", "header"))
            .select(
                "report_month",
                F.lit(name).alias("table_name"),
                (F.col("at") + 1).alias("column_no"),
                "header",
                F.coalesce("rows", F.lit(0)).alias("row_count"),
                F.coalesce(F.get("filled", "at"), F.lit(0)).alias("filled_cells"),
            )
        )

    @property
    def _folder_column(self) -> str:
        return "report_month" if self.file_format == "parquet" else "period"

    def _headers(self, name: str) -> Mapping[str, str]:
        return DISPLAY_HEADERS[name] if self.display_headers else {}

    def _place(self, name: str) -> dict:
        return {
            "path": f"{self.output}/{name}",
            "column": self._folder_column,
            "file_format": self.file_format,
            "headers": self._headers(name),
        }

    def _filed(self, name: str, df: DataFrame) -> DataFrame:
        if self.file_format == "parquet":
            return df
        partition_col = F.col("report_month").alias(self._folder_column)
        return df.select(partition_col, *map(quoted, _output_columns(name, df)))

    def _unfiled(self, stored_df: DataFrame, template_df: DataFrame) -> DataFrame:
        with_month_df = stored_df.withColumn("report_month", F.col(self._folder_column))
        return with_month_df.select(*map(quoted, template_df.columns))


def _output_columns(name: str, df: DataFrame) -> list[str]:
    """Return the output columns. Summary tables use ``report_month`` only for partitioning."""
    return [
        column
        for column in df.columns
        if column != "report_month" or name in DETAIL_TABLES
    ]
