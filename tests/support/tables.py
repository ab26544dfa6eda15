"""Build small test tables from dictionaries. Omitted columns default to null."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.schema import INCIDENTS
from tallyard.sources.tables import TABLE_SCHEMAS


def make_incident(**overrides) -> dict:
    """Build an incident record that defaults to the August 2025 extract."""
    return {
        "report_month": "2025-08",
        "extracted_at": datetime(2025, 9, 1),
        **overrides,
    }


def make_dataframe(
    spark: SparkSession, records: list[dict], schema: StructType = INCIDENTS
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet_file(
    path: Path, records: list[dict], schema: StructType = INCIDENTS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_data_dir(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given tables to a data directory, with empty files for all other tables."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def count_rows_written(folder: str, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows in the new Parquet files it writes under ``folder``."""
    existing_files = set(Path(folder).rglob("*.parquet"))
    action()
    new_files = set(Path(folder).rglob("*.parquet")) - existing_files
    return sum(pq.read_metadata(file).num_rows for file in new_files)
