"""Utilities for working with a Spark session."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.functions import ColumnOrName
from tallyard.schema import as_schema

T = TypeVar("T")

# Months, categories and partition labels have low cardinality; more values imply a wrong column.
MAX_LABELS = 10_000


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so the planner knows its size."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_distinct_labels(
    table: DataFrame, column: ColumnOrName, bound: int = MAX_LABELS
) -> list:
    """Collect a column's sorted distinct non-null values. Raise if there are over ``bound``."""
    rows = (
        table.select(column)
        .toDF("label")
        .dropna()
        .distinct()
        .orderBy("label")
        .take(bound + 1)
    )
    if len(rows) > bound:
        raise ValueError(f"expected at most {bound} distinct values of {column}")
    return [row.label for row in rows]


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, without truncating its lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session configuration for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently and return their results keyed by name."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
