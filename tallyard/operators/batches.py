"""Run user-defined pandas batch transforms on the executors, and union DataFrames by name."""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.functions.text import WHITESPACE_PATTERN
from tallyard.rules import LOCK_PHRASE
from tallyard.schema import as_schema

BatchTransform = Callable[[pd.DataFrame], pd.DataFrame]


def map_batches(
    df: DataFrame, transform: BatchTransform, schema: StructType | str | None = None
) -> DataFrame:
    """Apply ``transform`` to each batch and union the results. Each row is in exactly one batch.

    The transform may change the row count, but must not depend on batch boundaries. Its output must
    contain the columns of ``schema``, which defaults to the input schema. Batches are Arrow-backed
    pandas DataFrames, so nullable long ids keep full precision and null stays distinct from NaN.
    """
    schema = df.schema if schema is None else as_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = transform(batch.to_pandas(types_mapper=pd.ArrowDtype))
            if len(result):
                yield from pa.Table.from_pandas(
                    result, arrow_schema, False
                ).to_batches()

    return df.mapInArrow(transform_batches, schema)


def make_phrase_filter(
    phrase: str = LOCK_PHRASE, column: str = "work_item_text"
) -> BatchTransform:
    """Return a batch transform equivalent to ``drop_phrase_rows``. The phrase must be ASCII."""
    pattern = f"{WHITESPACE_PATTERN}+".join(map(re.escape, phrase.lower().split()))

    def filter_batch(batch: pd.DataFrame) -> pd.DataFrame:
        matches = pc.match_substring_regex(
            pc.ascii_lower(pa.array(batch[column])), pattern
        )
        return batch[~matches.fill_null(False).to_numpy(zero_copy_only=False)]

    return filter_batch


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
