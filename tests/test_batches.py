"""Tests for user-defined batch transforms and unions by column name."""

import math

import pytest

from tallyard.operators.batches import union_by_name, map_batches
from tallyard.runtime import small_table
from tests.support.compare import assert_rows_equal, rows

RECORDS = [(2**60 + 1, math.nan), (None, None), (3, 1.5)]
SCHEMA = "id bigint, quantity double"


@pytest.mark.parametrize("batch_rows", [1, 1000])
def test_identity_transform_preserves_values(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    input_df = small_table(spark, RECORDS, SCHEMA).coalesce(1)
    assert_rows_equal(map_batches(input_df, lambda batch: batch), RECORDS)


def test_transform_can_change_row_count_and_schema(spark):
    def transform(batch):
        with_id = batch.dropna(subset="id")
        return with_id.loc[with_id.index.repeat(2)].assign(
            note="seen", next_id=lambda pdf: pdf["id"] + 1
        )

    schema = "next_id bigint, note string"
    result_df = map_batches(small_table(spark, RECORDS, SCHEMA), transform, schema)
    assert_rows_equal(result_df, [(4, "seen"), (2**60 + 2, "seen")] * 2)
    empty_df = map_batches(small_table(spark, [], SCHEMA), transform, schema)
    assert (empty_df.columns, rows(empty_df)) == (["next_id", "note"], [])


def test_union_by_name_fills_missing_columns_with_null(spark):
    first_df = small_table(spark, [(1, "a")], "id int, note string")
    second_df = small_table(spark, [("b", 2)], "extra string, id int")
    assert rows(union_by_name([first_df, second_df, first_df])) == [
        (1, "a", None)
    ] * 2 + [(2, None, "b")]
