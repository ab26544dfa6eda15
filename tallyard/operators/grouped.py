"""Shared report helpers. The window and ranking helpers run on grouped counts, not raw incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, as_column
from tallyard.functions.numbers import percent
from tallyard.schema import require_columns

BY_AGENT = ("agent",)


def drop_null_keys(
    detail: DataFrame, keys: Sequence[str], required_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null in any grouping key. Raises if a key or required column is missing."""
    require_columns(detail, [*keys, *required_columns], "detail")
    for key in keys:
        detail = detail.filter(F.col(key).isNotNull())
    return detail


def percent_of_group(value_column: str, by: Sequence[str]) -> Column:
    """Return ``value_column`` as a percentage of its group total, or null if that total is 0."""
    return percent(value_column, F.sum(value_column).over(Window.partitionBy(*by)))


def most_frequent(
    value: ColumnOrName, count_column: str, *extra_columns: str
) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value.

    The result is a struct with the ``value``, count and ``extra_columns`` of the selected row.
    Unlike ``mode``, this buffers one candidate per group regardless of cardinality.
    """
    value = as_column(value)
    candidate = F.struct(
        (-F.col(count_column)).alias("order"),
        value.alias("value"),
        count_column,
        *extra_columns
    )
    return F.min(F.when(value.isNotNull(), candidate))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark applies the per-group limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)
