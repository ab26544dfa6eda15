"""Lookup joins that tolerate data skew when the lookup is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_key(own: str, listed: str) -> Column:
    """Build an equi-join condition that lets adaptive query execution split skewed partitions.

    Spark skips skew handling if an adjacent join or aggregate shares the join's partitioning. The
    extra hash comparison does not change the result, but gives the join its own partitioning.
    """
    left, right = F.col(own), F.col(listed)
    return (left == right) & (
        F.hash(_cast_to_common_type(left, right))
        == F.hash(_cast_to_common_type(right, left))
    )


def filter_by_lookup(rows: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` value exists in the same column of ``lookup`` (left semi join)."""
    lookup_keys = lookup.select(F.col(column).alias("_listed"))
    return rows.join(lookup_keys, same_key(column, "_listed"), "left_semi")


def flag_listed(
    rows: DataFrame, column: str, lookup: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether ``filter_by_lookup`` would keep the row."""
    lookup_keys = lookup.select(F.col(column).alias("_listed")).distinct()
    joined = rows.join(lookup_keys, same_key(column, "_listed"), "left")
    return joined.withColumn(flag, F.col("_listed").isNotNull()).drop("_listed")


def _cast_to_common_type(value: Column, other: Column) -> Column:
    """Cast ``value`` to the common type of both columns, since hashes depend on the data type.

    Spark coerces both branches to that type and then optimises away the unreachable one.
    """
    return F.when(F.lit(True), value).otherwise(other)
