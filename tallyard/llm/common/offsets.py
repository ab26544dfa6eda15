"""Cumulative offsets in a deterministic random order, within groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_BUCKET_BITS = 8


def with_cumulative_offset(
    df: DataFrame, output_col: str, group_col: str, order_hash: Column, amount: Column
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows in each group.

    Rows are ordered by ``order_hash``, a 64-bit row hash, and ``group_col`` must not be null. The
    hash's leading bits split each group into even buckets, at least one per shuffle partition.
    Windows run within buckets and only bucket totals are combined, so the result does not depend
    on the number of buckets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(num_partitions.bit_length(), _MIN_BUCKET_BITS)
    bucketed_df = df.withColumns({"_draw": order_hash, "_amount": amount})
    bucketed_df = bucketed_df.withColumn(
        "_bucket", F.shiftright("_draw", 64 - bucket_bits)
    )
    bucket_offsets_df = (
        bucketed_df.groupBy(group_col, "_bucket")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            group_col,
            "_bucket",
            _exclusive_running_sum([group_col], "_bucket").alias("_earlier"),
        )
    )
    return (
        bucketed_df.join(bucket_offsets_df, [group_col, "_bucket"])
        .withColumn(
            output_col,
            F.col("_earlier") + _exclusive_running_sum([group_col, "_bucket"], "_draw"),
        )
        .drop("_draw", "_amount", "_bucket", "_earlier")
    )


def _exclusive_running_sum(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(window) - F.col("_amount")
