"""Running totals and next-row lookups for groups that may be too large for one task.

A standard window sends a whole group to one task. Here the rows are first range-partitioned into
roughly equal sizes, so a skewed group spans many ranges. Windows run within each range, and only
summary rows are exchanged between ranges. Both public functions eagerly trigger a Spark job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName
from tallyard.runtime import cached
from tallyard.storage.scratch import materialize

_RANGE_ID_COLUMN = "_slice"


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_column: str,
) -> DataFrame:
    """Add the rank ``place``, plus ``running_total`` and ``group_total`` of ``value_column``.

    The running total includes the current row. The ``by`` keys must not be null, and ``order_by``
    must be unique within each group.
    """
    partitioned = _assign_range_ids(df, [*by, *order_by])
    group_window = Window.partitionBy(*by)
    offset_window = group_window.orderBy(_RANGE_ID_COLUMN)
    offsets = (
        partitioned.groupBy(_RANGE_ID_COLUMN, *by)
        .agg(F.count("*").alias("_rows"), F.sum(value_column).alias("_amount"))
        .select(
            _RANGE_ID_COLUMN,
            *by,
            (F.sum("_rows").over(offset_window) - F.col("_rows")).alias("place"),
            (F.sum("_amount").over(offset_window) - F.col("_amount")).alias(
                "running_total"
            ),
            F.sum("_amount").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(_RANGE_ID_COLUMN, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        "place": F.col("place") + F.row_number().over(running_window),
        "running_total": F.col("running_total")
        + F.sum(value_column).over(running_window),
    }
    with_offsets = partitioned.join(materialize(offsets), [_RANGE_ID_COLUMN, *by])
    return (
        _partition_by_range_id(with_offsets, partitioned)
        .withColumns(running_exprs)
        .drop(_RANGE_ID_COLUMN)
    )


def with_next_row(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``next``: the following row in the same group as a struct, or null for the last row.

    Rows are sorted ascending by ``order_by``, which must be unique within each group.
    """
    sort_key = [*by, *order_by]
    row_struct = F.struct(
        *sort_key, *(name for name in df.columns if name not in sort_key)
    )
    partitioned = _assign_range_ids(df, sort_key)
    # Copy each range's first row into the previous range so that lead() works across boundaries.
    boundary_rows = (
        partitioned.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(row_struct).alias("head"))
        .select(
            F.lag(_RANGE_ID_COLUMN)
            .over(Window.orderBy(_RANGE_ID_COLUMN))
            .alias(_RANGE_ID_COLUMN),
            "head.*",
        )
        .withColumn("_borrowed", F.lit(True))
    )
    return (
        _partition_by_range_id(
            partitioned.unionByName(boundary_rows, allowMissingColumns=True),
            partitioned,
        )
        .withColumn(
            "next",
            F.lead(row_struct).over(
                Window.partitionBy(_RANGE_ID_COLUMN, *by).orderBy(*order_by)
            ),
        )
        .filter(F.col("_borrowed").isNull())
        .drop(_RANGE_ID_COLUMN, "_borrowed")
    )


def _assign_range_ids(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows and add each row's partition id.

    Range boundaries come from sampling, so the result is materialised to keep them stable.
    """
    with cached(df):
        partitioned = df.repartitionByRange(*order_by)
        return materialize(
            partitioned.withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
        )


def _partition_by_range_id(df: DataFrame, partitioned: DataFrame) -> DataFrame:
    """Repartition directly by range id, since hashing the ids would load the tasks unevenly.

    Each range in ``partitioned`` is stored as one file, so the file count is the partition count.
    """
    return df.repartitionById(len(partitioned.inputFiles()), _RANGE_ID_COLUMN)
