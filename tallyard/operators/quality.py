"""Profile raw and reported incidents: duplicates, nulls, date anomalies and source systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tallyard.functions.dates import days_spent, usable_serial
from tallyard.functions.digests import row_digest
from tallyard.functions.text import contains_token
from tallyard.operators.grouped import BY_AGENT, drop_null_keys
from tallyard.operators.lookups import same_key
from tallyard.rules import APEX, COMMAND
from tallyard.schema import SHEET_COLUMN_NAMES, missing_columns, quoted
from tallyard.storage.scratch import materialize


def profile_data_quality(df: DataFrame) -> DataFrame:
    """Return one row of exact counts: rows, duplicate rows, distinct plants and distinct tasks.

    Rows are compared by SHA-256 digest to avoid shuffling their text. If ``plant`` or
    ``task_text`` is missing, its distinct count is 0.
    """
    missing = missing_columns(df, ["plant", "task_text"])
    padded = df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
    plant_task_counts = (
        padded.groupBy("plant", "task_text", row_digest(df.schema).alias("digest"))
        .agg(F.count("*").alias("_copies"))
        .groupBy("plant", "task_text")
        .agg(
            F.sum("_copies").alias("rows"), F.sum(F.col("_copies") - 1).alias("repeats")
        )
    )
    return plant_task_counts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total_records"),
        F.coalesce(F.sum("repeats"), F.lit(0)).alias("duplicate_count"),
        F.count_distinct("plant").alias("unique_plants"),
        F.count_distinct("task_text").alias("unique_tasks"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count null or NaN values in a single pass, returning one row per column."""
    null_counts = [
        F.count_if(_is_missing(field)).alias(field.name) for field in df.schema
    ]
    return df.agg(*null_counts).unpivot([], None, "column_name", "null_count")


def find_id_conflicts(incidents: DataFrame) -> DataFrame:
    """Return ids duplicated within a month, with the columns in which their rows differ.

    Duplicates are found from the key columns first, so only their rows are compared in full.
    """
    keys = ["report_month", "id"]
    value_columns = [name for name in SHEET_COLUMN_NAMES if name != "id"]
    keyed_rows = drop_null_keys(incidents, keys, value_columns)
    duplicate_keys = (
        keyed_rows.groupBy(*keys)
        .count()
        .filter("count > 1")
        .select(*keys)
        .toDF("_month", "_id")
    )
    join_condition = same_key("id", "_id") & (F.col("report_month") == F.col("_month"))
    duplicate_rows = keyed_rows.join(
        materialize(duplicate_keys), join_condition, "left_semi"
    )
    variants = duplicate_rows.groupBy(*keys, *value_columns).count()
    differing_columns = [
        F.when(_has_multiple_values(name), name) for name in value_columns
    ]
    return variants.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )


def summarize_date_anomalies(
    detail: DataFrame, by: Sequence[str] = BY_AGENT
) -> DataFrame:
    """Measure how much missing, placeholder and reversed dates lower each group's mean duration."""
    start = usable_serial("start_date")
    end = usable_serial("end_date")
    valid_count = F.count_if(end >= start)
    total_days = F.sum(days_spent())
    return (
        drop_null_keys(detail, by, ["start_date", "end_date"])
        .groupBy(*by)
        .agg(
            F.count_if(start.isNull()).alias("no_start_rows"),
            F.count_if(start.isNotNull() & end.isNull()).alias("no_end_rows"),
            F.count_if(end < start).alias("reversed_rows"),
            valid_count.alias("valid_rows"),
            F.try_divide(total_days, valid_count).alias("avg_days_valid"),
            F.try_divide(total_days, F.count("*")).alias("avg_days_spent"),
        )
    )


def count_rows_by_source(
    detail: DataFrame, sources: tuple[str, str] = (APEX, COMMAND)
) -> DataFrame:
    """Return one row counting the rows that mention each source system, both, or neither."""
    agg_exprs = (
        expr.alias(name) for name, expr in source_count_aggregates(sources).items()
    )
    return detail.groupBy("task_text").count().agg(*agg_exprs)


def source_count_aggregates(
    sources: tuple[str, str] = (APEX, COMMAND)
) -> dict[str, Column]:
    """Return the aggregate expressions for ``count_rows_by_source``, keyed by output column.

    They expect input that is pre-aggregated to a ``count`` per task text.
    """
    matches_first, matches_second = (
        contains_token("task_text", source) for source in sources
    )
    conditions = {
        "total": F.lit(True),
        sources[0].lower(): matches_first,
        sources[1].lower(): matches_second,
        "both": matches_first & matches_second,
        "neither": ~(matches_first | matches_second),
    }
    return {
        f"{name}_rows": F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
        for name, condition in conditions.items()
    }


def count_rows_by_agent(detail: DataFrame, by: Sequence[str] = BY_AGENT) -> DataFrame:
    """Count rows per non-null agent, sorted by agent."""
    return (
        drop_null_keys(detail, by)
        .groupBy(*by)
        .agg(F.count("*").alias("row_count"))
        .orderBy(*by)
    )


def _is_missing(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, DoubleType | FloatType):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def _has_multiple_values(name: str) -> Column:
    """Aggregate to true if the column varies within the group, treating null as a value."""
    return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
