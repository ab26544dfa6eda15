"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import usable_serial
from tallyard.operators.grouped import drop_null_keys

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14

# Key columns of each distinct-count sketch. Rows in which the last column is null are skipped.
_DISTINCT_KEYS = {
    "work_items": ("id",),
    "tickets": ("plant", "ticket"),
    "customers": ("sold_to_party",),
}

# Frequent-item sketches are merged in this many groups first, so no task merges all of them.
_MERGE_GROUPS = 256


def build_workload_sketches(
    detail: DataFrame, by: Sequence[str] = ("agent", "report_month")
) -> DataFrame:
    """Compute each group's row count and HyperLogLog sketches of work items, tickets and customers."""
    # Values are hashed first because the sketch would skip the empty string.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns)), _REGISTER_BITS
        ).alias(name)
        for name, columns in _DISTINCT_KEYS.items()
    ]
    return (
        drop_null_keys(detail, by)
        .groupBy(*by)
        .agg(F.count("*").alias("row_count"), *sketches)
    )


def estimate_workload(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge any subset of workload sketches into approximate distinct counts per group."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_KEYS
    ]
    return sketches.groupBy(*by).agg(F.sum("row_count").alias("row_count"), *estimates)


def approx_ticket_delay(
    detail: DataFrame,
    by: Sequence[str] = ("region", "category"),
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of the days from the delivery ticket date to the work item's end date."""
    estimates = F.percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], ceil(1 / rank_error)
    )
    percentile_columns = [
        estimates[i].alias(f"p{percentile}_days")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        drop_null_keys(detail, by, ["ticket_date", "end_date"])
        .withColumn("delay", usable_serial("end_date") - usable_serial("ticket_date"))
        .filter(F.col("delay").isNotNull())
        .groupBy(*by)
        .agg(F.count("*").alias("row_count"), *percentile_columns)
    )


def approx_top_issues(cleaned: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the normalised texts that occur in at least ``min_share`` of the rows with non-empty text.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of the rows, here
    a tenth of ``min_share``. So there are no false negatives, and no text with a share below
    ``0.8 * min_share`` is returned.
    """
    max_error = min_share / 10
    num_counters = F.lit(ceil(3.5 / max_error))
    threshold = min_share - max_error
    issue = F.when(F.col("work_item_text") != "", F.col("work_item_text"))
    merge_group = F.spark_partition_id() % _MERGE_GROUPS
    partial_sketches = (
        cleaned.select(issue.alias("issue"), merge_group.alias("group"))
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("issue"), num_counters
            ).alias("sketch"),
            F.count("issue").alias("rows"),
        )
    )
    # Combining zero sketches raises an error, so group by a constant: empty input yields no group.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), num_counters
    )
    return merged.select(
        F.inline(frequent_items).alias("issue", "approx_rows"), "total_rows"
    ).filter(
        F.col("issue").isNotNull()
        & (F.col("approx_rows") >= F.col("total_rows") * threshold)
    )
