"""Summaries of the detail table by agent, coordinator, plant, region and customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import days_spent, serial_to_date
from tallyard.functions.numbers import (
    percent,
    percent_text,
    null_safe_sum,
    round_two_decimals,
)
from tallyard.operators.enrichment import is_completed
from tallyard.operators.grouped import (
    BY_AGENT,
    drop_null_keys,
    most_frequent,
    percent_of_group,
    top_k_per_group,
)
from tallyard.rules import CROSSTAB_CATEGORIES, MIX_CATEGORIES
from tallyard.runtime import collect_distinct_labels


def count_incidents(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows with a non-null id per group as ``incidents``. Groups with only null ids get 0."""
    return (
        drop_null_keys(detail, keys, ["id"])
        .groupBy(*keys)
        .agg(F.count("id").alias("incidents"))
    )


def compute_incident_shares(
    detail: DataFrame, dimensions: Sequence[str], by: Sequence[str] = BY_AGENT
) -> DataFrame:
    """Count incidents per group and ``dimensions``, with their percentage of the group as ``pct``."""
    return count_incidents(detail, [*by, *dimensions]).withColumn(
        "pct", percent_of_group("incidents", by)
    )


def get_top_plants(
    detail: DataFrame, by: Sequence[str] = BY_AGENT, k: int = 3
) -> DataFrame:
    """Return each group's top ``k`` (plant, category) pairs, with their share of its incidents."""
    shares = compute_incident_shares(detail, ["plant", "category"], by)
    return top_k_per_group(
        shares, by, [F.desc("incidents"), "plant", "category"], k
    ).select(
        *by, "plant", "category", percent_text(F.col("pct")).alias("pct"), "incidents"
    )


def compute_issue_mix(
    detail: DataFrame,
    by: Sequence[str] = BY_AGENT,
    categories: Sequence[str] = MIX_CATEGORIES,
) -> DataFrame:
    """Compute the percentage of each group's incidents in each of ``categories``, and their total."""
    return compute_mix_from_counts(
        count_incidents(detail, [*by, "category"]), by, categories
    )


def compute_mix_from_counts(
    counts: DataFrame,
    by: Sequence[str] = BY_AGENT,
    categories: Sequence[str] = MIX_CATEGORIES,
) -> DataFrame:
    """Compute the issue mix from pre-aggregated ``incidents`` per group and category.

    Categories outside ``categories`` count in the denominator only, so the total can be below 100%.
    A category without rows shows '0%', and one whose rows all have a null id shows '0.0%'.
    """
    group_total = F.sum("incidents")
    category_counts = [
        F.sum(F.when(F.col("category") == name, F.col("incidents")))
        for name in categories
    ]
    shares = [
        percent(F.coalesce(count, F.lit(0)), group_total) for count in category_counts
    ]
    share_columns = [
        F.when(count.isNull(), "0%").otherwise(percent_text(share)).alias(name.lower())
        for name, count, share in zip(categories, category_counts, shares)
    ]
    total_share = percent_text(round_two_decimals(sum(shares, F.lit(0.0))))
    return counts.groupBy(*by).agg(*share_columns, total_share.alias("total"))


def build_coordinator_summary(
    detail: DataFrame, by: Sequence[str] = ("coordinator",)
) -> DataFrame:
    """Aggregate incidents, quantity and completions per group and category.

    Completed rows are counted even if their id is null, so the completion rate can exceed 100.
    """
    keys = [*by, "category"]
    return (
        drop_null_keys(detail, keys, ["id", "delivery_quantity", "object_type"])
        .groupBy(*keys)
        .agg(
            F.count("id").alias("total_incidents"),
            null_safe_sum("delivery_quantity").alias("total_quantity"),
            F.count_if(is_completed()).alias("completed_count"),
        )
        .withColumn("completion_rate", percent("completed_count", "total_incidents"))
    )


def build_category_crosstab(
    detail: DataFrame,
    by: Sequence[str] = ("coordinator", "plant"),
    categories: Sequence[str] | None = CROSSTAB_CATEGORIES,
) -> DataFrame:
    """Pivot each group's incident counts by category, and add a total over all categories.

    With ``categories=None`` the pivot values are collected from the data, which costs an extra pass.
    """
    counts = count_incidents(detail, [*by, "category"])
    if categories is None:
        categories = collect_distinct_labels(counts, "category")
    category = F.col("category")
    incidents = F.col("incidents")
    pivot_columns = [
        F.sum(F.when(category == name, incidents).otherwise(0)).alias(name.lower())
        for name in categories
    ]
    return counts.groupBy(*by).agg(*pivot_columns, F.sum(incidents).alias("total"))


def build_region_rollup(detail: DataFrame) -> DataFrame:
    """Aggregate metrics per plant, with subtotals per market and region and a grand total."""
    keys = ("region", "market_name", "plant")
    group_level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("market_name") == 1, "region")
        .when(F.grouping("plant") == 1, "market")
        .otherwise("plant")
    )
    metrics = {
        "row_count": F.count("*"),
        "work_items": F.count_distinct("id"),
        "completed_rows": F.count_if("is_completed"),
        "avg_days_spent": F.avg("days"),
    }
    return (
        detail.select(
            *keys,
            "id",
            is_completed().alias("is_completed"),
            days_spent().alias("days")
        )
        .rollup(*keys)
        .agg(
            group_level.alias("group_level"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .filter(F.col("row_count") > 0)
        .select("group_level", *keys, *metrics)
    )


def compute_category_trend(detail: DataFrame) -> DataFrame:
    """Count new work items per plant, category and start month.

    Includes the month-over-month change and a rolling three-month total.
    """
    monthly = (
        detail.withColumn("month", F.trunc(serial_to_date("start_date"), "month"))
        .filter("id IS NOT NULL AND month IS NOT NULL")
        .groupBy("plant", "category", "month")
        .agg(F.count_distinct("id").alias("work_items"))
    )
    month_window = Window.partitionBy("plant", "category").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    previous_items = F.coalesce(
        F.sum("work_items").over(month_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return monthly.select(
        "plant",
        "category",
        F.date_format("month", "yyyy-MM").alias("start_month"),
        "work_items",
        previous_items.alias("previous_items"),
        (
            F.try_divide(F.col("work_items") - previous_items, previous_items) * 100
        ).alias("change_pct"),
        F.sum("work_items")
        .over(month_window.rangeBetween(-2, 0))
        .alias("three_month_items"),
    )


def get_top_customers(detail: DataFrame, k: int = 10) -> DataFrame:
    """Return each category's top ``k`` customers by work item count, with their most frequent name."""
    keys = ("category", "sold_to_party")
    dimensions = ("id", "plant", "customer_name")
    partials = (
        drop_null_keys(detail, [*keys, "id"], dimensions)
        .groupingSets(
            [[*keys, dimension] for dimension in dimensions], *keys, *dimensions
        )
        .agg(F.count("*").alias("row_count"))
    )
    name_counts = partials.groupBy(*keys, "customer_name").agg(
        F.count("id").alias("work_items"),
        F.count("plant").alias("plant_count"),
        F.sum("row_count").alias("row_count"),
    )
    customers = name_counts.groupBy(*keys).agg(
        most_frequent("customer_name", "row_count")["value"].alias("customer_name"),
        F.sum("work_items").alias("work_items"),
        F.sum("plant_count").alias("plant_count"),
    )
    return top_k_per_group(
        customers, ["category"], [F.desc("work_items"), "sold_to_party"], k
    ).select(*keys, "place", "customer_name", "work_items", "plant_count")
