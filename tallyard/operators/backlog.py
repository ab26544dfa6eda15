"""Backlog metrics: open items over time, aging and resolution times.

``items`` comes from ``get_current_items``, or from ``prepare_items`` applied to the rows of a
``WorkItemStore``. Windows partitioned by plant contain one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.dates import days_to_date, serial_to_days, usable_serial
from tallyard.functions.numbers import normalize_plant_number, null_safe_sum
from tallyard.operators.enrichment import with_plant_number
from tallyard.operators.grouped import drop_null_keys
from tallyard.operators.ordering import with_running_total
from tallyard.operators.work_items import is_open
from tallyard.rules import INVENTORY
from tallyard.storage.scratch import materialize


def latest_start_day(incidents: DataFrame) -> Column:
    """Return the day serial of the latest start date, for use as the dataset's as-of date."""
    return incidents.agg(F.max(serial_to_days("start_date"))).scalar()


def open_backlog_daily(items: DataFrame) -> DataFrame:
    """Count opened, closed and open items per plant and day, from the first to the last start date.

    An item whose end date precedes its start date is treated as closed on its start date.
    """
    open_day = serial_to_days("start_date")
    close_day = F.when(~is_open(), F.greatest(open_day, serial_to_days("end_date")))
    events = F.stack(
        F.lit(2), open_day, F.lit(1), F.lit(0), close_day, F.lit(0), F.lit(1)
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("opened_items", "closed_items")]
    daily_counts = materialize(
        with_plant_number(items)
        .filter(F.col("plant").isNotNull() & open_day.isNotNull())
        .select("plant", events.alias("day", "opened_items", "closed_items"))
        .filter(F.col("day").isNotNull())
        .groupBy("plant", "day")
        .agg(*sum_exprs)
    )
    starts = daily_counts.filter("opened_items > 0")
    first_day = starts.agg(F.min("day")).scalar()
    last_day = starts.agg(F.max("day")).scalar()
    date_spine = (
        daily_counts.select("plant")
        .distinct()
        .withColumn("days", F.sequence(first_day, last_day))
        .select("plant", F.explode("days"), F.lit(0), F.lit(0))
    )
    running_window = Window.partitionBy("plant").orderBy("day")
    return (
        daily_counts.filter(F.col("day") <= last_day)
        .union(date_spine)
        .groupBy("plant", "day")
        .agg(*sum_exprs)
        .select(
            "plant",
            days_to_date("day").alias("backlog_day"),
            "opened_items",
            "closed_items",
            F.sum(F.col("opened_items") - F.col("closed_items"))
            .over(running_window)
            .alias("open_items"),
        )
    )


def backlog_aging(
    items: DataFrame, as_of_day: Column | int, bucket_ends: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count open items per agent and category, bucketed by age on the day serial ``as_of_day``."""
    age = F.col("age")
    bucket_starts = [0, *(end + 1 for end in bucket_ends)]
    bucket_counts = [
        F.count_if(age.between(start, end)).alias(f"age_{start}_{end}")
        for start, end in zip(bucket_starts, bucket_ends)
    ]
    return (
        items.filter(is_open() & usable_serial("start_date").isNotNull())
        .withColumn("age", (as_of_day - serial_to_days("start_date")).cast("long"))
        .groupBy("agent", "category")
        .agg(
            F.count("*").alias("open_items"),
            *bucket_counts,
            F.count_if(age > bucket_ends[-1]).alias(f"age_over_{bucket_ends[-1]}"),
            F.max(age).alias("max_age"),
        )
    )


def unposted_stock(items: DataFrame) -> DataFrame:
    """Sum open inventory quantities per plant, product and unit, counting each item once."""
    return (
        with_plant_number(items.filter((F.col("category") == INVENTORY) & is_open()))
        .filter(F.col("plant").isNotNull())
        .groupBy("plant", "product_code", "unit")
        .agg(
            F.count("*").alias("open_items"),
            null_safe_sum("delivery_quantity").alias("quantity"),
            days_to_date(F.min(serial_to_days("ticket_date"))).alias(
                "oldest_ticket_day"
            ),
        )
    )


def resolution_percentiles(
    items: DataFrame,
    by: Sequence[str] = ("agent", "category"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of resolution time, in days, for finished items.

    Spark's ``percentile`` collects a group's values in one buffer; this distributes the ranking
    across tasks.
    """
    duration_counts = (
        drop_null_keys(items, by)
        .withColumn("days", usable_serial("end_date") - usable_serial("start_date"))
        .filter(F.col("days") >= 0)
        .groupBy(*by, "days")
        .count()
    )
    scaled_rank = F.col("running_total") * 100
    total = F.col("group_total")
    percentile_exprs = [
        F.min(F.when(scaled_rank >= total * percentile, F.col("days"))).alias(
            f"p{percentile}_days"
        )
        for percentile in percentiles
    ]
    return (
        with_running_total(duration_counts, by, ["days"], "count")
        .groupBy(*by)
        .agg(
            F.sum("count").alias("work_items"),
            *percentile_exprs,
            F.max("days").alias("max_days"),
        )
    )


def get_item_start_days(incidents: DataFrame) -> DataFrame:
    """Select ``id``, ``plant`` number and start ``day`` serial, dropping rows where any is null."""
    return incidents.select(
        "id",
        normalize_plant_number().alias("plant"),
        serial_to_days("start_date").alias("day"),
    ).filter("id IS NOT NULL AND day IS NOT NULL AND plant IS NOT NULL")


def detect_plant_spikes(
    incidents: DataFrame, baseline_days: int = 28, factor: float = 3, min_items: int = 5
) -> DataFrame:
    """Return the days on which a plant's item count exceeds ``factor`` times its trailing mean.

    Days too early in the data to have a full baseline window are excluded.
    """
    daily_counts = materialize(
        get_item_start_days(incidents)
        .groupBy("plant", "day")
        .agg(F.count_distinct("id").alias("work_items"))
    )
    baseline_window = (
        Window.partitionBy("plant").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    item_count = F.col("work_items")
    baseline_total = F.col("recent")
    return (
        daily_counts.withColumn(
            "recent", F.coalesce(F.sum(item_count).over(baseline_window), F.lit(0))
        )
        .filter(
            (item_count >= min_items)
            & (item_count * baseline_days > baseline_total * factor)
        )
        .filter(F.col("day") >= daily_counts.agg(F.min("day") + baseline_days).scalar())
        .select(
            "plant",
            days_to_date("day").alias("start_day"),
            item_count,
            (baseline_total / baseline_days).alias("baseline"),
        )
    )
