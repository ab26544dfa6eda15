"""As-of joins and history for the plant lookup, built from full snapshots saved in some months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.enrichment import with_plant_number
from tallyard.runtime import collect_distinct_labels

_ASSIGNMENT_COLUMNS = ("plant", "coordinator", "region")


def effective_snapshot_month(snapshots: DataFrame) -> Column:
    """Return the latest ``saved_month`` on or before a row's ``report_month``, or null if none."""
    months_desc = reversed(collect_distinct_labels(snapshots, "saved_month"))
    candidates = [
        F.when(F.col("report_month") >= month, month) for month in months_desc
    ]
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def enrich_as_of(
    incidents: DataFrame,
    snapshots: DataFrame,
    attributes: Sequence[str] = ("coordinator", "region"),
) -> DataFrame:
    """Left join the lookup attributes that were in effect in each incident's month.

    The effective snapshot is the latest one on or before ``report_month``; a plant missing from it
    does not fall back to an older one. Resolving the snapshot month first makes this an equi-join.
    """
    lookup = with_plant_number(snapshots, "plant snapshots").select(
        "saved_month", "plant", F.lit(True).alias("is_matched"), *attributes
    )
    return (
        with_plant_number(incidents)
        .withColumn("saved_month", effective_snapshot_month(snapshots))
        .join(lookup, ["saved_month", "plant"], "left")
        .fillna({"is_matched": False})
    )


def build_assignment_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per plant assignment and run of consecutive snapshots.

    ``valid_from`` is the month of the run's first snapshot. ``valid_to`` (exclusive) is the month
    of the first snapshot after the run, or null if there is none.
    """
    snapshot_months = F.lit(collect_distinct_labels(snapshots, "saved_month")).cast(
        "array<string>"
    )
    assignments = (
        with_plant_number(snapshots, "plant snapshots")
        .filter(F.col("plant").isNotNull())
        .select(*_ASSIGNMENT_COLUMNS, "saved_month")
        .distinct()
        .withColumn(
            "copy_no",
            F.array_position(snapshot_months, F.col("saved_month")).cast("int"),
        )
    )
    occurrence_no = F.row_number().over(
        Window.partitionBy(*_ASSIGNMENT_COLUMNS).orderBy("copy_no")
    )
    return (
        assignments.withColumn("copies_missed", F.col("copy_no") - occurrence_no)
        .groupBy(*_ASSIGNMENT_COLUMNS, "copies_missed")
        .agg(
            F.min("saved_month").alias("valid_from"),
            F.try_element_at(snapshot_months, F.max("copy_no") + 1).alias("valid_to"),
        )
        .drop("copies_missed")
    )


def with_incident_counts(history: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``incident_rows``: the plant's incident count in each history row's validity period."""
    monthly_counts = with_plant_number(
        incidents.groupBy("plant", "report_month").count()
    )
    month = F.col("report_month")
    is_effective = (month >= F.col("valid_from")) & F.coalesce(
        month < F.col("valid_to"), F.lit(True)
    )
    return (
        history.join(monthly_counts, "plant", "left")
        .groupBy(*history.columns)
        .agg(
            F.sum(F.when(is_effective, F.col("count")).otherwise(0)).alias(
                "incident_rows"
            )
        )
    )
