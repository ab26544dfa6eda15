"""Standalone queries for each step that prepares incidents for reporting."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyard.functions import dates, numbers, text
from tallyard.operators import batches, cleaning, enrichment, lookup_versions
from tallyard.queries.inputs import Inputs
from tallyard.sources.tables import read_incidents, read_plants


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its normalised text, used to group equivalent issues."""
    normalized = text.normalize_text("work_item_text").alias("normalized_text")
    return (
        Inputs(spark, data_dir)
        .read("incidents")
        .select("id", "work_item_text", normalized)
    )


def canonical_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with a copy normalised for case, whitespace and invisible characters."""
    canonical = text.canonical_whitespace("work_item_text").alias("canonical_text")
    return (
        Inputs(spark, data_dir)
        .read("incidents")
        .select("id", "work_item_text", canonical)
    )


def drop_phrase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out lock messages and return the rest with the canonical text used for matching."""
    filtered_df = cleaning.drop_phrase_rows(Inputs(spark, data_dir).read("incidents"))
    canonical = text.canonical_whitespace("work_item_text").alias("canonical_text")
    return filtered_df.select("id", "report_month", "work_item_text", canonical)


def clean_incidents(
    spark: SparkSession, data_dir: str, counts: Observation | str = "clean_incidents"
) -> DataFrame:
    """Normalise incident text and filter out lock messages.

    Missing columns are logged. Kept and removed row counts are reported to ``counts``.
    """
    incidents = read_incidents(
        spark, Inputs(spark, data_dir).path("incidents"), required=()
    )
    return cleaning.clean_incidents(incidents, counts=counts)


def filter_agents(
    spark: SparkSession,
    data_dir: str,
    agents: enrichment.Agents | None = None,
    counts: Observation | str = "filter_agents",
) -> DataFrame:
    """Filter incidents to the given ``agents``, defaulting to the team's agents.

    Input, kept and removed row counts are reported to ``counts``.
    """
    inputs = Inputs(spark, data_dir)
    allowed_agents = inputs.read("team_agents") if agents is None else agents
    return enrichment.filter_agents(inputs.read("incidents"), allowed_agents, counts)


def coerce_plant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw plant value with its parsed plant number, if any, and row count."""
    return (
        Inputs(spark, data_dir)
        .read("incidents")
        .where(F.col("plant").isNotNull())
        .groupBy(F.col("plant").alias("plant_text"))
        .agg(F.count("*").alias("row_count"))
        .select(
            "plant_text",
            numbers.normalize_plant_number("plant_text").alias("plant"),
            "row_count",
        )
    )


def enrich_with_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw incidents to the plant lookup, adding coordinator, region and market."""
    inputs = Inputs(spark, data_dir)
    incidents = read_incidents(spark, inputs.path("incidents"), required=["plant"])
    return enrichment.enrich_with_plants(
        incidents, read_plants(spark, inputs.path("plants"))
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident with its coordinator and region as of its report month."""
    inputs = Inputs(spark, data_dir)
    incidents = inputs.read("incidents")
    snapshots = inputs.read("plant_snapshots")
    return lookup_versions.enrich_as_of(incidents, snapshots).select(
        "id",
        "report_month",
        "plant",
        "agent",
        "saved_month",
        "is_matched",
        "coordinator",
        "region",
    )


def categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the task category to each raw incident."""
    inputs = Inputs(spark, data_dir)
    return enrichment.categorize(inputs.read("incidents"), inputs.taxonomy())


def calculated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive timestamps, calendar parts, ticket age, completion flag and key for each incident."""
    enriched_df = enrichment.add_calculated_fields(
        Inputs(spark, data_dir).read("incidents")
    )
    return enrichment.with_plant_number(enriched_df).select(
        *(
            "id",
            "plant",
            "ticket",
            "start_ts",
            "ticket_ts",
            "year",
            "month",
            "month_name",
            "week",
        ),
        *("days_since_ticket", "is_completed", "incident_id"),
    )


def serial_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each incident's start, ticket and end serial dates to timestamps."""
    timestamp_cols = [
        dates.serial_to_timestamp(f"{prefix}_date").alias(f"{prefix}_ts")
        for prefix in ("start", "ticket", "end")
    ]
    return Inputs(spark, data_dir).read("incidents").select("id", *timestamp_cols)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and ISO week of each incident's start date."""
    return calculated_fields(spark, data_dir).select(
        "id", "year", "month", "month_name", "week"
    )


def days_since_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from each incident's ticket (delivery) date to its start date."""
    ticket_age = dates.days_between("ticket_date", "start_date").alias(
        "days_since_ticket"
    )
    return Inputs(spark, data_dir).read("incidents").select("id", ticket_age)


def days_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's duration in whole days, as used in the scorecard."""
    duration = dates.days_spent().alias("days_spent")
    return Inputs(spark, data_dir).read("incidents").select("id", duration)


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out lock messages by applying a pandas function to each batch of incidents."""
    return batches.map_batches(
        Inputs(spark, data_dir).read("incidents"), batches.make_phrase_filter()
    )
