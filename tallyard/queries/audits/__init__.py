"""Data quality checks on the inputs, and reconciliation of the report against them."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators import quality, reconciliation, stewardship, taxonomy
from tallyard.queries.inputs import Inputs


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped by loading, cleaning, the plant join and the agent filter."""
    return reconciliation.build_stage_funnel(_plant_row_counts(spark, data_dir))


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and added by the plant lookup join."""
    return reconciliation.build_join_audit(_plant_row_counts(spark, data_dir))


def orphan_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all plants that have incidents but are missing from the lookup."""
    return reconciliation.find_orphan_plants(_plant_row_counts(spark, data_dir))


def orphan_plant_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five orphan plants that a report run logs as examples."""
    return reconciliation.get_orphan_examples(_plant_row_counts(spark, data_dir))


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or incomplete plant lookup entries, and the incident rows each affects."""
    plants = Inputs(spark, data_dir).read("plants")
    return reconciliation.find_lookup_conflicts(
        _plant_row_counts(spark, data_dir), plants
    )


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows per category, in descending order."""
    inputs = Inputs(spark, data_dir)
    return taxonomy.compute_category_distribution(inputs.detail(), inputs.taxonomy())


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detail rows whose task is and is not mapped in the taxonomy."""
    inputs = Inputs(spark, data_dir)
    return taxonomy.compute_category_coverage(inputs.detail(), inputs.taxonomy())


def unmapped_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find task texts missing from the taxonomy, each with its closest mapped task."""
    inputs = Inputs(spark, data_dir)
    return taxonomy.find_unmapped_tasks(inputs.read("incidents"), inputs.taxonomy())


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows per source system."""
    return quality.count_rows_by_source(Inputs(spark, data_dir).detail())


def agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detail rows for each team agent in the report."""
    return quality.count_rows_by_agent(Inputs(spark, data_dir).detail())


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much invalid and reversed dates lower each agent's mean days spent."""
    return quality.summarize_date_anomalies(Inputs(spark, data_dir).detail())


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, exact duplicates, distinct plants and distinct tasks in the raw incidents."""
    return quality.profile_data_quality(Inputs(spark, data_dir).read("incidents"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the raw incidents."""
    return quality_profile(spark, data_dir).select("duplicate_count")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the raw incidents."""
    return quality.count_nulls(Inputs(spark, data_dir).read("incidents"))


def id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated within a month, and the columns in which their rows differ."""
    return quality.find_id_conflicts(Inputs(spark, data_dir).read("incidents"))


def misspelt_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agent codes dropped from the report only because of case or whitespace differences."""
    inputs = Inputs(spark, data_dir)
    return stewardship.find_misspelt_agents(
        inputs.cleaned(), inputs.read("team_agents")
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detail rows whose quantity exceeds 100 times the typical quantity for their product."""
    return stewardship.find_quantity_outliers(Inputs(spark, data_dir).detail())


def stronghold_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plants whose trading area in the detail rows differs from the one in the lookup."""
    return stewardship.find_stronghold_conflicts(Inputs(spark, data_dir).detail())


def late_reported_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's work items that first appeared in a later month's extract."""
    return stewardship.find_late_reported_items(
        Inputs(spark, data_dir).read("incidents")
    )


def _plant_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return reconciliation.count_rows_by_plant(inputs.read("incidents"), inputs.scope())
