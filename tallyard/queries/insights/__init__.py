"""Rankings, estimates, samples and models that help prioritise fixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.models import segments, topics, volume
from tallyard.operators import issues, sampling, sketches
from tallyard.plans import training
from tallyard.queries.inputs import Inputs
from tallyard.storage.scratch import create_scratch_dir
from tallyard.storage.tables import write_table


def issue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all issues within each category, flagging the top ones that cover 80% of its rows."""
    return issues.build_issue_pareto(Inputs(spark, data_dir).detail())


def issue_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelt or near-duplicate issue texts to the frequent issues they resemble."""
    return issues.find_issue_variants(Inputs(spark, data_dir).cleaned())


def issue_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from all messages and notes as candidate categories and subcategories."""
    return topics.describe_topics(
        topics.assign_topics(Inputs(spark, data_dir).categorized())
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 20 work items per agent and category."""
    return sampling.draw_stratified_sample(Inputs(spark, data_dir).detail())


def approx_agent_workload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate work item, ticket and customer counts per agent, by month and over 'all' months.

    Monthly and overall estimates both come from one stored sketch per agent and month.
    """
    output = output or create_scratch_dir(spark, "workload")
    workload_sketches = sketches.build_workload_sketches(
        Inputs(spark, data_dir).detail()
    )
    stored_sketches = write_table(workload_sketches, f"{output}/sketches")
    period_sketches = stored_sketches.withColumn(
        "report_month", F.explode(F.array("report_month", F.lit("all")))
    )
    return sketches.estimate_workload(period_sketches, ["agent", "report_month"])


def approx_ticket_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delays from delivery to item completion, per region and category."""
    return sketches.approx_ticket_delay(Inputs(spark, data_dir).detail())


def approx_top_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent issue texts without keeping a count for every distinct text."""
    return sketches.approx_top_issues(Inputs(spark, data_dir).cleaned())


def suggest_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each item's category from its text alone, and save the model and its accuracy."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "category-model")
    return training.suggest_categories(
        inputs.read("incidents"), output, inputs.taxonomy()
    )


def predict_days_spent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the days spent on each item, and save the model and its test error."""
    inputs = Inputs(spark, data_dir)
    output = output or create_scratch_dir(spark, "duration-model")
    return training.predict_days_spent(
        inputs.read("incidents"), output, inputs.taxonomy()
    )


def plant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plants into five segments by category mix; one fix may apply to a whole segment."""
    return segments.segment_plants(Inputs(spark, data_dir).categorized())


def forecast_plant_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast new work items per plant for the next four weeks, and backtest on the last four."""
    return volume.forecast_plant_volume(Inputs(spark, data_dir).cleaned())
