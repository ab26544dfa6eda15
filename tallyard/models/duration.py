"""Predict work item duration in days.

The model is multiplicative: the overall mean times one factor each for the item's category, agent
and plant. Factors are fitted in sequence, each as the ratio of actual days to the days predicted so
far. Agent and plant factors are shrunk towards 1 using pseudo-counts. These are tuned on a
validation split of the training data, against a baseline that omits agents and plants. The model
is a human-readable table and has no limit on feature cardinality.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.batches import union_by_name
from tallyard.runtime import small_table
from tallyard.storage.scratch import materialize
from tallyard.storage.tables import read_table, write_table

FEATURES = ("category", "agent", "plant")

_FACTORS_SCHEMA = "feature string, level string, factor double"
_OVERALL = "overall"

# Grid of (agent, plant) pseudo-counts to search. None excludes the feature.
_PRIOR_GRID = list(product([None, 1000, 100, 10], repeat=2))
_VALIDATION_STRIDE = 4

# A candidate must beat the category-mean baseline by this many standard errors on validation data.
_SIGNIFICANCE_THRESHOLD = 3


@dataclass(frozen=True)
class DurationModel:
    """One ``factor`` per ``feature`` and ``level``, with the overall mean stored as an extra row."""

    factors: DataFrame

    @classmethod
    def train(cls, completed_df: DataFrame, path: str) -> "DurationModel":
        """Train on all items, which must have ``days_spent``, then save to ``path`` and reload."""
        spark = completed_df.sparkSession
        days = F.col("days_spent")
        is_held_out = F.pmod(F.xxhash64("*"), _VALIDATION_STRIDE) == 0
        group_stats_df = materialize(
            completed_df.withColumn("held_out", is_held_out)
            .groupBy(*FEATURES, "held_out")
            .agg(
                F.count("*").alias("items"),
                F.sum(days).alias("days"),
                F.sum(days**2).alias("squares"),
            )
        )
        overall_mean = group_stats_df.agg(F.sum("days") / F.sum("items")).first()[0]
        factor_dfs = [
            small_table(spark, [(_OVERALL, None, overall_mean)], _FACTORS_SCHEMA)
        ]
        if overall_mean:
            full_training_df = group_stats_df.withColumn("held_out", F.lit(False))
            feature_factor_dfs, _ = _fit_factors(
                full_training_df,
                overall_mean,
                [_select_best_priors(group_stats_df, overall_mean)],
            )
            factor_dfs += [df.drop("choice") for df in feature_factor_dfs]
        write_table(union_by_name(factor_dfs), f"{path}/factors")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DurationModel":
        """Load the model saved at ``path``."""
        return cls(read_table(spark, f"{path}/factors", _FACTORS_SCHEMA))

    def predict(self, items_df: DataFrame) -> DataFrame:
        """Add ``predicted_days``, null if there was no training data. Unseen levels get factor 1."""
        overall_mean = self._levels(_OVERALL).agg(F.max("factor")).scalar()
        scored_df = items_df.withColumn("predicted_days", overall_mean)
        for feature in FEATURES:
            scored_df = _apply_factors(
                scored_df, "predicted_days", feature, self._levels(feature)
            )
        return scored_df

    def _levels(self, feature: str) -> DataFrame:
        return self.factors.filter(F.col("feature") == feature).drop("feature")


def compute_prediction_errors(
    training_df: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Return one row with the RMSE of the model and of a per-category training mean baseline."""
    category_means_df = training_df.groupBy("category").agg(
        F.avg("days_spent").alias("category_mean")
    )
    overall_mean = training_df.agg(F.avg("days_spent")).scalar()
    days = F.col("days_spent")
    item_count = F.col("items")
    model_sse = F.sum((days - F.col("predicted_days")) ** 2)
    baseline_sse = F.sum(item_count * (days - F.col("baseline")) ** 2)
    errors_df = (
        scored_df.groupBy("category", days)
        .agg(F.count("*").alias("items"), model_sse.alias("error"))
        .join(category_means_df, "category", "left")
        .withColumn("baseline", F.coalesce("category_mean", overall_mean))
    )
    return errors_df.agg(
        F.coalesce(F.sum(item_count), F.lit(0)).alias("test_items"),
        F.sqrt(F.sum("error") / F.sum(item_count)).alias("model_rmse"),
        F.sqrt(baseline_sse / F.sum(item_count)).alias("baseline_rmse"),
    )


def _fit_factors(
    group_stats_df: DataFrame, overall_mean: float, priors: list[tuple]
) -> tuple[list[DataFrame], DataFrame]:
    """Fit every feature's factors for each ``choice`` of priors.

    Returns one factor table per feature, and the group statistics with predictions in ``guess``.
    """
    prior_grid = F.lit([[0, *pair] for pair in priors]).cast("array<array<double>>")
    group_stats_df = group_stats_df.select(
        "*", F.posexplode(prior_grid).alias("choice", "priors")
    )
    group_stats_df = group_stats_df.withColumn("guess", F.lit(overall_mean))
    factor_dfs = []
    for feature_index, feature in enumerate(FEATURES):
        prior_days = F.first("priors")[feature_index] * overall_mean
        ratio = (F.sum("days") + prior_days) / (
            F.sum(F.col("guess") * F.col("items")) + prior_days
        )
        grouped = group_stats_df.filter("NOT held_out").groupBy(
            "choice", _feature_level(feature)
        )
        factors_df = materialize(
            grouped.agg(ratio.alias("factor")).dropna(subset="factor")
        )
        factor_dfs.append(factors_df.withColumn("feature", F.lit(feature)))
        group_stats_df = _apply_factors(group_stats_df, "guess", feature, factors_df)
    return factor_dfs, group_stats_df


def _select_best_priors(group_stats_df: DataFrame, overall_mean: float) -> tuple:
    """Return the priors with the lowest validation error that significantly beat the baseline.

    The baseline is the first grid entry, and is returned if no candidate qualifies.
    """
    prediction = F.col("guess")
    item_count = F.col("items")
    _, fitted_df = _fit_factors(group_stats_df, overall_mean, _PRIOR_GRID)
    validation_df = fitted_df.filter("held_out").withColumn("cell", F.struct(*FEATURES))
    baseline_df = validation_df.filter("choice = 0").select(
        "cell", prediction.alias("plain")
    )
    trials = (
        validation_df.join(baseline_df, "cell")
        .groupBy("choice")
        .agg(
            F.sum(
                F.col("squares")
                - 2 * prediction * F.col("days")
                + item_count * prediction**2
            ).alias("error"),
            (
                F.sum(item_count * (prediction - F.col("plain")) ** 2)
                / F.sum(item_count)
            ).alias("departure"),
        )
        .orderBy("choice")
        .collect()
    )
    # The SSE reduction has variance 4 * SSE * mean squared difference from the baseline prediction.
    significant_trials = [
        (sse, grid_index)
        for grid_index, sse, mean_squared_diff in trials
        if trials[0].error - sse
        > _SIGNIFICANCE_THRESHOLD * 2 * abs(sse * mean_squared_diff) ** 0.5
    ]
    return _PRIOR_GRID[min(significant_trials)[1] if significant_trials else 0]


def _feature_level(feature: str) -> Column:
    return F.col(feature).cast("string").alias("level")


def _apply_factors(
    df: DataFrame, target_col: str, feature: str, factors_df: DataFrame
) -> DataFrame:
    """Multiply ``target_col`` by the factor for each row's level, using a null-safe join.

    Any additional columns in ``factors_df`` are also used as join keys.
    """
    keyed_factors_df = factors_df.withColumn("level", F.struct("level"))
    return (
        df.withColumn("level", F.struct(_feature_level(feature)))
        .join(keyed_factors_df, keyed_factors_df.drop("factor").columns, "left")
        .withColumn(target_col, F.col(target_col) * F.coalesce("factor", F.lit(1.0)))
        .select(*df.columns)
    )
