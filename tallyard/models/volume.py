"""Forecast each plant's weekly number of new work items.

The baseline forecast is the plant's trailing mean over recent weeks. For a small plant this is
mostly noise, whereas its long-run share of total volume is stable, so the mean may be shrunk halfway
towards a share-based estimate. Shrinkage applies only if the difference between the two is within
sampling noise, and only if it reduced the error in a backtest on the preceding weeks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.dates import days_to_date
from tallyard.operators.backlog import get_item_start_days
from tallyard.storage.scratch import materialize

# Day serial 2, 1900-01-01, was a Monday.
_FIRST_MONDAY_SERIAL = 2

# A difference of more than this many standard errors is treated as a level shift, not noise.
_NOISE_THRESHOLD = 2


def forecast_plant_volume(
    cleaned_df: DataFrame,
    horizon: int = 4,
    recent_weeks: int = 8,
    share_weeks: int = 52,
) -> DataFrame:
    """Forecast the last ``horizon`` complete weeks, with actuals, and the next ``horizon`` weeks.

    Weeks run from Monday to Sunday. Each of the two windows is forecast from earlier weeks only, so
    the first serves as a backtest for the second.
    """
    weekly_df = materialize(
        get_item_start_days(cleaned_df)
        .groupBy("plant", _week_index(F.col("day")).alias("week"))
        .agg(F.count_distinct("id").alias("items"), F.max("day").alias("last_day"))
    )
    first_incomplete_week = weekly_df.agg(_week_index(F.max("last_day") + 1)).scalar()
    origin_offsets = F.explode(F.lit([-2 * horizon, -horizon, 0]))
    weekly_by_origin_df = weekly_df.withColumn("offset", origin_offsets).withColumn(
        "origin", first_incomplete_week + F.col("offset")
    )
    candidates_df = materialize(
        _estimate_plant_volume(weekly_by_origin_df, recent_weeks, share_weeks)
        .withColumn(
            "week", F.explode(F.sequence("origin", F.col("origin") + (horizon - 1)))
        )
        .join(weekly_df, ["plant", "week"], "left")
        .fillna({"items": 0})
    )
    baseline_error, shrunk_error = (
        F.sum(F.abs(F.col("items") - F.col(name))) for name in ("own", "shrunk")
    )
    backtests_df = candidates_df.groupBy(
        (F.col("origin") + horizon).alias("origin")
    ).agg((F.round(baseline_error - shrunk_error, 6) > 0).alias("shrinking_helped"))
    forecast = F.when(F.col("shrinking_helped"), F.col("shrunk")).otherwise(
        F.col("own")
    )
    return candidates_df.join(backtests_df, "origin").select(
        "plant",
        days_to_date(F.col("week") * 7 + _FIRST_MONDAY_SERIAL).alias("week_start"),
        F.when(F.col("week") < first_incomplete_week, F.col("items")).alias(
            "actual_items"
        ),
        forecast.alias("forecast_items"),
    )


def _estimate_plant_volume(
    weekly_by_origin_df: DataFrame, recent_weeks: int, share_weeks: int
) -> DataFrame:
    """Return the recent mean (``own``) and shrinkage estimate (``shrunk``) per origin and plant."""
    item_count = F.col("items")
    plant_mean = F.col("own")
    recent_mean = _trailing_mean(item_count, recent_weeks)
    long_run_mean = _trailing_mean(item_count, share_weeks)
    recent_variance = (
        _trailing_mean(item_count**2, recent_weeks) - recent_mean**2
    ).alias("spread")
    means = recent_mean.alias("own"), long_run_mean.alias("long")
    plant_stats_df = weekly_by_origin_df.groupBy("origin", "plant").agg(
        *means, recent_variance
    )
    trend_df = weekly_by_origin_df.groupBy("origin").agg(
        F.try_divide(recent_mean, long_run_mean).alias("trend")
    )
    share_estimate = F.col("long") * F.col("trend")
    # Assume Poisson noise (variance equals the mean), capped when recent weeks vary less than that.
    variance = F.when(plant_mean == 0, share_estimate).otherwise(
        F.least(share_estimate, 2 * F.col("spread"))
    )
    is_noise = (
        plant_mean - share_estimate
    ) ** 2 <= _NOISE_THRESHOLD**2 * variance / recent_weeks
    shrunk_mean = F.when(is_noise, (plant_mean + share_estimate) / 2).otherwise(
        plant_mean
    )
    return plant_stats_df.join(trend_df, "origin").select(
        "origin", "plant", plant_mean, shrunk_mean.alias("shrunk")
    )


def _week_index(day: Column) -> Column:
    return F.floor((day - _FIRST_MONDAY_SERIAL) / 7).cast("int")


def _trailing_mean(value: Column, n_weeks: int) -> Column:
    """Aggregate to the mean over the ``n_weeks`` before ``origin``, counting missing weeks as 0."""
    is_in_window = (F.col("origin") - F.col("week")).between(1, n_weeks)
    return F.sum(F.when(is_in_window, value).otherwise(0)) / n_weeks
