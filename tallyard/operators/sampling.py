"""Deterministic samples of work items for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.grouped import drop_null_keys, top_k_per_group


def draw_stratified_sample(
    detail: DataFrame,
    by: Sequence[str] = ("agent", "category"),
    size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Sample ``size`` distinct ids per stratum, or all of them if its ``population`` is smaller.

    The ids with the lowest seeded hashes are selected. Each id is equally likely regardless of its
    row count, and neither row order nor task retries affect the sample.
    """
    distinct_ids = drop_null_keys(detail, [*by, "id"]).select(*by, "id").distinct()
    stratum_sizes = distinct_ids.groupBy(*by).agg(F.count("*").alias("population"))
    sampled = top_k_per_group(
        distinct_ids, by, [F.xxhash64(F.lit(seed), *by, "id"), "id"], size
    )
    return sampled.drop("place").join(stratum_sizes, list(by))
