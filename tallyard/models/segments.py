"""Cluster plants by their distribution of incident categories using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.enrichment import with_plant_number
from tallyard.operators.grouped import most_frequent
from tallyard.runtime import collect_distinct_labels
from tallyard.storage.scratch import materialize

_PROFILES_PER_TASK = 100_000
_MAX_ITERATIONS = 300
_MAX_STARTS = 20


def segment_plants(
    categorized_df: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each plant's ``segment`` and its distance from the segment centroid.

    A plant's profile is the share of its rows in each category. Segments are never empty and are
    numbered from 1, ordered by their lowest plant number. The result is deterministic.
    """
    raw_counts_df = with_plant_number(
        categorized_df.groupBy("plant", "category").count()
    )
    counts_df = materialize(
        raw_counts_df.groupBy("plant", "category").agg(F.sum("count").alias("rows"))
    )
    categories = collect_distinct_labels(counts_df, "category")
    category_shares = [
        F.sum(F.when(F.col("category") == category, F.col("rows")).otherwise(0))
        / F.sum("rows")
        for category in categories
    ]
    plants_df = (
        counts_df.filter(F.col("plant").isNotNull())
        .groupBy("plant")
        .agg(
            F.sum("rows").alias("row_count"),
            most_frequent("category", "rows")["value"].alias("top_category"),
            F.array(*category_shares).cast("array<double>").alias("profile"),
        )
    )
    clustered_df = materialize(_assign_clusters(plants_df, n_segments, seed))
    centroid = F.array(*(F.avg(F.col("profile")[i]) for i in range(len(categories))))
    centroids_df = (
        clustered_df.groupBy("cluster")
        .agg(
            F.min("plant").alias("first_plant"),
            centroid.cast("array<double>").alias("centre"),
        )
        .withColumn("segment", F.row_number().over(Window.orderBy("first_plant")))
    )
    diffs = F.zip_with("profile", "centre", lambda share, mean: share - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return clustered_df.join(centroids_df, "cluster").select(
        "plant",
        "row_count",
        "top_category",
        "segment",
        distance.alias("centre_distance"),
    )


def _assign_clusters(plants_df: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster``, a key shared by all plants in the same segment."""
    profiles_df = materialize(plants_df.groupBy("profile").count())
    n_profiles = profiles_df.count()
    if n_profiles <= n_clusters:
        return plants_df.withColumn("cluster", F.col("profile"))

    # Seeded sampling depends on partitioning and row order, so derive both from the values alone.
    features = array_to_vector(F.col("profile"))
    training_df = (
        profiles_df.repartition(n_profiles // _PROFILES_PER_TASK + 1, "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", features)
    )
    kmeans = KMeans(k=n_clusters, weightCol="count", tol=0, maxIter=_MAX_ITERATIONS)
    for attempt in range(_MAX_STARTS):
        kmeans.setSeed(seed + attempt)
        # The default k-means|| initialisation is better, but can return fewer than k centroids.
        model = kmeans.setInitMode("random" if attempt else "k-means||").fit(
            training_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            predictions_df = model.transform(plants_df.withColumn("features", features))
            return predictions_df.withColumnRenamed("prediction", "cluster").drop(
                "features"
            )
    raise RuntimeError(f"k-means left a segment empty in each of {_MAX_STARTS} starts")
