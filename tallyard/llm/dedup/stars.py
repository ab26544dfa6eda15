"""Connected components by alternating large-star and small-star steps.

Implements Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in
MapReduce and beyond" (2014). Each node's minimum neighbour comes from a partial aggregate and a
join that adaptive query execution can split, so no task has to collect a whole neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.lookups import same_key
from tallyard.storage.scratch import Workspace


def find_connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node of its component.

    Roots have no row of their own. Each iteration is materialized and the previous one released.
    """
    stars_df = workspace.store(_small_star(_large_star(_orient_edges(edges_df))))
    while not _is_star_forest(stars_df):
        previous_df = stars_df
        stars_df = workspace.store(_small_star(_large_star(stars_df)))
        workspace.release(previous_df)
    return stars_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_cols = edges_df.columns
    return (
        edges_df.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )


def _min_smaller_neighbour(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = edges_df.join(
        _min_smaller_neighbour(edges_df), same_key("root", "centre"), "left"
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = edges_df.join(
        _min_smaller_neighbour(edges_df), same_key("node", "centre")
    )
    return _orient_edges(joined_df.select(F.explode(F.array("node", "root")), "least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points_down", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("n"), F.max("points_down").alias("leaf")
    )
    return degrees_df.filter("leaf = 1 AND n > 1").count() == 0
