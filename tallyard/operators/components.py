"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This removes a constant fraction of the nodes regardless of graph topology, so even a
long chain converges in O(log n) iterations. Each iteration is materialised, so losing an executor
causes at most one to be recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.storage.scratch import Workspace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to every ``node`` in the edge list (``a``, ``b``)."""
    with Workspace() as workspace:
        label_mappings, edges = [], workspace.store(edges)
        while not label_mappings or not edges.isEmpty():
            label_mappings.append(
                workspace.store(_min_hash_neighbours(edges, seed=len(label_mappings)))
            )
            previous_edges, edges = edges, workspace.store(
                _contract_edges(edges, label_mappings[-1])
            )
            workspace.release(previous_edges)
        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            labels = mapping.join(
                labels.toDF("label", "final_label"), "label", "left"
            ).select("node", F.coalesce("final_label", "label").alias("label"))
        return materialize(labels)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node among itself and its neighbours."""
    endpoints = F.array("a", "b")
    return (
        edges.withColumn("node", F.explode(endpoints))
        .withColumn("candidate", F.explode(endpoints))
        .groupBy("node")
        .agg(F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    return (
        edges.join(labels.toDF("a", "label_a"), "a")
        .join(labels.toDF("b", "label_b"), "b")
        .filter("label_a != label_b")
        .selectExpr("least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b")
        .distinct()
    )
