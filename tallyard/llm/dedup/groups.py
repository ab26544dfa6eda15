"""Connect similar members within groups of any size, without materializing all pairs.

Each group is split into blocks, and its minimum node, the anchor, is replicated to every block. A
graph search finds the connected components within each block. This fully resolves a small group.
It also resolves a huge group of near-duplicates in linear time, since they all connect to the
anchor. In a multi-block group, only the unmatched members (those not connected to the anchor) are
then compared with the other blocks. No connection is missed.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.dedup.sketches import Matcher
from tallyard.operators.lookups import same_key
from tallyard.storage.scratch import Workspace

_LINKS_PER_BATCH = 10_000

# Each unmatched batch is compared with the whole group. Above this limit, regrouping is cheaper.
_MAX_UNMATCHED_BATCHES = 8


def find_multi_member_groups(memberships_df: DataFrame) -> DataFrame:
    """Filter (``group``, ``node``) rows to multi-member groups, and add ``size`` and ``anchor``.

    ``size`` is the sum of ``places``, the block capacity that each member uses (1 by default).
    """
    if "places" not in memberships_df.columns:
        memberships_df = memberships_df.withColumn("places", F.lit(1))
    group_stats_df = (
        memberships_df.groupBy(F.col("group").alias("shared"))
        .agg(
            F.count("*").alias("n"),
            F.sum("places").alias("size"),
            F.min("node").alias("anchor"),
        )
        .filter("n > 1")
        .drop("n")
    )
    return memberships_df.join(group_stats_df, same_key("group", "shared")).drop(
        "shared"
    )


def find_spanning_edges(
    members_df: DataFrame,
    payloads_df: DataFrame,
    matcher_factory: Callable[[list], Matcher],
    block_size: int,
    workspace: Workspace,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (``node``, ``root``) that span the components of matching nodes in each group.

    ``members_df`` is a materialized result of ``find_multi_member_groups``, and ``payloads_df``
    (``node``, ``payload``) holds the values that the matcher compares. If ``regroup`` is given, it
    receives the nodes of groups with too many unmatched members. Every matching pair of those nodes
    must still share one of the smaller groups that it returns.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    block_index = F.pmod(F.xxhash64("node"), num_blocks)
    is_anchor = F.col("node") == F.col("anchor")
    cell = F.explode(
        F.when(is_anchor, _index_range(num_blocks)).otherwise(F.array(block_index))
    )
    member_payloads_df = members_df.join(payloads_df, "node")
    edges_df = workspace.store(
        _link_within_cells(member_payloads_df.withColumn("cell", cell), matcher_factory)
    )

    large_groups_df = members_df.filter(num_blocks > 1)
    matched_df = edges_df.select("group", "node", F.col("root").alias("anchor"))
    unmatched_df = large_groups_df.filter(~is_anchor).join(
        matched_df, ["group", "node", "anchor"], "left_anti"
    )
    if (
        large_groups_df.isEmpty()
        or (unmatched_df := workspace.store(unmatched_df)).isEmpty()
    ):
        return edges_df.drop("group")

    num_batches = F.ceil(F.sum("places") / block_size).alias("batches")
    batch_counts_df = workspace.store(unmatched_df.groupBy("group").agg(num_batches))
    edges_df = edges_df.drop("group")
    is_oversized = F.col("batches") > _MAX_UNMATCHED_BATCHES
    if regroup and not batch_counts_df.filter(is_oversized).isEmpty():
        nodes_to_regroup_df = (
            large_groups_df.join(batch_counts_df.filter(is_oversized), "group")
            .select("node")
            .distinct()
        )
        regrouped_df = workspace.store(
            find_multi_member_groups(regroup(nodes_to_regroup_df))
        )
        edges_df = edges_df.union(
            find_spanning_edges(
                regrouped_df, payloads_df, matcher_factory, block_size, workspace
            )
        )
        batch_counts_df = batch_counts_df.filter(~is_oversized)
    tagged_df = unmatched_df.withColumn("stray", F.lit(True)).unionByName(
        large_groups_df, allowMissingColumns=True
    )
    grid_df = (
        tagged_df.join(batch_counts_df, "group")
        .join(payloads_df, "node")
        .withColumn("cell", _assign_grid_cells(num_blocks))
    )
    return edges_df.union(_link_within_cells(grid_df, matcher_factory).drop("group"))


def _assign_grid_cells(num_blocks: Column) -> Column:
    """Assign rows to cells, so that cell (i, j) holds a group's unmatched batch i and block j."""
    num_batches = F.col("batches")
    batch_index, block_index = (
        F.pmod(F.xxhash64("node"), count) for count in (num_batches, num_blocks)
    )
    row_cells = F.transform(
        _index_range(num_blocks), lambda block: batch_index * num_blocks + block
    )
    column_cells = F.transform(
        _index_range(num_batches), lambda batch: batch * num_blocks + block_index
    )
    return F.explode(F.when(F.col("stray"), row_cells).otherwise(column_cells))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _link_within_cells(
    df: DataFrame, matcher_factory: Callable[[list], Matcher]
) -> DataFrame:
    """Link each node to the minimum node of its connected component within each ``cell``."""
    columns = ("group", "cell", "node", "payload")

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in columns))
        )
        for (group, _), cell_rows in groupby(rows, itemgetter(0, 1)):
            _, _, nodes, payloads = zip(*cell_rows)
            for member_index, root_index in _iter_component_edges(
                len(nodes), matcher_factory(list(payloads))
            ):
                yield group, nodes[member_index], nodes[root_index]

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["group", "node", "root"]
            )

    return (
        df.select(*columns)
        .repartition("group", "cell")
        .sortWithinPartitions("group", "cell", "node")
        .mapInArrow(iter_edge_batches, "group bigint, node bigint, root bigint")
    )


def _iter_component_edges(
    num_nodes: int, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield (member, component root) index pairs. Visited members are not retested."""
    unvisited = np.arange(num_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = matcher(frontier.pop(), unvisited)
            matches, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
            frontier += matches
            yield from ((member, root) for member in matches)
