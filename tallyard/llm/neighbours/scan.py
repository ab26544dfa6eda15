"""Compute exact scores between queries and the posting lists they probe, in bounded-size blocks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_QUERY_BATCH_SIZE = 256
# Relative to the vector norms; well above the rounding error of an inner product.
_ROUNDING_TOLERANCE = 1e-11


def scan_lists(
    postings: DataFrame, probes: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Return the top ``k`` postings per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, ``vector`` and a ``lists`` array. To handle skew, a list with more
    than ``block_rows`` postings is split into shards, and one with more than ``block_rows`` queries
    processes them in blocks, so a hot list spreads over many tasks. The broadcast table has one row
    per list.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / block_rows).alias(output_col)
        )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        return (
            df.join(bucket_counts, "list")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .select("list", "shard", "block", "vec_id", "vector")
            .groupBy("list", "shard", "block")
        )

    def find_group_top_k(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _find_top_k_matches(candidates, queries, k)

    postings, probes = (
        df.withColumn("list", F.explode("lists")) for df in (postings, probes)
    )
    bucket_counts = F.broadcast(
        count_buckets(postings, "shards").join(count_buckets(probes, "blocks"), "list")
    )
    matches = (
        salt_and_group(postings, "shard", "block")
        .cogroup(salt_and_group(probes, "block", "shard"))
        .applyInArrow(find_group_top_k, "query_id bigint, vec_id bigint, score double")
    )
    # Replicas of a vector have the same score, so they get the same dense rank.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to ``dimensions``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _find_top_k_matches(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(candidates) or not len(queries):
        return schema.empty_table()
    dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (candidates, queries)
    )
    vec_ids = candidates["vec_id"].to_numpy()
    vectors = to_padded_matrix(candidates["vector"], dimensions)
    match_batches = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        non_self_mask = query_ids[:, None] != vec_ids
        rows, columns, scores = _select_top_k_pairs(
            to_padded_matrix(batch["vector"], dimensions), vectors, non_self_mask, k
        )
        match_batches.append(
            pa.record_batch([query_ids[rows], vec_ids[columns], scores], schema=schema)
        )
    return pa.Table.from_batches(match_batches)


def _select_top_k_pairs(
    queries: np.ndarray, vectors: np.ndarray, allowed_mask: np.ndarray, k: int
) -> tuple:
    """Return the rows, columns and scores of each query's top ``k`` allowed vectors, including ties.

    Rounding in a matrix product varies with position, so it is only used to shortlist candidates.
    Final scores are summed in coordinate order, which gives the same result in every block.
    """
    approx_scores = np.where(allowed_mask, queries @ vectors.T, -np.inf)
    kth_index = max(len(vectors) - k, 0)
    score_bound = (
        np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    )
    threshold = (
        np.partition(approx_scores, kth_index, axis=1)[:, kth_index]
        - _ROUNDING_TOLERANCE * score_bound
    )
    rows, columns = np.nonzero(allowed_mask & (approx_scores >= threshold[:, None]))
    scores = np.zeros(len(rows))
    for query_coords, vector_coords in zip(queries.T, vectors.T):
        scores += query_coords[rows] * vector_coords[columns]
    return rows, columns, scores
