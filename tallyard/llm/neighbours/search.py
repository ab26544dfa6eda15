"""Approximate nearest neighbour search over an inverted index of balanced posting lists.

Based on Chen et al., "SPANN" (2021). Vectors near a cluster boundary are replicated to several
lists. A query finds its nearest centroids through an in-memory graph and probes those whose
distance is within a given ratio of the nearest. The graph search width and the distance ratio are
tuned to reach a target recall, measured against brute-force search on a sample of the queries.
"""

import logging
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.neighbours.centroids import CentroidGraph, project_to_unit_sphere
from tallyard.llm.neighbours.scan import to_padded_matrix, scan_lists
from tallyard.storage.scratch import Workspace, materialize

log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_LIST = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Centroids are fitted on at most ``sample_rows`` vectors. The search is tuned to reach ``recall``
    on at most ``tuning_queries`` queries. A vector is assigned to up to ``replicas`` lists within
    ``replica_ratio`` of the distance to its nearest list. ``block_rows`` is the approximate maximum
    number of vectors a task holds.
    """

    sample_rows: int = 65_536
    tuning_queries: int = 256
    recall: float = 0.96
    replicas: int = 4
    replica_ratio: float = 1.1
    block_rows: int = 4_096


@dataclass(frozen=True)
class IvfRouter:
    """Assigns vectors to posting lists and finds the candidate lists for a query to probe."""

    graph: CentroidGraph
    dimensions: int
    largest_norm: float
    settings: IndexSettings

    def homes(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's lists, nearest first, and a mask of those it is assigned to."""
        points = project_to_unit_sphere(
            to_padded_matrix(vectors, self.dimensions), self.largest_norm
        )
        return self.graph.homes(
            points, self.settings.replicas, self.settings.replica_ratio
        )

    def ratios(
        self, queries: pa.Array, search_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest lists and their distances relative to the nearest one."""
        points = project_to_unit_sphere(
            to_padded_matrix(queries, self.dimensions), None
        )
        list_ids, distances = self.graph.nearest(points, search_width)
        return list_ids, distances / distances[:, :1]


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs need ``vec_id`` and
    ``embedding``; other columns are not read. The score is the exact inner product in double
    precision. Ties are broken by the smaller id, a query never matches its own id, and it gets
    ``k`` rows whenever there are that many candidates.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the minimum vector. Shorter vectors are
    zero-padded. If either input has no valid rows, the result is empty.
    """
    with Workspace() as workspace:
        vectors = workspace.store(
            _cap_duplicate_vectors(_clean_embeddings(embeddings), k)
        )
        valid_queries = workspace.store(_clean_embeddings(queries))
        if vectors.isEmpty() or valid_queries.isEmpty():
            return materialize(
                _brute_force_search(vectors, valid_queries, k, settings.block_rows)
            )
        sample = _sample_by_hash(vectors, settings.sample_rows).toArrow()["vector"]
        router = _fit_router(vectors, valid_queries, sample, settings)
        tuning_queries = workspace.store(
            _sample_by_hash(valid_queries, settings.tuning_queries)
        )
        search_width, max_ratio = _tune_search_params(
            router, _compute_ground_truth(vectors, tuning_queries, k, settings), k
        )
        postings = materialize(vectors.withColumn("lists", _assign_lists(router)))
        probe_lists = _select_probe_lists(router, search_width, max_ratio, sample, k)
        probes = materialize(valid_queries.withColumn("lists", probe_lists))
    return scan_lists(postings, probes, k, settings.block_rows)


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int, block_rows: int = 4_096
) -> DataFrame:
    """Compute the exact result that ``find_nearest_neighbours`` approximates, by blockwise brute force."""
    return _brute_force_search(
        _cap_duplicate_vectors(_clean_embeddings(embeddings), k),
        _clean_embeddings(queries),
        k,
        block_rows,
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours that were retrieved, or 1 if there are none."""
    joined = ground_truth.join(
        retrieved.withColumn("hit", F.lit(1)), ["query_id", "vec_id"], "left"
    )
    hits, total = joined.select(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    norm = _norm(F.col("embedding"))
    return (
        embeddings.filter(
            F.col("vec_id").isNotNull() & (norm > 0) & (norm < float("inf"))
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. These win ties, so results are unchanged."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _sample_by_hash(vectors: DataFrame, max_rows: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_rows)


def _brute_force_search(
    vectors: DataFrame, queries: DataFrame, k: int, block_rows: int
) -> DataFrame:
    postings, probes = (df.withColumn("lists", F.lit([0])) for df in (vectors, queries))
    return scan_lists(postings, probes, k, block_rows)


def _fit_router(
    vectors: DataFrame,
    queries: DataFrame,
    sample: pa.ChunkedArray,
    settings: IndexSettings,
) -> IvfRouter:
    """Fit a router with about sqrt(row count) lists, which balances routing and scanning costs."""
    max_size = F.max(F.size("vector"))
    row_count, dimensions, max_norm = vectors.agg(
        F.count("*"), max_size, F.max(_norm("vector"))
    ).first()
    dimensions = max(dimensions, queries.agg(max_size).first()[0])
    num_lists = max(min(isqrt(row_count), len(sample) // _SAMPLE_ROWS_PER_LIST), 1)
    graph = CentroidGraph.fit(
        project_to_unit_sphere(to_padded_matrix(sample, dimensions), max_norm),
        num_lists,
    )
    return IvfRouter(graph, dimensions, max_norm, settings)


def _compute_ground_truth(
    vectors: DataFrame, tuning_queries: DataFrame, k: int, settings: IndexSettings
) -> pa.Table:
    """Return each tuning ``query`` with the vectors of its ``k`` exact ``neighbours``."""
    exact_matches = _brute_force_search(vectors, tuning_queries, k, settings.block_rows)
    return (
        vectors.join(F.broadcast(exact_matches), "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("vector").alias("neighbours"))
        .join(F.broadcast(tuning_queries.toDF("query_id", "query")), "query_id")
        .toArrow()
    )


def _tune_search_params(
    router: IvfRouter, ground_truth: pa.Table, k: int
) -> tuple[int, float]:
    """Find a search width, then the smallest distance ratio, that reach the target recall."""
    target_recall = router.settings.recall
    search_width = k + 1
    if not len(ground_truth):
        return search_width, 1.0
    query_indices = pc.list_parent_indices(ground_truth["neighbours"]).to_numpy()
    neighbour_lists, assigned_mask = router.homes(
        pc.list_flatten(ground_truth["neighbours"])
    )
    while True:
        list_ids, ratios = router.ratios(ground_truth["query"], search_width)
        ratio_matrix = np.full((len(ground_truth), len(router.graph.centroids)), np.inf)
        np.put_along_axis(ratio_matrix, list_ids, ratios, axis=1)
        required_ratios = np.where(
            assigned_mask, ratio_matrix[query_indices[:, None], neighbour_lists], np.inf
        ).min(axis=1)
        if np.isfinite(required_ratios).mean() >= (1 + target_recall) / 2:
            break
        search_width *= 2
    max_ratio = float(
        np.quantile(required_ratios, target_recall, method="inverted_cdf")
    )
    log.info(
        "width %d and ratio %.4f give recall %.3f",
        search_width,
        max_ratio,
        (required_ratios <= max_ratio).mean(),
    )
    return search_width, max_ratio


def _assign_lists(router: IvfRouter) -> Column:
    def route(vectors: pa.Array) -> pa.Array:
        return _to_list_array(*router.homes(vectors))

    return F.arrow_udf(route, "array<int>")("vector")


def _select_probe_lists(
    router: IvfRouter,
    search_width: int,
    max_ratio: float,
    sample: pa.ChunkedArray,
    k: int,
) -> Column:
    """Select the lists within ``max_ratio``, adding more until they hold over ``k`` sampled vectors."""
    sample_counts = np.bincount(
        router.homes(sample)[0][:, 0], minlength=len(router.graph.centroids)
    )

    def route(queries: pa.Array) -> pa.Array:
        list_ids, ratios = router.ratios(queries, search_width)
        preceding_counts = (
            np.cumsum(sample_counts[list_ids], axis=1) - sample_counts[list_ids]
        )
        return _to_list_array(list_ids, (ratios <= max_ratio) | (preceding_counts <= k))

    return F.arrow_udf(route, "array<int>")("vector")


def _to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(mask.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[mask])
