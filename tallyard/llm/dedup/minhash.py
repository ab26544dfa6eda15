"""Cluster near-duplicates using MinHash LSH, signature checks and exact Jaccard verification.

1. Sketch every text in one pass. Documents with identical shingle sets share one representative.
2. Cluster the representatives that share an LSH band and pass the signature test.
3. Fetch only the clustered texts, once each, and link them by exact Jaccard similarity.
4. Return the connected components of those edges, including the duplicates from step 1.

Steps 2 and 3 emit spanning edges rather than all pairs, and split large groups across tasks.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.common.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    split_by_bloom_filter,
)
from tallyard.llm.dedup.groups import find_multi_member_groups, find_spanning_edges
from tallyard.llm.dedup.sketches import MINHASH_VALUE_BYTES, SKETCH_TYPE, MinHash
from tallyard.llm.dedup.stars import find_connected_components
from tallyard.storage.scratch import Workspace, materialize


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the minimum id in the connected component; the document with that id is kept.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Rows that
    share an id all appear in the output, and form a single node with the edges of all their texts.
    A row with a null id has a null component and is kept. Other columns are not read, and empty
    input produces empty output.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        return minhash.sketch(texts)

    texts_df = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketch_structs_df = texts_df.select(
        "node", F.arrow_udf(sketch, SKETCH_TYPE)("text").alias("sketch")
    )
    with Workspace() as work:
        sketches_df = work.store(sketch_structs_df.select("node", "sketch.*"))
        valid_sketches_df = sketches_df.dropna(subset=["node", "digest"])
        representatives_df = work.store(
            valid_sketches_df.groupBy("digest").agg(
                *(F.min(name).alias(name) for name in ("node", "minima", "signature"))
            )
        )
        exact_duplicates_df = valid_sketches_df.join(
            representatives_df.selectExpr("digest", "node AS root"), "digest"
        )
        clusters_df = _find_candidate_clusters(representatives_df, minhash, work)
        members_df = work.store(
            find_multi_member_groups(
                _get_cluster_members(clusters_df, valid_sketches_df, minhash)
            )
        )
        edges_df = _verify_cluster_edges(members_df, texts_df, minhash, work)
        components_df = find_connected_components(
            edges_df.union(exact_duplicates_df.select("node", "root")), work
        )
        return materialize(
            sketches_df.join(components_df, "node", "left").select(
                F.col("node").alias("doc_id"),
                "n_shingles",
                F.coalesce("root", "node").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with their original columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    duplicate_ids_df = materialize(
        find_near_duplicates(documents, minhash)
        .groupBy(F.col("doc_id").alias("node"), "kept")
        .count()
        .filter("node IS NOT NULL AND (count > 1 OR NOT kept)")
    )
    packed_df = pack_passthrough_columns(
        documents, node=F.col("doc_id").cast("long"), version=F.xxhash64("text")
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        packed_df, "node", duplicate_ids_df.select("node")
    )
    retained_df = candidates_df.join(
        duplicate_ids_df.filter("NOT kept"), "node", "left_anti"
    )
    deduplicated_df = retained_df.dropDuplicates(["node", "version"])
    return unpack_passthrough_columns(
        deduplicated_df.select(PASSTHROUGH_COLUMN).union(
            unaffected_df.select(PASSTHROUGH_COLUMN)
        ),
        {},
    )


def _find_candidate_clusters(
    representatives_df: DataFrame, minhash: MinHash, work: Workspace
) -> DataFrame:
    """Return the connected components of pairs that share a band and pass the signature test."""

    def regroup(crowd: DataFrame) -> DataFrame:
        return _rarest_minima(
            work.store(representatives_df.join(crowd, "node")), minhash, work
        )

    buckets_df = work.store(
        find_multi_member_groups(
            _assign_lsh_buckets(representatives_df, minhash.bands, minhash.band_rows)
        )
    )
    signatures_df = representatives_df.selectExpr("node", "signature AS payload")
    matcher_factory = minhash.signature_test()
    edges_df = find_spanning_edges(
        buckets_df, signatures_df, matcher_factory, minhash.block_size, work, regroup
    )
    return find_connected_components(edges_df, work)


def _assign_lsh_buckets(sketches_df: DataFrame, num_bands: int, rows: int) -> DataFrame:
    """Assign each ``node`` to one bucket (``group``) per band of ``rows`` MinHash values."""
    band_index = F.col("number")
    band_bytes = F.lit(rows * MINHASH_VALUE_BYTES)
    bucket_key = F.xxhash64(
        band_index, F.col("minima").substr(band_index * band_bytes + 1, band_bytes)
    )
    bands_df = sketches_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    )
    return bands_df.select(bucket_key.alias("group"), "node")


def _rarest_minima(crowd: DataFrame, minhash: MinHash, work: Workspace) -> DataFrame:
    """Regroup members of oversized buckets by their rarest MinHash values (prefix filtering).

    Shared boilerplate fills a bucket with dissimilar documents, and comparing them all would take
    quadratic time. Two signatures that pass the test differ in at most ``d`` positions, so their
    ``d + 1`` rarest values must overlap. Those values come from document-specific text, so they
    produce small groups.
    """
    minima_df = _assign_lsh_buckets(crowd, minhash.size, 1)
    frequencies_df = minima_df.join(
        work.store(minima_df.groupBy("group").count()), "group"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("node").orderBy("count", "group")
    )
    return work.store(
        frequencies_df.withColumn("rarity", rarity_rank)
        .filter(F.col("rarity") <= minhash.size - minhash.least_agreement + 1)
        .filter("count > 1")
        .select("group", "node")
    )


def _get_cluster_members(
    clusters_df: DataFrame, sketches_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each clustered ``node``, its ``group`` and the block capacity it uses (``places``)."""
    endpoints_df = clusters_df.selectExpr(
        "root AS group", "explode(array(node, root)) AS node"
    )
    extra_capacity = F.floor(F.col("n_shingles") / minhash.place_shingles).alias(
        "extra"
    )
    long_texts_df = sketches_df.select("node", extra_capacity).filter("extra > 0")
    capacity_used = F.least(
        1 + F.coalesce(F.sum("extra"), F.lit(0)), F.lit(minhash.block_size)
    )
    return (
        endpoints_df.unionByName(long_texts_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("group").alias("group"), capacity_used.alias("places"))
        .dropna(subset="group")
    )


def _verify_cluster_edges(
    members_df: DataFrame, texts_df: DataFrame, minhash: MinHash, work: Workspace
) -> DataFrame:
    """Return spanning edges within each cluster, verified by exact Jaccard similarity."""
    candidate_texts_df, _ = split_by_bloom_filter(
        texts_df, "node", members_df.select("node")
    )
    payloads_df = candidate_texts_df.toDF("node", "payload").distinct()
    return find_spanning_edges(
        members_df, payloads_df, minhash.exact_test(), minhash.block_size, work
    )
