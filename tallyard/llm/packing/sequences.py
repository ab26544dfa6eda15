"""Assign pieces to sequences according to the packing plan and concatenate their token ids."""

from collections import Counter
from itertools import islice
from math import gcd

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.llm.common.offsets import with_cumulative_offset
from tallyard.llm.common.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyard.llm.packing.pieces import TOKEN_ID_DTYPE
from tallyard.llm.packing.recipes import Recipe, choose_recipes
from tallyard.runtime import small_table
from tallyard.storage.scratch import materialize

_GOLDEN_SECTION = (5**0.5 - 1) / 2
_NUM_STRIDE_CANDIDATES = 64


def pack_pieces(
    pieces: DataFrame,
    window: int = 2048,
    step: int = 8,
    max_depth: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to pieces (``doc_id``, ``start``, ``length``).

    Lengths are rounded up to a multiple of ``step`` for planning; offsets are contiguous from 0.
    Only the length histogram is collected and only the plan is broadcast, and the window size
    bounds both. Pieces of the same length fill that length's slots in a random order, using a
    distributed ranking. The other columns, including token ids, are shuffled once.

    Sequence ids are contiguous from 0, and each recipe is spread evenly over them. Any long range
    of ids therefore has roughly the input's distribution of lengths, and hence of sources.

    Every row is packed, including duplicates. A length that is null or outside 1 to ``window``
    raises an error. Input columns named like an output column are overwritten. Empty input gives
    empty output.
    """
    if window % step:
        raise ValueError("the window must be a multiple of the step")
    keyed_pieces = materialize(
        pack_passthrough_columns(
            pieces,
            piece=F.monotonically_increasing_id(),
            length=F.col("length"),
            steps=F.ceil(F.col("length") / step),
            draw=F.xxhash64(F.lit(seed), "doc_id", "start", "length"),
        )
    )
    plan = choose_recipes(
        _compute_length_histogram(keyed_pieces, window // step), max_depth
    )
    ranked = with_cumulative_offset(
        keyed_pieces.drop(PASSTHROUGH_COLUMN), "rank", "steps", F.col("draw"), F.lit(1)
    )
    offset_window = Window.partitionBy("sequence_id").orderBy(F.desc("steps"), "rank")
    assignments = (
        ranked.join(
            F.broadcast(_build_placement_table(pieces.sparkSession, plan)), "steps"
        )
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withColumn("offset", F.sum("length").over(offset_window) - F.col("length"))
        .select("piece", "sequence_id", "offset")
    )
    assigned_pieces = keyed_pieces.select("piece", PASSTHROUGH_COLUMN).join(
        assignments, "piece"
    )
    sequence_id = _permute_index(F.col("sequence_id"), max(plan.total(), 1))
    return unpack_passthrough_columns(
        assigned_pieces, {"sequence_id": sequence_id, "offset": F.col("offset")}
    )


def assemble_sequences(
    packed: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with binary ``ids`` padded to the window size.

    ``n_tokens`` is the length before padding. ``boundaries`` holds the start offset of each piece,
    for masking attention between pieces.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("boundaries"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.rpad(concatenated_ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
        )
    )


def _compute_length_histogram(pieces: DataFrame, max_steps: int) -> np.ndarray:
    histogram = np.zeros(max_steps + 1, np.int64)
    for steps, count in pieces.groupBy("steps").count().take(max_steps + 1):
        if steps is None or not 1 <= steps <= max_steps:
            raise ValueError("every piece must have a length from 1 to the window")
        histogram[steps] = count
    return histogram


def _permute_index(index: Column, count: int) -> Column:
    """Permute the indices below ``count`` so that consecutive ones spread evenly over the range."""
    golden_stride = round(count * _GOLDEN_SECTION)
    coprime_strides = (
        stride
        for stride in range(golden_stride, golden_stride + count)
        if gcd(stride, count) == 1
    )
    stride = min(
        islice(coprime_strides, _NUM_STRIDE_CANDIDATES),
        key=lambda stride: _discrepancy_bound(stride, count),
    )
    # Use decimal because the product overflows 64 bits at about four billion sequences.
    return (index.cast("decimal(19)") * stride % count).cast("long")


def _discrepancy_bound(stride: int, count: int) -> int:
    """Sum the continued fraction terms of ``stride / count``, which bounds the discrepancy."""
    return count // stride + _discrepancy_bound(count % stride, stride) if stride else 0


def _build_placement_table(spark: SparkSession, plan: Counter[Recipe]) -> DataFrame:
    """Build a lookup from piece rank ranges to sequences, with one row per recipe and length."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for recipe, repeats in sorted(plan.items(), reverse=True):
        for steps, per_sequence in Counter(recipe).items():
            end_rank = next_rank[steps] + repeats * per_sequence
            placements.append(
                (steps, next_rank[steps], end_rank, first_sequence, per_sequence)
            )
            next_rank[steps] = end_rank
        first_sequence += repeats
    columns = ("steps", "first_rank", "end_rank", "first_sequence", "per_sequence")
    return small_table(
        spark, placements, ", ".join(f"{name} bigint" for name in columns)
    )
