"""Mix sources to target weights by Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is shuffled and split into blocks. Block ``k`` (zero-based) of a source with weight
``w`` is released at slot ``floor(k / w)`` and is due before slot ``ceil((k + 1) / w)``. Each slot
is assigned to the released block with the earliest deadline. After any ``t`` slots, each source's
block count differs from ``w * t`` by less than one.

Weights are integer shares of a period, after which the schedule repeats. Only one period is
computed, and each document's slot is derived from it arithmetically. No step needs a Python worker.
"""

from array import array
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm.common.offsets import with_cumulative_offset
from tallyard.llm.common.rows import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)

# Size limits for the single-period schedule, which is broadcast. Exceeding them raises an error.
MAX_SOURCES = 5_000
MAX_PERIOD_PER_SOURCE = 20_000

# Columns hashed to determine the shuffle order within each source.
IDENTITY_COLUMNS = ("doc_id", "text")


@dataclass(frozen=True)
class Mixture:
    """Each source's share of the slots in a period, and the mixture's total length in slots.

    A block holds ``block_size`` documents. If ``size`` names a column, such as a token count,
    ``block_size`` is measured in that column's units instead, and a document belongs to the block
    in which it starts. Null sizes and sizes below 1 count as 1. A source listed in ``quotas``
    contributes at most that many blocks.
    """

    shares: Mapping[str | None, int]
    slots: int
    block_size: int = 1
    size: str | None = None
    quotas: Mapping[str | None, int] = field(default_factory=dict)

    def __post_init__(self):
        if min(self.shares.values(), default=1) < 1 or self.block_size < 1:
            raise ValueError("shares and the block size must be at least 1")
        if self.period > MAX_PERIOD_PER_SOURCE * len(self.shares):
            raise ValueError(
                f"the weights repeat only after {self.period} slots; round them"
            )

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.shares.values())

    @classmethod
    def weighted(
        cls,
        documents: DataFrame,
        weights: Mapping[str | None, float | Fraction],
        block_size: int = 1,
        size: str | None = None,
    ) -> "Mixture":
        """Build the longest mixture with exactly these relative weights, without replacement.

        Sources with no documents or no positive weight are excluded.
        """
        block_counts = _count_blocks_per_source(documents, block_size, size)
        rational_weights = {
            source: Fraction(weights[source]).limit_denominator()
            for source in block_counts
            if weights.get(source, 0) > 0
        }
        weight_gcd = Fraction(
            gcd(*(weight.numerator for weight in rational_weights.values())),
            lcm(*(weight.denominator for weight in rational_weights.values())),
        )
        shares = {
            source: int(weight / weight_gcd)
            for source, weight in rational_weights.items()
        }
        available_blocks = {source: block_counts[source] for source in shares}
        return cls(
            shares, _slots_until_exhausted(shares, available_blocks), block_size, size
        )

    @classmethod
    def tempered(
        cls,
        documents: DataFrame,
        temperature: float = 2.0,
        block_size: int = 1,
        size: str | None = None,
        resolution: int = 2_000,
    ) -> "Mixture":
        """Build the longest mixture that downsamples large sources, without replacement.

        A source ``r`` times the mean size has weight ``r ** (1 / temperature)``, capped at ``r``.
        Its quota is that weight times the mean size, rounded to the nearest block and at least one.

        The quotas are used directly as shares if they fit in a period of ``resolution`` slots per
        source. Otherwise they are scaled to that period and rounded up. This only affects the rate
        at which a source fills its quota, so the selected documents never depend on ``resolution``.
        """
        block_counts = _count_blocks_per_source(documents, block_size, size)
        mean_blocks = sum(block_counts.values()) / max(len(block_counts), 1)
        weights = {
            s: min(n / mean_blocks, (n / mean_blocks) ** (1 / temperature))
            for s, n in block_counts.items()
        }
        quotas = {
            source: max(round(mean_blocks * weight), 1)
            for source, weight in weights.items()
        }
        total_quota = sum(quotas.values())
        period = min(total_quota, resolution * len(quotas))
        shares = {
            source: -(-quota * period // total_quota)
            for source, quota in quotas.items()
        }
        return cls(
            shares, _slots_to_meet_quotas(shares, quotas), block_size, size, quotas
        )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    identity: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Add ``weight``, ``block``, ``release``, ``deadline``, ``slot`` and ``in_mixture``.

    Ordering by ``slot`` gives the interleaved stream. Documents past the end of the mixture or
    their source's quota still get a slot, but ``in_mixture`` is false. Documents from a source with
    no share get nulls, and ``in_mixture`` is also false. The result does not depend on the
    partitioning, and a skewed source is spread across all tasks.

    A null source is treated like any other source. Null, empty and long texts, null ids and
    duplicate rows are all scheduled. Deadline ties go to the source listed first. Input columns
    with the same name as an output column are replaced, and empty input produces empty output.
    """
    block = F.col("block")
    share = F.col("share")
    period = mixture.period
    result_columns = {
        "weight": F.try_divide(share, F.lit(period)),
        "block": F.when(share.isNotNull(), block),
        "release": _release_slot(block, share, period),
        "deadline": _deadline_slot(block, share, period),
        "slot": F.col("slot"),
        "in_mixture": F.coalesce(_is_in_mixture(mixture), F.lit(False)),
    }
    return unpack_passthrough_columns(
        _schedule_documents(documents, mixture, seed, identity), result_columns
    )


def interleave(
    documents: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    identity: Sequence[str] = IDENTITY_COLUMNS,
) -> DataFrame:
    """Return the documents in the mixture, ordered by slot, with only their original columns."""
    mixed_df = _schedule_documents(documents, mixture, seed, identity).filter(
        _is_in_mixture(mixture)
    )
    return unpack_passthrough_columns(mixed_df.orderBy("slot", "before"), {})


def _schedule_documents(
    documents: DataFrame, mixture: Mixture, seed: int, identity: Sequence[str]
) -> DataFrame:
    # Wrap the source in a struct so the join key is never null and null sources still match.
    packed_df = pack_passthrough_columns(
        documents,
        queue=F.struct(F.col("source").cast("string").alias("source")),
        draw=F.xxhash64(F.lit(seed), *identity),
        amount=_document_size(mixture.size),
    )
    block, share = F.col("block"), F.col("share")
    slot_in_period = F.get("slots", (block % share).cast("int"))
    return (
        with_cumulative_offset(
            packed_df, "before", "queue", F.col("draw"), F.col("amount")
        )
        .join(
            F.broadcast(_build_source_schedule(documents.sparkSession, mixture)),
            "queue",
            "left",
        )
        .withColumn("block", _floor_div(F.col("before"), F.lit(mixture.block_size)))
        .withColumn("slot", _floor_div(block, share) * mixture.period + slot_in_period)
    )


def _is_in_mixture(mixture: Mixture) -> Column:
    quota = F.col("quota")
    return (F.col("slot") < mixture.slots) & (quota.isNull() | (F.col("block") < quota))


def _build_source_schedule(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Return each source's share, optional quota and slots in one period, keyed by ``queue``."""
    sources = list(mixture.shares)
    shares = list(mixture.shares.values())
    columns = {
        "source": pa.array(sources, pa.string()),
        "share": pa.array(shares, pa.int64()),
        "quota": pa.array(map(mixture.quotas.get, sources), pa.int64()),
        "slots": pa.array(_earliest_deadline_first(shares), pa.list_(pa.int32())),
    }
    schedule_df = spark.createDataFrame(pa.table(columns))
    return schedule_df.select(
        F.struct("source").alias("queue"), "share", "quota", "slots"
    )


def _earliest_deadline_first(shares: Sequence[int]) -> list[array]:
    """Return each source's slots in one period. Heaps avoid scanning all sources for every slot."""
    period = sum(shares)
    slots = [array("i") for _ in shares]
    release_heap = [(0, source_index) for source_index in range(len(shares))]
    deadline_heap = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, source_index = heappop(release_heap)
            deadline = -(
                -(len(slots[source_index]) + 1) * period // shares[source_index]
            )
            heappush(deadline_heap, (deadline, source_index))
        _, source_index = heappop(deadline_heap)
        slots[source_index].append(slot)
        heappush(
            release_heap,
            (len(slots[source_index]) * period // shares[source_index], source_index),
        )
    return slots


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _floor_div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _floor_div((block + 1) * period + share - 1, share)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _document_size(size: str | None) -> Column:
    return (F.greatest(F.col(size), F.lit(1)) if size else F.lit(1)).cast("long")


def _count_blocks_per_source(
    documents: DataFrame, block_size: int, size: str | None
) -> dict:
    source_totals = (
        documents.groupBy(F.col("source").cast("string").alias("source"))
        .agg(F.sum(_document_size(size)).alias("total"))
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"expected at most {MAX_SOURCES} sources; group the small ones first"
        )
    return {source: -(-total // block_size) for source, total in source_totals}


def _slots_until_exhausted(shares: Mapping, block_counts: Mapping) -> int:
    """Return the maximum number of slots that can be filled without exceeding ``block_counts``."""
    period = sum(shares.values())
    return min(
        (count * period // shares[source] for source, count in block_counts.items()),
        default=0,
    )


def _slots_to_meet_quotas(shares: Mapping, quotas: Mapping) -> int:
    """Return the number of slots that guarantees every source has met its block quota."""
    period = sum(shares.values())
    return max(
        (-(-quota * period // shares[source]) for source, quota in quotas.items()),
        default=0,
    )
