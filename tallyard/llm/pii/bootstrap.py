"""Bootstrap context patterns from known identifiers, based on Agichtein and Gravano's Snowball (2000).

A pattern is a phrase plus the side of the identifier it appears on, such as ``call me`` before it.
Patterns and distinct identifiers form a bipartite graph. Confidence propagates from known
identifiers to their patterns, and from trusted patterns to all their identifiers, until no new
identifiers are found. The graph is never collected to the driver: each iteration is two joins and
their aggregations.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.words import Words, count_unique, iter_text_chunks
from tallyard.llm.pii.mentions import CONTEXT_WORDS, normalize_to_bytes
from tallyard.operators.lookups import filter_by_lookup
from tallyard.storage.scratch import Workspace, materialize

_FILTER_BITS = 24
_MAX_BUFFERED_COUNTS = 200_000


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a pattern.

    A pattern's ``support`` for a kind is the summed confidence of its distinct identifiers of that
    kind, so duplicate documents add nothing. It must reach ``least_support``. Its confidence is

        specificity * support / (all kinds' support + unknown_weight * unknown identifiers + 1/2)

    where specificity is the fraction of the phrase's occurrences in the corpus that are adjacent to
    an identifier. This prevents common words such as "the" from being trusted. An identifier
    inherits the kind and confidence of its best pattern that reaches ``least_confidence``.
    """

    least_support: int = 3
    least_confidence: float = 0.7
    unknown_weight: float = 0.05


@dataclass(frozen=True)
class BootstrapResult:
    """The trusted ``patterns`` and all known ``entities``, both seeded and discovered."""

    patterns: DataFrame
    entities: DataFrame


def bootstrap(
    documents: DataFrame,
    mentions: DataFrame,
    seeds: DataFrame,
    settings: BootstrapSettings,
) -> BootstrapResult:
    """Expand the seeds (``entity``, ``kind``) using the mentions (``entity``, ``before``, ``after``).

    An identifier keeps the kind and confidence with which it was first accepted. Confidence decays
    with each hop from the seeds, which limits semantic drift.
    """
    with Workspace() as workspace:
        edges = workspace.store(
            _filter_specific_edges(
                documents,
                workspace.store(_build_entity_pattern_edges(mentions)),
                settings,
                workspace,
            )
        )
        known_entities = workspace.store(
            seeds.groupBy("entity").agg(
                F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
            )
        )
        while True:
            graph = edges.join(known_entities, "entity", "left")
            patterns = workspace.store(_select_trusted_patterns(graph, settings))
            new_entities = workspace.store(_discover_entities(graph, patterns))
            if new_entities.isEmpty():
                flattened_patterns = patterns.select(
                    "pattern.*", "kind", "support", "confidence"
                )
                return BootstrapResult(
                    materialize(flattened_patterns), materialize(known_entities)
                )
            known_entities = workspace.store(known_entities.unionByName(new_entities))


def context_patterns() -> Column:
    """Build the array of patterns a mention matches from its ``before`` and ``after`` words."""
    patterns = [
        F.when(
            F.size(side) >= width,
            F.struct(
                F.lit(side).alias("side"),
                F.array_join(F.slice(side, start, width), " ").alias("phrase"),
            ),
        )
        for width in range(1, CONTEXT_WORDS + 1)
        for side, start in (("before", -width), ("after", 1))
    ]
    return F.array_compact(F.array(*patterns))


def _build_entity_pattern_edges(mentions: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each ``entity`` that match each ``pattern``."""
    return (
        mentions.select("entity", F.explode(context_patterns()).alias("pattern"))
        .groupBy("pattern", "entity")
        .agg(F.count("*").alias("mentions"))
    )


def _filter_specific_edges(
    documents: DataFrame,
    edges: DataFrame,
    settings: BootstrapSettings,
    workspace: Workspace,
) -> DataFrame:
    """Keep the edges of patterns that could reach the trust thresholds, and add ``specificity``."""
    # Materialise the keys; otherwise a join would compute them twice per task, in two Python workers.
    candidate_patterns = workspace.store(
        edges.groupBy("pattern")
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("entities"))
        .filter(F.col("entities") >= settings.least_support)
        .withColumn("key", F.arrow_udf(phrase_keys, "bigint")("pattern.phrase"))
    )
    specific_patterns = filter_specific_phrases(
        documents, candidate_patterns, settings
    ).select("pattern", "specificity")
    return edges.join(workspace.store(specific_patterns), "pattern").drop("mentions")


def filter_specific_phrases(
    documents: DataFrame, candidates: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Keep the phrases (``key``) whose ``mentions`` account for most of their occurrences in the documents."""
    occurrences = (
        filter_by_lookup(
            _count_phrase_occurrences(documents, candidates), "key", candidates
        )
        .groupBy("key")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    specificity = F.col("mentions") / F.greatest("occurrences", "mentions")
    return (
        candidates.join(occurrences, "key")
        .withColumn("specificity", specificity)
        .filter(F.col("specificity") >= settings.least_confidence)
    )


def _select_trusted_patterns(
    graph: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    support_by_kind = graph.groupBy("pattern", "specificity", "kind").agg(
        F.sum("confidence").alias("support"),
        F.sum(F.coalesce("confidence", F.lit(settings.unknown_weight))).alias(
            "evidence"
        ),
    )
    # Floating-point sums depend on row order, so round them to keep tie-breaking deterministic.
    support = F.round("support", 9).alias("support")
    confidence = (
        F.col("specificity") * F.col("best.support") / (F.col("evidence") + 0.5)
    )
    return (
        support_by_kind.groupBy("pattern", "specificity")
        .agg(
            F.max(F.struct(support, "kind")).alias("best"),
            F.sum("evidence").alias("evidence"),
        )
        .select("pattern", "best.*", F.round(confidence, 9).alias("confidence"))
        .filter(F.col("support") >= settings.least_support)
        .filter(F.col("confidence") >= settings.least_confidence)
    )


def _discover_entities(graph: DataFrame, patterns: DataFrame) -> DataFrame:
    return (
        graph.filter(F.col("kind").isNull())
        .select("pattern", "entity")
        .join(patterns, "pattern")
        .groupBy("entity")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("entity", "best.*")
    )


def _count_phrase_occurrences(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return partial counts of the ``occurrences`` of each candidate phrase ``key`` in the documents.

    A fixed-size bitmap filters out nearly all other phrases before the shuffle. Each task
    pre-aggregates counts across its batches and flushes them when it ends or its buffer is full.
    """
    phrase_filter = build_phrase_filter(candidates)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = Counter()
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            words = extract_normalized_words(chunk)
            hashes = words.hashes()
            for width in range(1, CONTEXT_WORDS + 1):
                keys = words.windows(hashes, width)[1]
                keys, counts = count_unique(keys[phrase_filter(keys)])
                buffered_counts.update(
                    dict(zip(keys.view(np.int64).tolist(), counts.tolist()))
                )
            if len(buffered_counts) > _MAX_BUFFERED_COUNTS:
                yield _to_record_batch(buffered_counts)
                buffered_counts.clear()
        yield _to_record_batch(buffered_counts)

    return documents.select("text").mapInArrow(
        count_partition, "key bigint, occurrences bigint"
    )


def build_phrase_filter(phrases: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size bitmap filter on the phrases' ``key`` hashes, with no false negatives."""
    shift = 64 - _FILTER_BITS
    slots = (
        phrases.select(F.shiftrightunsigned("key", shift).cast("int"))
        .distinct()
        .toArrow()
    )
    flags = np.zeros(1 << _FILTER_BITS, bool)
    flags[slots[0].to_numpy()] = True
    bitmap = np.packbits(flags, bitorder="little")

    def might_contain(keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(shift)).astype(np.int32)
        return bitmap[slot >> 3] >> (slot & 7) & 1 == 1

    return might_contain


def extract_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, normalised the same way as phrases. Texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return Words.of(
        pa.array([normalize_to_bytes(text) for text in encoded], pa.string())
    )


def _to_record_batch(counts: Counter) -> pa.RecordBatch:
    columns = [
        pa.array(list(values), pa.int64()) for values in (counts, counts.values())
    ]
    return pa.record_batch(columns, ["key", "occurrences"])


def phrase_keys(phrases: pa.Array) -> pa.Array:
    """Return the key each phrase is counted under: the hash of the n-gram spanning the whole phrase."""
    words = extract_normalized_words(phrases)
    keys = np.zeros(len(phrases), np.uint64)
    hashes = words.hashes()
    for width in range(1, CONTEXT_WORDS + 1):
        starts, ngram_hashes = words.windows(hashes, width)
        keys[words.rows[starts]] = ngram_hashes
    return pa.array(keys.view(np.int64))
