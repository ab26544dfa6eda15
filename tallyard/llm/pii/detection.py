"""Detect PII in documents and redact it with placeholders."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyard.functions import with_pushdown_barrier
from tallyard.llm.common.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
    split_by_bloom_filter,
)
from tallyard.llm.pii.adjacent import find_adjacent_spans
from tallyard.llm.pii.bootstrap import BootstrapSettings, bootstrap
from tallyard.llm.pii.mentions import BASE_KINDS, MENTION_TYPE, find_mentions
from tallyard.storage.scratch import Workspace, materialize

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"


class PiiDetector:
    """Detect PII in a corpus. The texts are scanned two to four times and never shuffled.

    Bootstrapping is seeded with base rule matches, recognised secrets and any caller-supplied
    ``seeds`` (``value``, ``kind``). ``patterns`` holds the learned context patterns. Next to those
    patterns, short identifiers and identifiers without a digit are also detected.

    Null or empty texts have no spans, and long texts are not truncated. Rows are keyed by both id
    and text, so rows with null ids, duplicate ids or duplicate content each get the spans of their
    own text. Output columns overwrite input columns of the same name. Empty input returns an empty
    DataFrame.
    """

    def __init__(
        self,
        documents: DataFrame,
        seeds: DataFrame | None = None,
        settings: BootstrapSettings = BootstrapSettings(),
    ):
        self._documents = documents
        mentions_col = F.arrow_udf(
            find_mentions, from_arrow_type(pa.list_(MENTION_TYPE))
        )("text")
        with Workspace() as workspace:
            mentions = workspace.store(
                documents.select(
                    _row_key().alias("key"),
                    with_pushdown_barrier(mentions_col).alias("found"),
                )
                .select("key", F.inline("found"))
                .withColumn("entity", _entity_hash(F.col("value")))
                .drop("value")
            )
            seed_entities = mentions.select("entity", "kind")
            if seeds is not None:
                seed_entities = seed_entities.union(
                    seeds.dropna().select(_entity_hash(F.col("value")), "kind")
                )
            bootstrap_result = bootstrap(
                documents, mentions, seed_entities.dropna(), settings
            )
            spans = _resolve_mention_spans(mentions, bootstrap_result.entities)
            if not bootstrap_result.patterns.isEmpty():
                texts = documents.select(_row_key().alias("key"), "text")
                adjacent_spans = find_adjacent_spans(
                    texts, bootstrap_result.patterns, settings, workspace
                )
                spans = spans.unionByName(
                    adjacent_spans.withColumn("base", F.lit(False))
                )
            self._spans = materialize(_collect_spans_per_row(spans))
        self.patterns = bootstrap_result.patterns

    def marked(self) -> DataFrame:
        """Return the documents with a ``spans`` column (``kind``, ``start``, ``end``, ``base``).

        Offsets are in code points, and spans are sorted by start, then kind. ``base`` is true for
        spans from one of the four base rules. Base spans may overlap each other, but never overlap
        other spans.
        """
        candidate_rows, clean_rows = self._split()
        spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        return unpack_passthrough_columns(
            candidate_rows.unionByName(clean_rows, allowMissingColumns=True),
            {"spans": spans},
        )

    def redacted(self) -> DataFrame:
        """Return the documents with each span replaced by a placeholder such as ``[EMAIL]``.

        Overlapping spans share one placeholder. ``n_chars`` is recomputed if present. Documents
        without spans are unchanged.
        """
        candidate_rows, clean_rows = self._split()
        redacted_text = F.arrow_udf(_redact, "string")(
            F.col(PASSTHROUGH_COLUMN)["text"], "spans"
        )
        output_columns = {"text": redacted_text}
        if "n_chars" in self._documents.columns:
            original_n_chars = F.when(
                F.col("spans").isNull(), F.col(PASSTHROUGH_COLUMN)["n_chars"]
            )
            output_columns["n_chars"] = original_n_chars.otherwise(
                F.length(redacted_text)
            )
        return unpack_passthrough_columns(candidate_rows, output_columns).union(
            unpack_passthrough_columns(clean_rows, {})
        )

    def _split(self) -> tuple[DataFrame, DataFrame]:
        rows = pack_passthrough_columns(self._documents, key=_row_key())
        candidate_rows, clean_rows = split_by_bloom_filter(
            rows, "key", self._spans.select("key")
        )
        return candidate_rows.join(self._spans, "key", "left"), clean_rows


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")


def _row_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


def _entity_hash(value: Column) -> Column:
    """Hash a normalised identifier, so formatting variants match and the raw value isn't stored."""
    return F.xxhash64(F.lower(F.regexp_replace(value, "[ ()+-]", "")))


def _resolve_mention_spans(mentions: DataFrame, entities: DataFrame) -> DataFrame:
    rule_matches = mentions.dropna(subset="kind").withColumn(
        "base", F.col("kind").isin(*BASE_KINDS)
    )
    candidates = mentions.where(F.col("kind").isNull()).drop("kind")
    entity_matches = candidates.join(entities, "entity").withColumn(
        "base", F.lit(False)
    )
    spans = rule_matches.unionByName(entity_matches, allowMissingColumns=True)
    return spans.select("key", "start", "end", "kind", "base")


def _collect_spans_per_row(spans: DataFrame) -> DataFrame:
    span = F.struct("kind", "start", "end", "base").alias("span")
    sortable_span = F.struct(
        "start", F.array_position(F.lit(list(BASE_KINDS)), F.col("kind")), span
    )
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_set(sortable_span))["span"].alias("spans")
    )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def replace_spans(text: str, row_spans: list[dict]) -> str:
        parts, position = [], 0
        for span in row_spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join(parts) + text[position:]

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            replace_spans(text, row_spans) if row_spans else text
            for text, row_spans in rows
        ],
        pa.string(),
    )
