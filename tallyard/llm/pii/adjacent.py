"""Detect free-form identifiers, such as handles and extensions, adjacent to trusted patterns."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.words import iter_text_chunks
from tallyard.llm.pii.bootstrap import (
    BootstrapSettings,
    context_patterns,
    filter_specific_phrases,
    build_phrase_filter,
    phrase_keys,
    extract_normalized_words,
)
from tallyard.llm.pii.mentions import CONTEXT_WORDS, MENTION_TYPE, extract_tokens_at
from tallyard.operators.lookups import filter_by_lookup
from tallyard.storage.scratch import Workspace

_TOKENS_SCHEMA = "key string, start int, end int, before array<string>, after array<string>, word bigint"
_NON_WORD_PATTERN = r"[\pN@_]"


def find_adjacent_spans(
    texts: DataFrame,
    patterns: DataFrame,
    settings: BootstrapSettings,
    workspace: Workspace,
) -> DataFrame:
    """Find additional spans (``key``, ``start``, ``end``, ``kind``) in texts (``key``, ``text``).

    A token is labelled with the kind of its highest-confidence pattern, for that occurrence only:
    elsewhere the same four digits may be a year. A word-like token must be adjacent to trusted
    patterns in most of its occurrences, which avoids flagging "Monday" in "ring me on Monday".
    """
    token_cols = ["key", "start", "end", "word", "mentions"]
    trusted_patterns = patterns.select(
        F.struct("side", "phrase").alias("pattern"), "kind", "confidence"
    )
    phrases = workspace.store(
        patterns.select(F.arrow_udf(phrase_keys, "bigint")("phrase").alias("key"))
    )
    matched = workspace.store(
        _extract_adjacent_tokens(texts, phrases)
        .groupBy("key", "start", "end", "word", "before", "after")
        .agg(F.count("*").alias("mentions"))
        .select(*token_cols, F.explode(context_patterns()).alias("pattern"))
        .join(trusted_patterns, "pattern")
        .groupBy(*token_cols)
        .agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
    )
    spans = matched.filter("word IS NULL")
    wordlike_spans = matched.filter("word IS NOT NULL")
    if not wordlike_spans.isEmpty():
        word_counts = (
            wordlike_spans.groupBy("word")
            .agg(F.sum("mentions"))
            .toDF("key", "mentions")
        )
        specific_words = (
            filter_specific_phrases(texts, workspace.store(word_counts), settings)
            .select("key")
            .toDF("word")
        )
        spans = spans.unionByName(
            filter_by_lookup(wordlike_spans, "word", workspace.store(specific_words))
        )
    return spans.select("key", "start", "end", "kind")


def _extract_adjacent_tokens(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Extract tokens that may be adjacent to a phrase. ``word`` is the hash of a word-like token, else null."""
    phrase_filter = build_phrase_filter(phrases)

    def extract_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in iter_text_chunks(batch["text"]):
                matches = [
                    (row_offset + row, token)
                    for row, word_indices in _find_adjacent_word_indices(
                        chunk, phrase_filter
                    ).items()
                    for token in extract_tokens_at(chunk[row].as_py(), word_indices)
                ]
                row_offset += len(chunk)
                if matches:
                    rows, tokens = zip(*matches)
                    yield _to_record_batch(
                        batch["key"].take(list(rows)), pa.array(tokens, MENTION_TYPE)
                    )

    return texts.mapInArrow(extract_from_partition, _TOKENS_SCHEMA)


def _find_adjacent_word_indices(
    texts: pa.Array, phrase_filter: Callable
) -> dict[int, set[int]]:
    """Map each matching row to the indices of the normalised words directly before or after a phrase."""
    words = extract_normalized_words(texts)
    indices_by_row = defaultdict(set)
    hashes = words.hashes()
    word_counts = words.count()
    word_offsets = np.cumsum(word_counts) - word_counts
    for width in range(1, CONTEXT_WORDS + 1):
        starts, keys = words.windows(hashes, width)
        for start in starts[phrase_filter(keys)]:
            row = int(words.rows[start])
            word_index = int(start - word_offsets[row])
            indices_by_row[row].update(
                i
                for i in (word_index - 1, word_index + width)
                if 0 <= i < word_counts[row]
            )
    return indices_by_row


def _to_record_batch(keys: pa.Array, tokens: pa.StructArray) -> pa.RecordBatch:
    values = tokens.field("value")
    word_hashes = pc.if_else(
        pc.match_substring_regex(values, _NON_WORD_PATTERN), None, phrase_keys(values)
    )
    fields = {name: tokens.field(name) for name in ("start", "end", "before", "after")}
    return pa.RecordBatch.from_pydict({"key": keys, **fields, "word": word_hashes})
