"""Two disjoint feature views of a document for co-training: text content and page metadata.

Each view is a compact column, with a function that converts a batch of it to a feature matrix.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.words import (
    Words,
    count_unique,
    flatten_text_bytes,
    iter_text_chunks,
)

# Columns describing a page's origin. Any that are missing from the input are skipped.
METADATA_COLUMNS = ("source", "lang")

# ASCII character classes whose frequencies are used as features. All other bytes form an extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>",
    "+/=@[\\]^_`{}~",
)
_WORD_BUCKETS = 128
_NUM_WORD_STATISTICS = 6
_NUM_CONTENT_FEATURES = (
    len(_CHARACTER_CLASSES) + 1 + _NUM_WORD_STATISTICS + _WORD_BUCKETS
)
_METADATA_BUCKETS = 256

# Smoothing terms added to the frequency denominators, so very short texts give only weak evidence.
_PRIOR_WORDS = 3
_PRIOR_BYTES = 20


def content_view() -> Column:
    """Return character class, repetition and hashed word features of all ``text`` as packed floats."""
    return F.arrow_udf(packed_content, "binary")("text")


def packed_content(texts: pa.Array) -> pa.Array:
    """Compute the ``content_view`` values for a batch of texts."""
    matrices = (
        _compute_content_features(chunk).astype(np.float16)
        for chunk in iter_text_chunks(texts)
    )
    return pa.array(
        [row.tobytes() for matrix in matrices for row in matrix], pa.binary()
    )


def content_matrix(packed: pa.Array) -> np.ndarray:
    """Unpack a batch of ``content_view`` values into a feature matrix."""
    values = np.frombuffer(b"".join(packed.to_pylist()), np.float16)
    return values.reshape(len(packed), _NUM_CONTENT_FEATURES).astype(np.float64)


def metadata_view(documents: DataFrame) -> Column:
    """Hash the source, language, page size, line count and mean line length into feature buckets."""
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text)
    n_lines = n_bytes - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    origin_features = [
        F.col(name).cast("string")
        for name in METADATA_COLUMNS
        if name in documents.columns
    ]
    size_features = [
        F.floor(2 * F.log2(metric + 1))
        for metric in (n_bytes, n_lines, n_bytes / n_lines)
    ]
    feature_groups = [
        *([feature] for feature in origin_features + size_features),
        origin_features,
        size_features[:2],
    ]
    hashes = (
        F.xxhash64(F.lit(index), *group) for index, group in enumerate(feature_groups)
    )
    return F.array(
        *(
            F.pmod(feature_hash, _METADATA_BUCKETS).cast("int")
            for feature_hash in hashes
        )
    )


def metadata_matrix(buckets: pa.Array) -> np.ndarray:
    """Convert a batch of ``metadata_view`` values to a feature matrix."""
    rows = pc.list_parent_indices(buckets)
    columns = pc.list_flatten(buckets)
    return _histogram(
        rows.to_numpy(), columns.to_numpy(), len(buckets), _METADATA_BUCKETS
    )


def _compute_content_features(texts: pa.Array) -> np.ndarray:
    text_bytes, byte_rows = flatten_text_bytes(texts)
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_index, characters in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_index
    characters = _histogram(
        byte_rows, byte_to_class[text_bytes], len(texts), len(_CHARACTER_CLASSES) + 1
    )
    characters /= characters.sum(axis=1, keepdims=True) + _PRIOR_BYTES

    words = Words.of(texts)
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.intp)
    bucket_counts = _histogram(words.rows, buckets, len(texts), _WORD_BUCKETS)
    word_features = np.hstack([_compute_word_statistics(words), bucket_counts])
    return np.hstack(
        [characters, word_features / (words.count()[:, None] + _PRIOR_WORDS)]
    )


def _compute_word_statistics(words: Words) -> np.ndarray:
    """Return four repetition counts per text, plus counts of short words and unusual word endings."""
    row_word_keys = words.rows << 32 | words.codes
    unique_keys, counts = count_unique(row_word_keys)
    max_repeats = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, counts - 1)
    is_short = pc.less_equal(pc.utf8_length(words.vocabulary), 3)
    has_unusual_ending = pc.match_substring_regex(
        words.vocabulary, r"""[^\pL\pN\pM.,;:?'")]$"""
    )
    return np.column_stack(
        [
            words.count() - words.count(unique_keys >> 32),
            max_repeats,
            words.count(words.rows[1:][np.diff(row_word_keys) == 0]),
            words.repeated(3),
            words.total(is_short.cast(pa.int8())),
            words.total(has_unusual_ending.cast(pa.int8())),
        ]
    )


def _histogram(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, n_columns: int
) -> np.ndarray:
    counts = np.bincount(rows * n_columns + columns, minlength=n_rows * n_columns)
    return counts.reshape(n_rows, n_columns).astype(np.float64)
