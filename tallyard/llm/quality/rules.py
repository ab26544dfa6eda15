"""Rule-based quality filtering: text statistics and a calibrated n-gram model with fixed thresholds.

The model is a logistic regression on hashed word unigrams, word bigrams and character trigrams.
It is fitted on a bounded sample of labelled documents. Scoring is a single pass over the texts in
Arrow batches, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.logistic import (
    LinearModel,
    SparseMatrix,
    select_calibration_rows,
    fit_calibrated,
    sigmoid,
)
from tallyard.llm.common.rows import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyard.llm.common.tables import sample_labelled_documents
from tallyard.llm.common.words import (
    Words,
    count_unique,
    flatten_text_bytes,
    iter_text_chunks,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

_HASH_BITS = 18
_TRIGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Thresholds:
    """Fixed quality thresholds applied to every document."""

    fewest_words: int = 10
    most_repeated_percent: int = 20
    keep_probability: float = 0.5
    high_probability: float = 0.9


def train_ngram_model(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = 4_000,
    ridge: float = 0.05,
) -> LinearModel:
    """Fit the model on at most ``training_rows`` documents with a ``labels.quality`` of 1 or 0.

    A quarter of the sample is held out for calibration. Feature hashing runs on the executors, so
    the texts are never collected to the driver. If the labels contain a single class, the model
    always predicts that class. With no labels, it predicts a probability of 0.5.
    """
    sample = sample_labelled_documents(
        documents.select("doc_id", "text"), labels, "quality", training_rows
    )
    hashed_features = F.arrow_udf(
        _build_feature_lists, "array<struct<column:int,value:float>>"
    )("text")
    collected = (
        sample.select("doc_id", "label", hashed_features.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    entries = pc.list_flatten(collected["cells"])
    features = SparseMatrix(
        pc.list_parent_indices(collected["cells"]).to_numpy(),
        pc.struct_field(entries, "column").to_numpy().astype(np.intp),
        pc.struct_field(entries, "value").to_numpy(),
        (len(collected), 1 << _HASH_BITS),
    )
    sample_labels = collected["label"].to_numpy()
    return fit_calibrated(
        features, sample_labels, ridge, 1.0 - select_calibration_rows(sample_labels)
    )


def apply_quality_rules(
    documents: DataFrame, model: LinearModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``base_failed``, ``kept``, ``probability`` and ``grade``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points and
    ``n_symbols`` counts matches of ``SYMBOL_PATTERN``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a 5-gram that occurs
    more than once in the text.

    A document fails the base rules if it has too few words or too many repeated words. Otherwise
    it is kept if the model's probability meets the threshold. The grade is ``high``, ``fair`` or
    ``rejected``.

    Null texts are treated as empty and fail. Long texts are not truncated, and duplicate rows are
    scored independently. Output columns overwrite input columns of the same name. Empty input
    returns an empty DataFrame.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_metrics(chunk, model) for chunk in iter_text_chunks(texts)]
        )

    statistics_ddl = ",".join(f"{name}:bigint" for name in STATISTIC_COLUMNS)
    metrics = F.arrow_udf(
        compute_metrics, f"struct<{statistics_ddl},probability:double>"
    )("text")
    output_columns = {name: F.col("measured")[name] for name in STATISTIC_COLUMNS}
    n_words = output_columns["n_words"]
    probability = F.col("measured.probability")
    is_repetitive = (
        100 * output_columns["n_repeat_words"]
        > thresholds.most_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.fewest_words) | is_repetitive
    is_kept = ~base_failed & (probability >= thresholds.keep_probability)
    grade = F.when(~is_kept, "rejected").when(
        probability >= thresholds.high_probability, "high"
    )
    output_columns |= {
        "base_failed": base_failed,
        "kept": is_kept,
        "probability": probability,
        "grade": grade.otherwise("fair"),
    }
    return unpack_passthrough_columns(
        pack_passthrough_columns(documents, measured=metrics), output_columns
    )


def ngram_features(texts: pa.Array, words: Words) -> SparseMatrix:
    """Return the square root of each n-gram hash bucket's relative frequency, per text in a chunk.

    Character trigrams are computed over UTF-8 bytes. All bigrams of two identical words share one
    bucket, so the model learns a single weight for word repetition across the whole vocabulary.
    """
    unigram_hashes = words.hashes()
    starts, bigram_hashes = words.windows(unigram_hashes, 2)
    bigram_hashes[words.codes[starts] == words.codes[starts + 1]] = 0
    word_buckets = (
        np.concatenate([unigram_hashes, bigram_hashes]) >> np.uint64(64 - _HASH_BITS)
    ).astype("u4")
    word_rows = np.concatenate([words.rows, words.rows[starts]]).astype("u4")

    text_bytes, byte_rows = flatten_text_bytes(texts)
    text_bytes = text_bytes.astype("u4")
    trigram_hashes = (
        text_bytes[:-2] << 16 | text_bytes[1:-1] << 8 | text_bytes[2:]
    ) * _TRIGRAM_MULTIPLIER
    trigram_keys = byte_rows[2:] << _HASH_BITS | trigram_hashes >> (32 - _HASH_BITS)
    trigram_keys = trigram_keys[byte_rows[:-2] == byte_rows[2:]]

    keys, counts = count_unique(
        np.concatenate([word_rows << _HASH_BITS | word_buckets, trigram_keys])
    )
    rows, columns = np.divmod(keys.astype(np.intp), 1 << _HASH_BITS)
    frequencies = counts / np.bincount(rows, counts)[rows]
    return SparseMatrix(
        rows, columns, np.sqrt(frequencies), (len(texts), 1 << _HASH_BITS)
    )


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    feature_lists = []
    for chunk in iter_text_chunks(texts):
        matrix = ngram_features(chunk, Words.of(chunk))
        entries = pa.StructArray.from_arrays(
            [matrix.columns.astype("i4"), matrix.values.astype("f4")],
            ["column", "value"],
        )
        offsets = np.searchsorted(matrix.rows, np.arange(len(chunk) + 1))
        feature_lists.append(pa.ListArray.from_arrays(offsets.astype("i4"), entries))
    return pa.concat_arrays(feature_lists)


def _compute_text_metrics(texts: pa.Array, model: LinearModel) -> pa.Array:
    words = Words.of(texts)
    metrics = [
        words.count(),
        words.total(pc.utf8_length(words.vocabulary)),
        words.total(pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)),
        _count_duplicate_lines(texts),
        words.repeated(REPEAT_WINDOW),
        sigmoid(model.margins(ngram_features(texts, words))),
    ]
    return pa.StructArray.from_arrays(metrics, [*STATISTIC_COLUMNS, "probability"])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.and_not(pc.not_equal(lines, ""), pc.ascii_is_space(lines))
    codes = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    rows = pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    unique_keys, counts = count_unique(rows << 32 | codes)
    return np.bincount(unique_keys >> 32, counts - 1, len(texts)).astype(np.int64)
