"""Tokenize batches of texts into NumPy arrays for use inside Arrow UDFs."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are many times larger than the input text, so process batches in chunks.
CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, about ``chunk_bytes`` each. Nulls become empty."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end].fill_null("")


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each byte's row index. Texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    row_indices = np.repeat(
        np.arange(len(encoded), dtype=np.uint32), [len(text) for text in encoded]
    )
    return np.frombuffer(b"".join(encoded), np.uint8), row_indices


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively so that the high bits depend on every input bit."""
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


def count_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace, in order."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts. Word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.not_equal(words, "")
        encoded = words.filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_indices.to_numpy(),
            len(texts),
        )

    def count(self, row_indices: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or each text's occurrences in ``row_indices`` if given."""
        return np.bincount(
            self.rows if row_indices is None else row_indices, minlength=self.n_texts
        )

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one integer per vocabulary entry."""
        word_values = vocabulary_values.to_numpy()[self.codes]
        return np.bincount(self.rows, word_values, self.n_texts).astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )
        return hashes[self.codes]

    def windows(
        self, values: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and a hash of ``values`` for each word n-gram within a text."""
        num_windows = max(len(values) - ngram_size + 1, 0)
        hashes = mix_hash64(values[:num_windows])
        for offset in range(1, ngram_size):
            hashes = mix_hash64(hashes + values[offset : offset + num_windows])
        starts = np.flatnonzero(
            self.rows[:num_windows]
            == self.rows[ngram_size - 1 : ngram_size - 1 + num_windows]
        )
        return starts, hashes[starts]

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Count the words in each text that are covered by an n-gram repeated in that text."""
        row_word_keys = (
            self.rows.astype(np.uint64) << np.uint64(32)
        ) | self.codes.astype(np.uint64)
        starts, hashes = self.windows(mix_hash64(row_word_keys), ngram_size)
        order = np.argsort(hashes)
        ties = np.flatnonzero(np.diff(hashes[order]) == 0)
        first = starts[order[ties]]
        second = starts[order[ties + 1]]
        is_match = np.all(
            [
                row_word_keys[first + i] == row_word_keys[second + i]
                for i in range(ngram_size)
            ],
            axis=0,
        )
        duplicate_starts = np.concatenate([first[is_match], second[is_match]])
        is_covered = np.zeros(len(row_word_keys), bool)
        for offset in range(ngram_size):
            is_covered[duplicate_starts + offset] = True
        return self.count(self.rows[is_covered])
