"""Shingle sets, MinHash signatures, and approximate and exact Jaccard similarity tests."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyard.llm.common.words import Words, count_unique, iter_text_chunks

SKETCH_TYPE = "struct<n_shingles:bigint,digest:binary,minima:binary,signature:binary>"
MINHASH_VALUE_BYTES = 4

# Takes a block member's index and candidate indices, and returns a mask of matching candidates.
Matcher = Callable[[int, np.ndarray], np.ndarray]

_SHINGLES_PER_STEP = 1_024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingles (n-grams of ``shingle_words``
    words) is at least ``percent`` percent. With the defaults, the probability that a pair shares no
    band is about 3e-6 at the threshold and 7e-9 at 85% similarity. The signature test rejects such
    a pair with probability at most ``signature_risk``.

    ``block_size`` limits how many documents are compared at once. When full texts are compared,
    each uses one extra unit of block capacity per ``place_shingles`` shingles. Neither setting
    affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    signature_risk: float = 1e-7
    block_size: int = 512
    seed: int = 0
    place_shingles: int = 1_024

    @property
    def size(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values needed to pass the signature test."""
        threshold = self.percent / 100
        false_negative_rate = 0.0
        for num_matches in range(self.size):
            false_negative_rate += (
                comb(self.size, num_matches)
                * threshold**num_matches
                * (1 - threshold) ** (self.size - num_matches)
            )
            if false_negative_rate > self.signature_risk:
                return num_matches
        return self.size

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text.

        A text shorter than ``shingle_words`` has one shingle, and a text without words has none.
        """
        for chunk in iter_text_chunks(texts):
            words = Words.of(pc.ascii_lower(chunk))
            word_hashes = words.hashes()
            word_counts = words.count()
            starts, shingles = words.windows(word_hashes, self.shingle_words)
            ends = np.cumsum(word_counts)
            shingles_per_text = np.split(shingles, np.searchsorted(starts, ends[:-1]))
            for text_shingles, word_count, end in zip(
                shingles_per_text, word_counts, ends
            ):
                if 0 < word_count < self.shingle_words:
                    text_hash = xxhash.xxh3_64_intdigest(
                        word_hashes[end - word_count : end].tobytes()
                    )
                    text_shingles = np.array([text_hash], np.uint64)
                yield count_unique(text_shingles)[0]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SKETCH_TYPE`` per text: set size, digest, MinHash values and their low bytes.

        Each hash function is ``(a * x + b) mod 2^32`` with a random odd ``a`` and a random ``b``.
        For an empty shingle set, every field except the size is null.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.size, 1), dtype=np.uint32
        )
        multipliers |= 1
        sizes = []
        digests = []
        all_minima = []
        signatures = []
        for shingles in self.shingle_sets(texts):
            keys = (shingles >> np.uint64(32)).astype(np.uint32)
            minima = np.full(self.size, np.iinfo(np.uint32).max, np.uint32)
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                hashed = multipliers * keys[start : start + _SHINGLES_PER_STEP]
                hashed += offsets
                np.minimum(minima, hashed.min(axis=1), out=minima)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            all_minima.append(minima.tobytes())
            signatures.append(minima.astype(np.uint8).tobytes())
        is_empty = np.array(sizes) == 0
        fields = (
            pa.array(values, pa.binary(), is_empty)
            for values in (digests, all_minima, signatures)
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), *fields],
            ["n_shingles", "digest", "minima", "signature"],
        )

    def signature_test(self) -> Callable[[list[bytes]], Matcher]:
        """Return a matcher factory for signatures. Low-byte collisions only add false positives."""
        min_matches = self.least_agreement

        def build_matcher(signatures: list[bytes]) -> Matcher:
            matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
                len(signatures), -1
            )
            return (
                lambda index, candidates: (matrix[candidates] == matrix[index]).sum(
                    axis=1
                )
                >= min_matches
            )

        return build_matcher

    def exact_test(self) -> Callable[[list[str]], Matcher]:
        """Return an exact Jaccard matcher factory that uses bitsets of a block's shared shingles."""

        def build_matcher(texts: list[str]) -> Matcher:
            shingle_sets = list(self.shingle_sets(pa.array(texts, pa.large_string())))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            _, codes, counts = np.unique(
                np.concatenate(shingle_sets), return_inverse=True, return_counts=True
            )
            is_shared = counts > 1
            bit_positions = (np.cumsum(is_shared) - 1)[codes][is_shared[codes]].astype(
                np.uint64
            )
            text_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
                is_shared[codes]
            ]
            bitsets = np.zeros(
                (len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64
            )
            np.add.at(
                bitsets,
                (text_indices, bit_positions // 64),
                np.uint64(1) << bit_positions % 64,
            )

            def match(index: int, candidates: np.ndarray) -> np.ndarray:
                intersection = np.bitwise_count(
                    bitsets[candidates] & bitsets[index]
                ).sum(axis=1, dtype=np.int64)
                union = sizes[index] + sizes[candidates] - intersection
                return (100 * intersection >= self.percent * union) & (intersection > 0)

            return match

        return build_matcher
