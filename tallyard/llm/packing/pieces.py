"""Tokenise documents and split them into pieces that fit the context window."""

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallyard.llm.common.words import Words, iter_text_chunks

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary())]
)
_CHUNK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 750_000
_LOWERCASE_LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_TOKENIZER_PROBE_TEXT = (
    "The  OLD façade's \t2 doors,\nÉtage 10.5; (wait)!! I'LL Go... e.g.\r\nDone?"
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    by_word: bool = False,
    remembered_words: int = _WORD_CACHE_SIZE,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and binary ``ids``.

    Each document is encoded without special tokens and terminated with ``eos_id``. Only documents
    that exceed the window are split, into full windows and a remainder. Null or empty text yields
    just ``eos_id``. Every row is tokenised, including duplicates and rows with a null id. Other
    columns are not read.

    ``by_word`` encodes each distinct word once per task, which is several times faster. It requires
    a tokenizer that ignores case and whitespace and splits off punctuation, and raises otherwise.
    ``remembered_words`` limits the size of the word cache, which uses about 200 bytes per word.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_factory = (
        partial(CachedWordEncoder, capacity=remembered_words)
        if by_word
        else TextEncoder
    )
    eos_bytes = _ids_to_bytes([eos_id])
    probe_texts = pa.array([_TOKENIZER_PROBE_TEXT])
    if by_word and CachedWordEncoder(tokenizer_json).encode(probe_texts) != TextEncoder(
        tokenizer_json
    ).encode(probe_texts):
        raise ValueError(f"{tokenizer_path} does not encode texts word by word")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_factory(tokenizer_json)
            doc_ids = iter(batch["doc_id"].to_pylist())
            for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                pieces = [
                    (doc_id, *piece)
                    for ids, doc_id in zip(encoder.encode(chunk), doc_ids)
                    for piece in _split_token_ids(ids + eos_bytes, window)
                ]
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


class TextEncoder:
    """Encodes whole texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = _load(tokenizer_json)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [_ids_to_bytes(encoding.ids) for encoding in encodings]


class CachedWordEncoder:
    """Encodes texts by concatenating the cached token ids of their words."""

    def __init__(self, tokenizer_json: str, capacity: int = _WORD_CACHE_SIZE):
        self._ids_of = _WordIdCache(_load(tokenizer_json))
        self._capacity = capacity

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text as bytes."""
        if len(self._ids_of) > self._capacity:
            self._ids_of.clear()
        words = Words.of(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        ids = pa.array([self._ids_of[word] for word in vocabulary], pa.binary()).take(
            words.codes
        )
        offsets = np.append(0, np.cumsum(words.count())).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"").to_pylist()


class _WordIdCache(dict):
    """Lazily populated cache of token ids by word.

    ``Word,`` is looked up as ``word`` and ``,``, which are often already cached. A word of lowercase
    Latin letters needs no normalisation or splitting, so it goes straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        pre_tokenizer = tokenizer.pre_tokenizer or WhitespaceSplit()
        self._spelling = {
            ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LOWERCASE_LETTERS
        }

    def __missing__(self, word: str) -> bytes:
        match = _LATIN_WORD.fullmatch(word)
        if not match:
            ids = _ids_to_bytes(
                self._tokenizer.encode(word, add_special_tokens=False).ids
            )
        elif (letters := match[1].lower()) != word:
            ids = self[letters] + self[match[2]]
        else:
            ids = _ids_to_bytes(
                [token.id for token in self._tokenize(word.translate(self._spelling))]
            )
        self[word] = ids
        return ids


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_token_ids(ids: bytes, window: int) -> Iterator[tuple[int, int, int, bytes]]:
    item_size = TOKEN_ID_DTYPE.itemsize
    num_tokens = len(ids) // item_size
    for start in range(0, num_tokens, window):
        yield start, min(window, num_tokens - start), num_tokens, ids[
            start * item_size : (start + window) * item_size
        ]
