"""Tests for tokenization, least-squares packing recipes and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyard.llm import queries
from tallyard.llm.common.tables import read_table
from tallyard.llm.packing.pieces import (
    TOKEN_ID_DTYPE,
    TextEncoder,
    CachedWordEncoder,
    tokenize_into_pieces,
)
from tallyard.llm.packing.recipes import (
    choose_recipes,
    enumerate_exact_fits,
    solve_repeat_counts,
)
from tallyard.llm.packing.sequences import (
    _permute_index,
    assemble_sequences,
    pack_pieces,
)
from tallyard.runtime import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    preserves_input_columns,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

HISTOGRAMS = st.lists(
    st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=40
)


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_ids(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [[*encoding.ids, queries.END_OF_DOCUMENT_ID] for encoding in encodings]


def make_chunks(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return small_table(spark, rows, "doc_id bigint, start bigint, length bigint")


def check_packing_utilization(packed_rows, window=2048):
    """Assert that sequences have no gaps and fit the window, then return their utilization."""
    sequence_lengths = Counter()
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return sequence_lengths.total() / (window * len(sequence_lengths))


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Tokenizer.from_file(tokenizer_path()).to_str()
    return CachedWordEncoder(tokenizer_json), TextEncoder(tokenizer_json)


@settings(max_examples=200)
@given(st.lists(st.text("aAsSéÉßİΣ'.,!<|>1 \n\t\x1c\x85 ́🚚") | st.text(), min_size=1))
def test_word_encoder_matches_text_encoder(encoders, texts):
    word_encoder, text_encoder = encoders
    batch = pa.array([*texts, "a<|endoftext|>b <|ENDOFTEXT|>"])
    assert word_encoder.encode(batch) == text_encoder.encode(batch)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    df = make_documents(spark, ["Two  words"])
    ids = np.frombuffer(tokenize_into_pieces(df, path, 1).first().ids, TOKEN_ID_DTYPE)
    assert [ids.tolist()] == expected_token_ids(["Two  words"], path)
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(df, path, 1, by_word=True)


def test_exact_fits_match_brute_force():
    lengths = range(12, 0, -1)
    candidates = (
        c for depth in (1, 2, 3) for c in combinations_with_replacement(lengths, depth)
    )
    assert sorted(enumerate_exact_fits(12, 3, 12)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@settings(max_examples=100)
@given(HISTOGRAMS)
def test_repeat_counts_are_least_squares_optimal(counts):
    histogram = np.array([0, *counts])
    window = len(counts)
    recipes = list(enumerate_exact_fits(window, 3, window))
    packing_matrix = np.array(
        [np.bincount(recipe, minlength=window + 1) for recipe in recipes]
    )
    repeats = solve_repeat_counts(recipes, histogram)
    neg_gradient = (
        packing_matrix @ (histogram - repeats @ packing_matrix) / max(*counts, 1)
    )
    assert repeats.min() >= 0 and neg_gradient.max() < 1e-5
    assert np.allclose(neg_gradient[repeats > 0], 0, atol=1e-5)


@settings(max_examples=100)
@given(HISTOGRAMS)
def test_recipes_cover_each_piece_exactly_once(counts):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for recipe, repeats in choose_recipes(histogram).items():
        assert sum(recipe) <= len(counts) and repeats > 0
        np.add.at(packed_counts, list(recipe), repeats)
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert choose_recipes(histogram) == {(4, 3, 3): 100}


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        prose(1, 30_000),
        *map(prose, range(40)),
    ]
    packed_df = pack_pieces(queries.tokenized_pieces(make_documents(spark, texts)))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    actual_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("start").collect():
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(ids) == 2048 and (ids[sequence.n_tokens :] == 7).all()
        assert sequence.doc_ids[sequence.boundaries.index(piece.offset)] == piece.doc_id
        actual_ids[piece.doc_id] += ids[piece.offset :][: piece.length].tolist()
    assert actual_ids == expected_token_ids(texts, tokenizer_path())


def test_packs_full_sample_corpus_with_little_padding(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = dict(zip(texts, expected_token_ids(texts.values(), tokenizer_path())))
    token_counts = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.start):
        ids = np.array(ids_by_doc[piece.doc_id], TOKEN_ID_DTYPE)
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start :][: piece.length].tobytes()
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert check_packing_utilization(packed_rows) > 0.985


def test_packing_is_independent_of_partitioning(spark, configure):
    pieces_df = make_chunks(spark, [600] * 300 + list(range(1, 2049, 7)))
    expected = pack_pieces(pieces_df).collect()
    configure("spark.sql.shuffle.partitions", "300")
    assert_rows_equal(pack_pieces(pieces_df.repartition(5)), list(map(tuple, expected)))


def test_piece_lengths_are_evenly_distributed_across_sequence_ids(spark):
    packed_rows = pack_pieces(
        make_chunks(spark, [2048] * 300 + [1024] * 1400)
    ).collect()
    long_piece_counts = Counter(
        piece.sequence_id // 100 for piece in packed_rows if piece.length == 2048
    )
    assert check_packing_utilization(packed_rows) == 1 and all(
        27 <= long_piece_counts[decile] <= 33 for decile in range(10)
    )


def test_sequence_ids_stay_exact_for_billions_of_sequences(spark):
    count = 5 * 10**10
    df = small_table(spark, zip([1, count - 1]), "number bigint")
    (first,), (last,) = df.select(_permute_index(df.number, count)).collect()
    assert first + last == count


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    pieces_df = queries.tokenized_pieces(
        make_documents(spark, ["a b"] * 4, [1, 1, None, None])
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "piece", "rank", "steps")
    )
    assert preserves_input_columns(packed_df)
    assert_rows_equal(
        packed_df.select("sequence_id", "offset"), [(0, 0), (0, 3), (0, 6), (0, 9)]
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(queries.tokenized_pieces(make_documents(spark, []))).count() == 0


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to the window"):
        pack_pieces(make_chunks(spark, [5, length]))
