"""Tests for token IDs, length histograms and sequence packing against the tokenizers library."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from license_atlas.llm import queries, token_counts
from license_atlas.llm.encoding import Encoder, resolve_tokenizer_path
from license_atlas.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpora import documents, drop_null_ids, edge_case_rows, sample_rows
from tests.support import data_dir, make_df, collect_sorted_rows

WHITESPACE_CHARS = (
    "  \n\t\r\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
)
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"a1.,é日あ🙂",
    "'s",
    " the",
    ".\nA",
    "<|endoftext|>",
    "x" * 40,
]


@cache
def load_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def load_encoder(name):
    return Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8"))


@cache
def encode(text, name="byte_bpe_50k.json"):
    return load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_pieces(rows, max_length):
    for doc_id, text, *_ in rows:
        ids = np.array([*encode(text), 2], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -max_length))]
        for piece, (start, stop) in enumerate(pairwise(boundaries)):
            yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()


def sequence_lengths(packed):
    """Return the piece lengths of each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_preserves_token_ids(name, batch):
    ids, offsets = load_encoder(name).encode(pa.array(batch))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode(t, name) for t in batch
    ]


def assert_histogram_matches(histogram_df, lengths):
    assert collect_sorted_rows(histogram_df) == [
        (
            length,
            count,
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            len(lengths),
            sum(lengths),
            sum(n <= length for n in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
        )
        for length, count in sorted(Counter(lengths).items())
    ]


def test_sample_corpus_histogram_matches_reference(spark):
    lengths = [len(encode(text)) for (text,) in sample_rows("documents", "text")]
    assert_histogram_matches(
        queries.token_length_histogram(spark, data_dir("sf0.01")), lengths
    )


def test_histogram_quantiles_and_truncation_report_for_edge_case_rows(spark):
    lengths = sorted(len(encode(row[1])) for row in drop_null_ids(edge_case_rows()))
    histogram_df = token_counts.length_histogram(
        documents(spark, edge_case_rows()), resolve_tokenizer_path()
    )
    assert_histogram_matches(histogram_df, lengths)

    quantiles = [0.01, 0.5, 0.9, 1]
    limits = [0, 1, 77, 2**16, 2**40]
    assert collect_sorted_rows(
        token_counts.length_quantiles(histogram_df, quantiles)
    ) == [
        (quantile, lengths[math.ceil(quantile * len(lengths)) - 1])
        for quantile in quantiles
    ]
    assert collect_sorted_rows(
        token_counts.truncation_report(histogram_df, limits)
    ) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_sample_corpus_packing_is_near_optimal(spark):
    packed = queries.packed_pieces(spark, data_dir("sf0.01")).toArrow()
    pieces = reference_pieces(sample_rows("documents", "doc_id", "text"), 1024)
    expected = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )

    seq_lengths = list(map(sum, sequence_lengths(packed)))
    assert max(seq_lengths) <= 1024 and len(seq_lengths) <= 1.005 * math.ceil(
        sum(seq_lengths) / 1024
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = edge_case_rows() + [(20 + n, " the" * n) for n in (62, 63, 64, 127, 128)]
    packed_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(), 2, Capacity(64)
    )
    expected = sorted(reference_pieces(drop_null_ids(rows), 64))
    assert (
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )

    unpacked = [
        (doc_id, ids[4 * start : 4 * stop])
        for _, ids, offsets, doc_ids in collect_sorted_rows(
            assemble_sequences(packed_df)
        )
        for doc_id, (start, stop) in zip(doc_ids, pairwise([*offsets, 64]), strict=True)
    ]
    assert sorted(unpacked) == sorted((piece[0], piece[4]) for piece in expected)


def test_packing_respects_capacity_limits_across_shards(spark):
    lengths = np.random.default_rng(0).integers(1, 41, 3000).tolist()
    pieces_df = make_df(
        spark, "length long, shard string", [(n, "extra") for n in lengths]
    )
    capacity = Capacity(tokens=100, documents=5, attention=2500, weights=(1, 1, 1))
    sequences = sequence_lengths(pack_pieces(pieces_df, capacity, shard_pieces=500))

    assert sorted(n for sequence in sequences for n in sequence) == sorted(lengths)
    usage = np.array([(sum(s), len(s), sum(n * n for n in s)) for s in sequences])
    assert (usage.max(axis=0) <= capacity.limits).all()
    assert len(sequences) < 1.25 * max(usage.sum(axis=0) / capacity.limits)


def test_weights_determine_best_fit_sequence():
    lengths = np.array([70, 31, 31, 5])
    by_tokens, _ = best_fit(lengths, Capacity(100, documents=3, weights=(1, 0, 0)))
    by_documents, offsets = best_fit(
        lengths, Capacity(100, documents=3, weights=(0, 1, 0))
    )
    assert by_tokens.tolist() == [0, 1, 1, 0] and by_documents.tolist() == [0, 1, 1, 1]
    assert offsets[1:].tolist() == [0, *accumulate(lengths[1:3])]


def reference_best_fit(lengths, capacity):
    """Return the piece lengths of each sequence under brute-force best-fit packing."""
    sequences = []
    for length in lengths:
        candidates = []
        for index, extended in enumerate([*sequence, length] for sequence in sequences):
            usage = sum(extended), len(extended), sum(n * n for n in extended)
            remaining = [
                1 - Fraction(*pair) for pair in zip(usage, capacity.limits, strict=True)
            ]
            if min(remaining) >= 0:
                candidates.append(
                    (math.sumprod(capacity.weights, [n * n for n in remaining]), index)
                )
        if candidates:
            sequences[min(candidates)[1]].append(length)
        else:
            sequences.append([length])
    return sequences


def test_packing_query_matches_reference_vector_best_fit(spark):
    packed = queries.packed_pieces(spark, data_dir("sf0.001")).toArrow()
    lengths = sorted(packed["length"].to_pylist(), reverse=True)
    actual = sorted(sequence_lengths(packed))
    assert actual == sorted(reference_best_fit(lengths, queries.SEQUENCE_CAPACITY))
    assert actual != sorted(reference_best_fit(lengths, Capacity(weights=(1, 0, 0))))


@given(
    st.lists(st.integers(1, 16), min_size=1, max_size=40),
    st.sampled_from([2, 4, 32]),
    st.tuples(*[st.integers(0, 3)] * 3),
)
def test_best_fit_matches_reference_across_capacities_and_ties(
    lengths, max_documents, weights
):
    capacity = Capacity(
        tokens=32, documents=max_documents, attention=256, weights=weights
    )
    sequences = defaultdict(list)
    for length, sequence_id in zip(
        lengths, best_fit(np.array(lengths), capacity)[0], strict=True
    ):
        sequences[sequence_id].append(length)
    assert list(sequences.values()) == reference_best_fit(lengths, capacity)


def test_capacity_bounds_piece_length_and_rejects_zero_limit():
    assert Capacity(1024, attention=10_000).longest_piece == 100
    with pytest.raises(ValueError):
        Capacity(documents=0)


def test_empty_input(spark):
    assert token_counts.length_histogram(
        documents(spark, []), resolve_tokenizer_path()
    ).isEmpty()
    assert pack_documents(documents(spark, []), resolve_tokenizer_path(), 2).isEmpty()
