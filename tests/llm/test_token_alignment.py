"""Tests for token alignment against full-text encodings from tokenizers and SentencePiece."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from license_atlas.llm import queries
from license_atlas.llm.byte_tokenizers import TokenizerFile
from license_atlas.llm.encoding import resolve_tokenizer_path
from license_atlas.llm.token_alignment import align_tokens, link_counts, score_links
from license_atlas.llm.token_groups import align
from tests.llm.corpora import documents, drop_null_ids, edge_case_rows, sample_rows
from tests.support import data_dir, collect_sorted_rows

EDGE_CASE_DOCS = [
    (20, "a<|endoftext|>b <s> </s><unk> <0x41>"),
    (21, "a space mark ▁ cannot be spelled"),
    (22, " "),
    (23, "  leading, doubled  and trailing "),
    (24, "it's 12345 ﬁ 𝔞𝔟 �\n\n\tend\n"),
]


def tokenizer_paths():
    return resolve_tokenizer_path(), resolve_tokenizer_path("piece_bpe_32k.model")


@cache
def load_reference_tokenizers():
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


@cache
def load_tokenizers():
    return [TokenizerFile.read(path).open() for path in tokenizer_paths()]


def reference_tokens(text):
    """Return a list of `(id, start, stop)` token tuples for each tokenizer."""
    tokenizer_a, tokenizer_b = load_reference_tokenizers()
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b_ids, map(tokenizer_b.id_to_piece, b_ids), strict=True)
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], []
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)

    def add_offsets(ids, tokens):
        spans = pairwise(accumulate(map(len, tokens), initial=0))
        return [(token_id, *span) for token_id, span in zip(ids, spans, strict=True)]

    return add_offsets(encoded.ids, encoded.tokens), add_offsets(b_ids, pieces)


def reference_groups(text):
    tokenizations = reference_tokens(text)
    boundaries = {stop for *_, stop in tokenizations[0]} & {
        stop for *_, stop in tokenizations[1]
    }

    def split_at_boundaries(tokens):
        groups = [[]]
        for token_id, _, stop in tokens:
            groups[-1].append(token_id)
            if stop in boundaries:
                groups.append([])
        return groups[:-1]

    return list(
        zip(
            pairwise([0, *sorted(boundaries)]),
            *map(split_at_boundaries, tokenizations),
            strict=True,
        )
    )


def reference_links(groups):
    return Counter(pair for _, a_ids, b_ids in groups for pair in product(a_ids, b_ids))


def reference_scores(rows):
    """Return the per-document counts and alignment notation, plus the token translation table."""
    aligned = [
        (doc_id, reference_groups(text)) for doc_id, text, *_ in drop_null_ids(rows)
    ]
    doc_counts = Counter(
        pair for _, groups in aligned for pair in reference_links(groups)
    )
    max_counts = {
        a: count
        for (a, _), count in sorted(doc_counts.items(), key=lambda item: item[1])
    }
    scores = []
    for doc_id, groups in aligned:
        links = reference_links(groups)
        serialized = [
            "|".join(",".join(map(str, ids)) for ids in sides) for _, *sides in groups
        ]
        token_counts = [sum(len(group[side]) for group in groups) for side in (1, 2)]
        n_best = sum(
            count
            for pair, count in links.items()
            if doc_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(count * doc_counts[pair] for pair, count in links.items())
        notation = ";".join(serialized)
        scores.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                links.total(),
                notation,
                n_best,
                count_sum,
            )
        )
    return sorted(scores), sorted(
        (a, b, n, n == max_counts[a]) for (a, b), n in doc_counts.items()
    )


def test_sample_corpus_matches_reference(spark):
    result_df = queries.tokenizer_alignment(spark, data_dir("sf0.01"))
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    expected, _ = reference_scores(sample_rows("documents", "doc_id", "text"))
    assert collect_sorted_rows(result_df) == [
        (
            *counts,
            n_best,
            count_sum,
            notation and hashlib.sha256(notation.encode()).hexdigest(),
        )
        for *counts, notation, n_best, count_sum in expected
    ]


@pytest.mark.parametrize("broadcast_pairs", [0, 40, 2**19])
def test_edge_case_rows_match_reference_for_each_broadcast_limit(
    spark, broadcast_pairs
):
    rows = [
        row
        for row in edge_case_rows() + EDGE_CASE_DOCS
        if broadcast_pairs == 40 or row[0] != 11
    ]
    aligned_df = align_tokens(
        documents(spark, rows), *tokenizer_paths(), ["links", "notation"]
    )
    expected_scores, expected_counts = reference_scores(rows)
    assert (
        collect_sorted_rows(score_links(aligned_df, broadcast_pairs)) == expected_scores
    )
    assert collect_sorted_rows(link_counts(aligned_df)) == expected_counts
    assert [row[0] for row in expected_scores if row[1:] == (0, 0, 0, 0, "", 0, 0)] == [
        1,
        2,
        21,
    ]


def test_groups_and_overlaps_match_reference(spark):
    rows = [(1, None), (2, "Ünaffordable 日本語 tokenizations"), *EDGE_CASE_DOCS]
    aligned_df = align_tokens(
        documents(spark, rows).coalesce(1), *tokenizer_paths(), ["groups", "overlaps"]
    )
    for row, (_, text) in zip(sorted(aligned_df.collect()), rows, strict=True):
        assert [
            ((g.start, g.stop), g.a_ids, g.b_ids) for g in row.groups
        ] == reference_groups(text)
        a, b = map(enumerate, reference_tokens(text))
        overlaps = [
            (i, j, min(x[2], y[2]) - max(x[1], y[1]))
            for (i, x), (j, y) in product(a, b)
        ]
        assert row.overlaps == [overlap for overlap in overlaps if overlap[2] > 0]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("  ab'sé1.\n\r\t\xa0▁語", max_size=24), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(texts):
    aligned = align(pa.array(texts), *load_tokenizers())
    for side, tokens in enumerate([aligned.a, aligned.b]):
        actual = [
            tokens.ids[start:stop].tolist() for start, stop in pairwise(tokens.by_text)
        ]
        assert actual == [
            [token_id for token_id, *_ in reference_tokens(text)[side]]
            for text in texts
        ]


def test_counts_links_in_large_group_without_materializing_them():
    aligned = align(pa.array(["zn" * 50_000]), *load_tokenizers())
    links = aligned.links()
    assert links.uses.sum() == aligned.links_per_text().sum() > 10**9
    assert len(links.uses) < 100


def test_self_alignment_is_one_to_one(spark):
    docs_df = documents(spark, [(1, ""), (2, "Hello there, 世界")])
    empty_counts, counts = collect_sorted_rows(
        align_tokens(docs_df, tokenizer_paths()[0], tokenizer_paths()[0], []).drop(
            "doc_id"
        )
    )
    assert empty_counts == (0, 0, 0, 0)
    assert len(set(counts)) == 1


def test_empty_input(spark):
    assert score_links(
        align_tokens(documents(spark, []), *tokenizer_paths(), ["links"])
    ).isEmpty()
