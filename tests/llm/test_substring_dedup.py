"""Tests for substring deduplication against a brute-force count of every window in the corpus."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from license_atlas.llm import queries, queries_sql
from license_atlas.llm.batches import from_bytes
from license_atlas.llm.substring_dedup import remove_repeats
from license_atlas.llm.super_kmers import find_windows, pack_words
from license_atlas.llm.words import Vocabulary
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    edge_case_rows,
    random_text,
    words,
)
from tests.support import assert_matches_sql, data_dir


def brute_force_dedup(rows, window):
    def get_ngrams(tokens):
        return [
            " ".join(tokens[n : n + window]) for n in range(len(tokens) - window + 1)
        ]

    counts = Counter(ngram for row in rows for ngram in get_ngrams(words(row[1])))
    expected = []
    for doc_id, text, *_ in rows:
        tokens = words(text)
        removed = np.zeros(len(tokens), bool)
        for start, ngram in enumerate(get_ngrams(tokens)):
            if counts[ngram] > 1:
                removed[start : start + window] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.item)
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        deduped_text = " ".join(
            word
            for word, is_removed in zip(tokens, removed, strict=True)
            if not is_removed
        )
        expected.append((doc_id, len(tokens), removed.sum(), spans, deduped_text))
    return sorted(expected)


def test_sample_corpus_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    result_df = queries.repeated_passages(spark, input_dir)
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES, input_dir)


def test_edge_case_rows_and_window_length_boundaries(spark):
    rows = edge_case_rows() + [(20, "ha " * 35), (21, "ho " * 36), (22, "a b c " * 500)]
    for length in (34, 35, 36):
        passage = random_text(length, length)
        rows.append((100 + length, f"{passage} {random_text(-length - 500, 50)}"))
        rows.append(
            (
                200 + length,
                f"{random_text(200 + length, 50)}\n" + passage.replace(" ", "\t "),
            )
        )
        rows.append((300 + length, passage.upper()))
    result_df = remove_repeats(documents(spark, rows).repartition(3))
    assert sorted(result_df.collect()) == brute_force_dedup(drop_null_ids(rows), 35)


@pytest.mark.parametrize(
    ("window", "crowded_windows"), [(1, 0), (5, 10**9), (9, 0), (12, 40)]
)
def test_small_vocabulary_with_frequent_passage(spark, window, crowded_windows):
    passage = random_text("common", 14, vocabulary=3)
    rows = [
        (
            n,
            f"{random_text(n, n % 40, 3)} é{n} {passage if n % 3 == 0 else ''} {random_text(n + 1000, 9, 3)}",
        )
        for n in range(400)
    ]
    result_df = remove_repeats(
        documents(spark, rows).repartition(4), window, crowded_windows
    )
    assert sorted(result_df.collect()) == brute_force_dedup(rows, window)


def test_packed_word_codes_are_unique_and_prefix_free():
    tokens = (
        [f"w{n}" for n in range(20_000)]
        + [chr(n) for n in range(0x21, 0x800)]
        + ["C)", "\0"]
    )
    windows = find_windows(pa.array([" ".join(tokens)]), 1, 1)
    packed = from_bytes(
        *pack_words(windows, Vocabulary(windows.distinct[:19_000]))
    ).to_pylist()
    assert len(set(packed)) == len(tokens)
    assert all(code[-1] < 0x80 <= min(code[:-1], default=0x80) for code in packed)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
