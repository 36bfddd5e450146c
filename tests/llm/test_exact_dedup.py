"""Tests that exact deduplication matches grouping by full text, even when hashes collide."""

import hashlib

import pytest

from license_atlas.llm import queries, queries_sql
from license_atlas.llm.corpus import ascii_lower
from license_atlas.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import documents, drop_null_ids, lower, edge_case_rows
from tests.support import assert_matches_sql, data_dir, collect_sorted_rows


def brute_force_dedup(rows, select_canonical, normalize):
    expected = []
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if normalize(other_text) == normalize(text)
        ]
        checksum = hashlib.sha256(normalize(text).encode()).digest()
        expected.append(
            (
                doc_id,
                select_canonical(group),
                len(group),
                doc_id == select_canonical(group),
                checksum,
            )
        )
    return sorted(expected)


def test_sample_corpus_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_groups(spark, input_dir), queries_sql.EXACT_GROUPS, input_dir
    )


def test_edge_case_rows(spark):
    rows = [row[:2] for row in edge_case_rows()] + [(20, "É"), (21, "é"), (22, "one ")]
    result_df = find_exact_duplicates(documents(spark, rows), "largest", ascii_lower)
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        drop_null_ids(rows), max, lower
    )


@pytest.mark.parametrize("hash_bytes", [0, 1])
def test_hash_collisions_do_not_merge_distinct_texts(spark, hash_bytes):
    rows = [(n, f"text {n % 170 if n % 3 else 0}") for n in range(300)]
    result_df = find_exact_duplicates(documents(spark, rows), hash_bytes=hash_bytes)
    assert collect_sorted_rows(result_df) == brute_force_dedup(rows, min, str)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
