"""Tests that SimHash groups match a brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from license_atlas.llm import queries
from license_atlas.llm.hamming_trie import _prefix_masks
from license_atlas.llm.simhash import group_fingerprints, find_near_duplicates
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    lower,
    edge_case_rows,
    sample_rows,
    reference_component_ids,
    words,
)
from tests.support import data_dir, make_df, collect_sorted_rows


def reference_fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(ids, fingerprints, max_distance=4):
    values = np.array(fingerprints, np.uint64)
    distances = np.bitwise_count(values[:, None] ^ values)
    return reference_component_ids(ids, np.argwhere(distances <= max_distance))


def brute_force_dedup(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return sorted(
        zip(ids, fingerprints, reference_components(ids, fingerprints), strict=True)
    )


def test_sample_corpus_matches_brute_force(spark):
    expected = brute_force_dedup(sample_rows("documents", "doc_id", "text"))
    result_df = queries.simhash_groups(spark, data_dir("sf0.01"))
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]


def test_edge_case_rows(spark):
    actual = collect_sorted_rows(
        find_near_duplicates(documents(spark, edge_case_rows()))
    )
    unsigned = sorted(
        (doc_id, value % 2**64, component) for doc_id, value, component, _ in actual
    )
    assert unsigned == brute_force_dedup(drop_null_ids(edge_case_rows()))
    assert actual[1:4] == [(1, 0, 1, 3), (2, 0, 1, 3), (3, 0, 1, 3)]


@pytest.mark.parametrize(
    ("distance", "task_leaves"), [(4, 2**16), (4, 40), (1, 5), (7, 2**16)]
)
def test_clusters_chains_and_singletons_match_brute_force(spark, distance, task_leaves):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)] + [0, 2**64 - 1, 2**63]
    fingerprints += [
        flip_bits(value, rng.randint(distance, distance + 1)) for value in fingerprints
    ]
    fingerprints += [flip_bits(fingerprints[0], rng.randrange(8)) for _ in range(900)]
    for _ in range(200):
        fingerprints.append(flip_bits(fingerprints[-1], distance))
    ids = rng.sample(range(10**6), len(fingerprints))

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", zip(ids, signed, strict=True)
    )
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, distance, task_leaves),
        "doc_id",
        "component_id",
    )
    assert actual == sorted(
        zip(ids, reference_components(ids, fingerprints, distance), strict=True)
    )


@pytest.mark.parametrize("leaves", [10**3, 10**7, 10**12])
def test_any_four_bit_flips_leave_at_least_one_trie_prefix_unchanged(leaves):
    masks = np.array(_prefix_masks(4, leaves)).view(np.uint64)
    bit_flips = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    assert np.logical_or.reduce([bit_flips & mask == 0 for mask in masks]).all()


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
