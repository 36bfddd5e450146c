"""Tests that check similarity joins against brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from license_atlas.operators import similarity
from license_atlas.operators.similarity import (
    PATTERN,
    find_similar_pairs,
    explode_wildcard_patterns,
)
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("block_length", [1, 2, 3, similarity.BLOCK_LENGTH])
def test_strings_share_pattern_iff_within_edit_distance_one(
    spark, monkeypatch, block_length
):
    monkeypatch.setattr(similarity, "BLOCK_LENGTH", block_length)
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("añ💈", repeat=n)
    ]
    pairs = make_df(spark, "a string, b string", itertools.product(texts, texts))
    patterns = explode_wildcard_patterns(pairs.filter("a = b"), "b")
    matched = patterns.join(patterns.withColumnRenamed("a", "b"), PATTERN).select(
        "a", "b"
    )
    assert collect_sorted_rows(matched.distinct()) == collect_sorted_rows(
        pairs.filter(F.levenshtein("a", "b") <= 1)
    )


def test_matches_very_long_strings_with_single_edit(spark):
    text = "".join(random.Random(2).choices("ABCÑ ", k=100_000))
    edited_text = text[:70_001] + text[70_002:]
    df = make_df(
        spark, "a int, text string", enumerate([text, edited_text, edited_text + "X"])
    )
    patterns = explode_wildcard_patterns(df, "text")
    matched = patterns.join(patterns.withColumnRenamed("a", "b"), PATTERN).filter(
        "a < b"
    )
    assert collect_sorted_rows(matched.select("a", "b").distinct()) == [(0, 1), (1, 2)]


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_finds_all_similar_pairs_across_string_lengths(spark, threshold):
    rng = random.Random(5)
    names = {"AAA", "AAAA", "ABAB", "BABA", "AB", ""}
    for length in [*range(3, 30), *range(44, 56), *range(155, 170, 2), 900]:
        name = "".join(rng.choices("ABCDEFGHIJKLMNOPÑ💈 ", k=length))
        for _ in range(8):
            names |= {name, name + " SALON"}
            edit_pos = rng.randrange(len(name) + 1)
            edit_len = 1 + length // 25
            insertion = rng.choice(["", "XYZWVUT"[:edit_len]])
            delete_len = rng.choice([0, edit_len])
            name = name[:edit_pos] + insertion + name[edit_pos + delete_len :]

    trigrams = {
        n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names if len(n) > 2
    }
    jaccard_scores = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(sorted(trigrams), 2)
    )
    expected = [pair for pair in jaccard_scores if pair[2] >= threshold]
    df = make_df(spark, "name string", [(name,) for name in [*names, *names, None]])
    assert (
        expected and collect_sorted_rows(find_similar_pairs(df, threshold)) == expected
    )
