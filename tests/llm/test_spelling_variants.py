"""Tests for spelling variant grouping against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from license_atlas.llm import queries, queries_sql
from license_atlas.llm.spelling_variants import (
    count_words,
    group_variants,
    extract_words,
)
from license_atlas.llm.variable_grams import GramDictionary, group_by_length
from tests.llm.corpora import (
    documents,
    drop_null_ids,
    lower,
    edge_case_rows,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, data_dir, make_df, collect_sorted_rows


def runs(text):
    return re.findall("[a-zÀ-ÿ]+", lower(text))


def within_one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def reference_groups(counts, dominance=5):
    neighbors = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if (a[0] == b[0] or a[-1] == b[-1]) and within_one_edit(a, b):
            neighbors[a].append(b)
            neighbors[b].append(a)
    top_neighbor = {
        w: min(others, key=lambda o: (-counts[o], o))
        for w, others in neighbors.items()
        if others
    }
    form = {
        w: other
        for w, other in top_neighbor.items()
        if counts[other] >= dominance * counts[w]
    }

    def find_root(word):
        return find_root(form[word]) if word in form else word

    return [
        (
            word,
            form.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(form.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def run_group_variants(spark, rows, **options):
    words_df = with_conflicting_columns(make_df(spark, "word string, n long", rows))
    return collect_sorted_rows(
        group_variants(words_df.selectExpr("*", "1 AS id", "2 AS root"), **options)
    )


def build_pruned_dictionary(words, frequent, max_list):
    unpruned = GramDictionary(2, 10, max_list)
    nodes = [
        unpruned.trie_nodes(chars) for _, chars in group_by_length(pa.array(words))
    ]
    keys, counts = np.unique(np.concatenate(nodes), return_counts=True)
    return replace(
        unpruned, keys=keys[counts > frequent], counts=counts[counts > frequent]
    )


def test_sample_corpus_matches_reference(spark):
    word_counts = Counter(
        word for (text,) in sample_rows("documents", "text") for word in runs(text)
    )
    expected = reference_groups(
        {w: n for w, n in word_counts.items() if len(w) >= 6 and n >= 5}
    )
    result_df = queries.spelling_groups(spark, data_dir("sf0.01"))
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert collect_sorted_rows(result_df) == expected
    assert sum(form is not None for _, form, *_ in expected) > 20


def test_larger_sample_matches_sql(spark):
    input_dir = data_dir("sf0.1")
    assert_matches_sql(
        queries.spelling_groups(spark, input_dir),
        queries_sql.SPELLING_GROUPS,
        input_dir,
    )


@pytest.mark.parametrize(
    "index",
    [
        {},
        {"frequent": 3, "max_list": 10**6},
        {"frequent": 3, "max_list": 12},
        {"frequent": 0, "max_list": 0},
        {"shortest_gram": 1, "longest_gram": 2, "frequent": 40, "max_list": 60},
    ],
    ids=str,
)
def test_dense_vocabulary_matches_reference_for_each_index_config(spark, index):
    rng = random.Random(0)
    letters = "aaaaaabbbbé𝔞"
    words = {"".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(2500)}
    counts = {word: 5 ** rng.randrange(7) for word in sorted(words)}
    assert run_group_variants(spark, counts.items(), **index) == reference_groups(
        counts
    )


def test_matches_reference_when_frequent_grams_exceed_dictionary_size(
    spark, monkeypatch
):
    monkeypatch.setattr("license_atlas.llm.spelling_variants._DICTIONARY_GRAMS", 30)
    counts = {"".join(w): len(w) for size in (7, 8) for w in product("ab", repeat=size)}
    assert run_group_variants(
        spark, counts.items(), frequent=2, max_list=4
    ) == reference_groups(counts)


def test_frequent_substrings_use_longer_grams():
    words = ["inter" + "".join(suffix) for suffix in product("abcdefgh", repeat=3)] + [
        "zyxwvuts"
    ]
    dictionary = build_pruned_dictionary(words, frequent=20, max_list=10**6)
    ((_, chars),) = group_by_length(pa.array(["interabc", "zyxwvuts"]))
    lengths = dictionary.decompose(chars).ends - np.arange(8)
    assert lengths.tolist() == [[4, 4, 4, 4, 3, 2, 2, 1], [2, 2, 2, 2, 2, 2, 2, 1]]
    assert dictionary.probes(chars)[1].tolist() == [2, 5]


def test_posting_lists_are_bounded_when_all_words_share_a_prefix():
    words = [
        "international" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    ((_, chars),) = group_by_length(pa.array(words))
    entries = build_pruned_dictionary(words, frequent=20, max_list=50).entries(chars)
    assert (
        max(Counter(key for _, key in set(zip(*entries, strict=True))).values()) <= 50
    )


def test_tie_breaking_dominance_threshold_and_transitive_roots(spark):
    counts = {"colour": 5, "colôur": 25, "colzur": 25, "houses": 5, "mouses": 24}
    counts |= {"a" * length: 5**length for length in range(2, 20)}
    actual = {word: rest for word, *rest in run_group_variants(spark, counts.items())}
    assert actual["colour"] == ["colzur", "colzur", 5, 2, 25]
    assert actual["houses"] == [None, "houses", 5, 1, None]
    assert actual["aa"] == ["aaa", "a" * 19, 25, 1, 125]


def test_edge_case_words(spark):
    long_word = "".join(random.Random(1).choices("abc", k=200_000))
    counts = {
        long_word: 50,
        long_word[:777] + long_word[778:]: 3,
        "x" * 9000: 1,
        "x" * 9001: 9,
    }
    counts |= {"a\x00": 2, "ab": 20}
    ignored = [(None, 9), ("", 9), ("a", 900), ("ac", None), ("ad", 0)]
    rows = [*(counts | {"ab": 10}).items(), ("ab", 10), *ignored]
    assert run_group_variants(spark, rows) == reference_groups(counts)


def test_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (20, "Straße STRASSE strafe×2 ÉCOLE l'école écoles Ÿ one-on-one", None),
    ]
    word_counts = Counter(
        word for _, text, _ in drop_null_ids(rows) for word in runs(text)
    )
    words_df = count_words(
        extract_words(documents(spark, rows)), min_length=2, min_count=1
    )
    expected = reference_groups(
        {word: n for word, n in word_counts.items() if len(word) >= 2}, dominance=2
    )
    assert collect_sorted_rows(group_variants(words_df, dominance=2)) == expected


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        run_group_variants(spark, [], dominance=1)


def test_empty_input(spark):
    assert queries.find_spelling_variants(extract_words(documents(spark, []))).isEmpty()
