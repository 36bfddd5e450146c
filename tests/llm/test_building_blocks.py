"""Tests for word splitting, batching, counting and the ID filter."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from license_atlas.llm.batches import rebatch_by_key
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.counting import collect_most_frequent
from license_atlas.llm.id_filter import build_id_filter
from license_atlas.llm.words import split_words
from tests.llm.corpora import words
from tests.support import make_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x08\x0e\x00\xa0")), st.integers(0, 2))
def test_split_words_matches_regex_reference(texts, offset):
    tokenized = split_words(pa.array(texts, pa.string())[offset:])
    decoded_words = [word.decode()[:-1] for word in tokenized.to_arrow().to_pylist()]
    assert [
        decoded_words[start:end] for start, end in pairwise(tokenized.bounds)
    ] == list(map(words, texts[offset:]))


def test_rebatch_by_key_never_splits_groups():
    keys_per_batch = [[1, 1], [1], [2], [], [2, 3, 4], [4, 4], [5]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_per_batch
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2, 3], [4, 4, 4], [5]]


def test_collect_most_frequent_respects_limit(spark):
    counts = make_df(
        spark, "item string, count long", zip("abcde", [3, 9, 3, 1, 5], strict=True)
    )
    items_by_limit = {
        limit: "".join(collect_most_frequent(counts, limit)["item"].to_pylist())
        for limit in (0, 3, 4, 9)
    }
    assert items_by_limit == {0: "", 3: "be", 4: "beac", 9: "beacd"}


def test_id_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(-50_000, 50_000).toDF("doc_id")
    filtered_df = ids.filter(build_id_filter(ids.filter("doc_id % 10 = 0")))
    assert filtered_df.filter("doc_id % 10 = 0").count() == 10_000
    assert filtered_df.count() < 11_000


def test_select_texts_replaces_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert select_texts(docs).first() == (1, "a\ufffdb")
