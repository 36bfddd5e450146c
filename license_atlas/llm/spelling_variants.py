"""Group rare spelling variants of a word under its canonical form.

Similar words are found with an inverted index of variable-length grams. The join is keyed by posting
list, and every list is short, so the cost is linear rather than quadratic in the vocabulary size.
Words are shuffled as numeric ids until the few remaining candidates are verified.

    variants = group_variants(count_words(extract_words(docs)))
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import Batches, slice_batches
from license_atlas.llm.corpus import ascii_lower, select_texts
from license_atlas.llm.counting import preaggregate, collect_most_frequent
from license_atlas.llm.variable_grams import (
    GramDictionary,
    Postings,
    group_by_length,
    bigram_bitmask,
    within_one_edit,
)
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import (
    lookup_join,
    lookup_join_all,
    get_shuffle_partitions,
)
from license_atlas.sources.scratch import release, stage, stage_result

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

# Maximum number of grams in the broadcast dictionary (16 MB). Frequent grams beyond this limit are
# not extended, which lengthens their posting lists but does not change the result.
_DICTIONARY_GRAMS = 2**20


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return a `doc_id` and `word` row for each match of `pattern` in the ASCII-lowercased text."""
    matches = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(pattern), 0)
    return select_texts(docs).select("doc_id", F.explode(matches).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Count each `word` of at least `min_length` code points as `n`, keeping `n >= min_count`."""
    word_counts = aggregate(
        occurrences.filter(F.length("word") >= min_length), ["word"], "count(*) AS n"
    )
    return word_counts.filter(F.col("n") >= min_count)


def group_variants(
    words: DataFrame, dominance: float = 5, **index_options: int
) -> DataFrame:
    """Assign each `word`, with count `n`, its canonical `form` and the `root` of its group.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point;
    `n_near` counts a word's neighbors. Its form is the most frequent neighbor, with ties broken by
    ascending code-point order, provided that neighbor's count `form_n` is at least `dominance * n`.
    Otherwise both are null. The root is the end of the chain of forms, or the word itself if it has
    no form.

    Counts for the same word are summed. Null words, words shorter than two code points and rows
    without a positive count are dropped. There is no maximum word length. `index_options` is
    forwarded to `find_similar_word_pairs`.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")

    def compute_groups() -> DataFrame:
        valid_words = words.filter("length(word) >= 2 AND n > 0")
        word_counts = aggregate(valid_words, ["word"], "sum(bigint(n)) AS n")
        vocabulary = stage(
            word_counts.withColumn("id", F.monotonically_increasing_id())
        )
        symmetric_pairs = find_similar_word_pairs(
            vocabulary, **index_options
        ).selectExpr("stack(2, a, b_word, b_n, b, a_word, a_n) AS (id, word, n)")
        most_frequent_agg = "min(struct(-n AS rank, word, n)) AS best"
        neighbors = aggregate(
            symmetric_pairs, ["id"], "count(*) AS n_near", most_frequent_agg
        )
        canonical = F.when(F.col("best.n") >= F.col("n") * dominance, F.col("best"))
        with_forms = vocabulary.join(neighbors, "id", "left").select(
            "word",
            canonical["word"].alias("form"),
            F.coalesce(canonical["word"], "word").alias("root"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            canonical["n"].alias("form_n"),
        )
        return _resolve_roots(stage(with_forms))

    return stage_result(compute_groups)


def find_similar_word_pairs(
    vocabulary: DataFrame,
    shortest_gram: int = 2,
    longest_gram: int = 10,
    frequent: int = 64,
    max_list: int = 1024,
) -> DataFrame:
    """Return each word pair at edit distance 1 once, as `a`, `a_word`, `a_n` and likewise for `b`.

    `vocabulary` is a materialized table of distinct words of at least two code points, with columns
    `id`, `word` and `n`. A gram is extended while more than `frequent` words contain it. Words that
    would push a posting list past `max_list` are joined on their single-character deletions instead.
    The tuning parameters do not affect the result.
    """
    unpruned = GramDictionary(shortest_gram, longest_gram, max(max_list, frequent))
    # Each word expands to dozens of postings, so the input partitions would be far too large.
    repartitioned = vocabulary.select("id", "word").repartition(
        get_shuffle_partitions(vocabulary), "id"
    )
    dictionary_bc = repartitioned.sparkSession.sparkContext.broadcast(
        _build_pruned_dictionary(repartitioned, unpruned, frequent)
    )
    probes = _build_postings(
        repartitioned, "a", lambda words: dictionary_bc.value.probes(words)
    )
    entries = _build_postings(
        repartitioned, "b", lambda words: (dictionary_bc.value.entries(words), 0)
    )

    # The planner cannot estimate the number of postings, so force a sort-merge join to avoid a broadcast.
    joined = probes.hint("merge").join(entries.drop("b_bound"), "list")
    prefiltered = joined.filter(
        """(b_length = a_length + 1 OR b_length = a_length AND a < b)
           AND bit_count(a_pairs & ~b_pairs) <= 2 AND bit_count(b_pairs & ~a_pairs) <= 2"""
    )
    pairs = aggregate(
        prefiltered, ["a", "b"], "count(*) >= max(a_bound) AS is_candidate"
    )
    candidates = stage(pairs.filter("is_candidate").select("a", "b"))

    lookups = [
        (
            vocabulary.selectExpr(
                f"id AS {side}", f"word AS {side}_word", f"n AS {side}_n"
            ),
            [side],
        )
        for side in "ab"
    ]
    with_words = lookup_join_all(candidates, lookups, spread_by="a, b", how="inner")
    return with_words.mapInArrow(_verify_candidate_pairs, with_words.schema)


def _verify_candidate_pairs(batches: Batches) -> Batches:
    """Keep pairs within one edit. Spark's `levenshtein` is quadratic in word length, even with a limit."""
    for batch in slice_batches(batches, "b_word"):
        yield batch.filter(within_one_edit(batch["a_word"], batch["b_word"]))


def _build_pruned_dictionary(
    words: DataFrame, dictionary: GramDictionary, frequent: int
) -> GramDictionary:
    """Count words per node of the gram trie, and keep nodes with more than `frequent` words."""

    def count_grams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word"):
            nodes = [
                dictionary.trie_nodes(code_points)
                for _, code_points in group_by_length(batch["word"])
            ]
            keys, counts = np.unique(np.concatenate(nodes), return_counts=True)
            yield pa.record_batch({"gram": keys, "count": counts})

    schema = "gram long, count long"
    partial_counts = words.mapInArrow(
        lambda batches: preaggregate(count_grams(batches), ["gram"]), schema
    )
    gram_counts = aggregate(partial_counts, ["gram"], "sum(count) AS count")
    frequent_grams = collect_most_frequent(
        stage(gram_counts.filter(F.col("count") > frequent)), _DICTIONARY_GRAMS
    )
    keys, counts = (
        column.to_numpy() for column in frequent_grams.sort_by("gram").columns
    )
    return replace(dictionary, keys=keys, counts=counts)


def _build_postings(
    words: DataFrame,
    side: str,
    get_postings: Callable[[np.ndarray], tuple[Postings, np.ndarray | int]],
) -> DataFrame:
    """Return one row per word and posting `list`, with the filter columns for this join `side`."""

    def emit_postings(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word"):
            for indices, code_points in group_by_length(batch["word"]):
                (rows, keys), bounds = get_postings(code_points)
                word_columns = {
                    side: batch["id"].to_numpy()[indices],
                    f"{side}_length": np.full(len(indices), code_points.shape[1]),
                    f"{side}_pairs": bigram_bitmask(code_points),
                    f"{side}_bound": np.broadcast_to(bounds, len(indices)),
                }
                yield pa.record_batch(
                    {
                        "list": keys,
                        **{name: values[rows] for name, values in word_columns.items()},
                    }
                )

    schema = f"list long, {side} long, {side}_length long, {side}_pairs long, {side}_bound long"
    return words.mapInArrow(emit_postings, schema)


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping until convergence. Each iteration halves every chain."""
    while True:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = stage(lookup_join(words, next_roots, ["root"], spread_by="word"))
        updated = joined.withColumn("root", F.coalesce("further", "root")).select(
            *words.columns
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return updated
        release(words)
        words = updated
