"""Term extraction and feature selection for binary text classification.

A term is a lowercase alphanumeric word followed by a space, or a stem: a short prefix of a word,
without the space. Stems generalize to inflections and compounds that do not appear in a
small training set.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import (
    Batches,
    sizes_to_group_ids,
    concat_ranges,
    slice_batches,
)
from license_atlas.llm.counting import preaggregate, collect_most_frequent
from license_atlas.llm.words import split_words
from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import scratch_scope, stage

STEM_LENGTHS = (4, 5, 6, 7)
MAX_EXAMPLES = 100_000
MAX_TERMS = 2048

# Terms that are frequent in positive examples are broadcast, so their number and length are
# capped. Longer words are represented by their stems.
_MAX_CANDIDATE_TERMS = 2**20
_MAX_CANDIDATE_TERM_LENGTH = 64

# Evidence is a log-likelihood ratio. A term needs log(number of examples) + _MIN_EVIDENCE, and must
# retain _MIN_MARGINAL_EVIDENCE after controlling for its dominant co-occurring term.
_MIN_EVIDENCE = 4.0
_MIN_MARGINAL_EVIDENCE = 4.0
_MIN_PRECISION = 0.6

_SHINGLE_WORDS = 5
_NUM_MINHASHES = 16
_LSH_BAND_SIZE = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CELL_ORDER = [("example", "ascending"), ("term", "ascending")]


class Terms:
    """The words and stems extracted from a batch of texts."""

    def __init__(self, batch: pa.Array):
        words = split_words(pc.replace_substring_regex(batch, r"[^\pL\pN\pM ]+", " "))
        vocabulary, word_ids = words.distinct()
        lowercased = pc.utf8_lower(
            vocabulary.cast(pa.large_string())
        ).dictionary_encode()
        self._words = lowercased.dictionary
        self._word = lowercased.indices.to_numpy()[word_ids]
        self._text = sizes_to_group_ids(words.per_text)
        self.words_per_text = words.per_text

        lengths = pc.utf8_length(self._words)
        stems = [
            pc.if_else(
                pc.greater(lengths, n), pc.utf8_slice_codeunits(self._words, 0, n), None
            )
            for n in STEM_LENGTHS
        ]
        self._forms = pa.concat_arrays([self._words, *stems])

    def distinct(self) -> pa.Array:
        return self._forms.drop_null().unique()

    def find(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and term id of every match in `vocabulary`."""
        term_ids = pc.index_in(self._forms, vocabulary).fill_null(-1).to_numpy()
        ids_by_form = term_ids.reshape(1 + len(STEM_LENGTHS), -1)
        matches = [np.flatnonzero((ids >= 0)[self._word]) for ids in ids_by_form]
        matched_ids = [
            ids[self._word[idx]] for ids, idx in zip(ids_by_form, matches, strict=True)
        ]
        positions = np.concatenate(matches)
        return self._text[positions], positions, np.concatenate(matched_ids)

    def count(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse term frequencies as (text index, term id, count), sorted by text and term."""
        text_idx, _, term_ids = self.find(vocabulary)
        pairs, counts = np.unique(text_idx << 32 | term_ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def signatures(self) -> np.ndarray:
        """Compute the MinHash signature of each text's shingles, one row per text.

        A text shorter than the shingle size is treated as a single shingle.
        """
        word_bytes = self._words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self._word
        ]
        sizes = self.words_per_text
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        shingles = np.zeros_like(word_hashes)
        for lag in range(_SHINGLE_WORDS):
            shingles = _mix_hashes(
                shingles ^ np.roll(word_hashes, lag) * (positions >= lag)
            )
        is_complete = positions + 1 >= np.minimum(sizes, _SHINGLE_WORDS)[self._text]
        text_idx = self._text[is_complete]
        shingles = shingles[is_complete]

        minhashes = np.full((_NUM_MINHASHES, len(sizes)), np.iinfo(np.int64).max)
        for row in minhashes:
            shingles = _mix_hashes(shingles)
            np.minimum.at(row, text_idx, shingles.view(np.int64))
        return minhashes.T


def count_pattern_matches(batch: pa.Array, patterns: Sequence[str]) -> np.ndarray:
    """Count the matches of each RE2 pattern, one row per text."""
    counts = [
        pc.count_substring_regex(batch, pattern).to_numpy() for pattern in patterns
    ]
    return np.array(counts, np.int64).reshape(len(patterns), len(batch)).T


def cluster_near_duplicates(signatures: np.ndarray) -> np.ndarray:
    """Assign each text a cluster id, shared by all exact duplicates and most near duplicates.

    Texts are bucketed by one LSH band and compared with a representative of the bucket. They join
    its cluster only if half of the remaining MinHashes match, so a shared passage is not enough.
    """
    unique_signatures, inverse = np.unique(signatures, axis=0, return_inverse=True)
    band, remaining = np.hsplit(unique_signatures, [_LSH_BAND_SIZE])
    _, first_idx, bucket_ids = np.unique(
        band, axis=0, return_index=True, return_inverse=True
    )
    is_similar = (remaining == remaining[first_idx[bucket_ids]]).mean(axis=1) >= 0.5
    return np.where(
        is_similar, first_idx[bucket_ids], np.arange(len(unique_signatures))
    )[inverse]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class Examples:
    """Examples with a `label` from 0 to 1, and the `count` of each `term` in each `example`.

    Near duplicates within a class share a total `weight` of 1, so duplicates add no evidence.
    """

    terms: pa.Array
    label: np.ndarray
    weight: np.ndarray
    words: np.ndarray
    pattern_matches: np.ndarray
    example: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def support(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's weighted document frequency in positive examples and overall."""
        num_terms = len(self.terms)
        weights = self.weight[self.example]
        positives = np.bincount(
            self.term, weights * self.label[self.example], minlength=num_terms
        )
        return positives, np.bincount(self.term, weights, minlength=num_terms)


def extract_term_features(
    sample: DataFrame,
    seed_terms: pa.Array,
    patterns: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Examples:
    """Featurize rows of `text` and `label` using discriminative terms, `seed_terms` and `patterns`.

    Up to `max_terms` top terms are selected on the cluster before at most `max_examples` rows and
    their counts are collected, so the data sent to the driver does not grow with text length.
    No word matches more than one of the terms.
    """
    candidates = (
        pa.concat_arrays([_find_candidate_terms(sample), seed_terms]).unique().sort()
    )
    with scratch_scope():
        features = stage(_featurize_sample(sample, candidates, patterns))
        rows = features.drop("cells")
        limited = rows if rows.count() <= max_examples else rows.limit(max_examples)
        metadata = _assign_example_weights(limited.toArrow())
        weights_table = metadata.select(["row", "example", "weight"])
        weights_df = F.broadcast(sample.sparkSession.createDataFrame(weights_table))
        columns = ["example", "weight", "weight * label AS positive", "inline(cells)"]
        term_counts = stage(features.join(weights_df, "row").selectExpr(*columns))

        label, weight, words = (
            metadata[name].to_numpy() for name in ("label", "weight", "words")
        )
        base_rate = float((weight @ label + 1) / (weight.sum() + 2))
        is_selected = _select_independent_terms(
            term_counts,
            candidates,
            base_rate,
            _evidence_threshold(weight.sum()),
            max_terms,
        )
        term_ids = np.flatnonzero(
            is_selected | np.asarray(pc.is_in(candidates, seed_terms))
        )
        term_ids = term_ids[_not_covered_by_stem(candidates.take(term_ids).to_pylist())]
        term_filter = f"term IN ({', '.join(map(str, term_ids)) or 'NULL'})"
        selected_counts = (
            term_counts.filter(term_filter).select("example", "term", "count").toArrow()
        )

    example, term, count = (
        c.to_numpy() for c in selected_counts.sort_by(_CELL_ORDER).columns
    )
    pattern_matches = (
        pc.list_flatten(metadata["matches"])
        .to_numpy()
        .reshape(len(metadata), len(patterns))
    )
    terms = candidates.take(term_ids)
    term = np.searchsorted(term_ids, term)
    return Examples(terms, label, weight, words, pattern_matches, example, term, count)


def _evidence_threshold(num_examples: float) -> float:
    return math.log(num_examples + 1) + _MIN_EVIDENCE


def _find_candidate_terms(sample: DataFrame) -> pa.Array:
    """Find frequent terms in positive examples, then count them in negatives to filter by precision."""

    def count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_terms = Terms(batch["text"])
        terms = batch_terms.distinct()
        return pa.record_batch(
            {"term": terms, "count": np.bincount(batch_terms.count(terms)[1])}
        )

    def count_partition_terms(batches: Batches) -> Batches:
        return preaggregate(map(count_batch_terms, slice_batches(batches)), ["term"])

    num_examples, num_positives = sample.selectExpr(
        "count(*)", "count_if(label >= 0.5)"
    ).first()
    # Below this support, a term lacks enough evidence even if it occurs in no negative example.
    min_support = (
        _evidence_threshold(num_examples)
        / 2
        / -math.log((num_positives + 1) / (num_examples + 2))
    )
    partial_counts = sample.filter("label >= 0.5").mapInArrow(
        count_partition_terms, "term string, count long"
    )
    short_terms = partial_counts.filter(F.length("term") <= _MAX_CANDIDATE_TERM_LENGTH)
    positive_counts = aggregate(short_terms, ["term"], "sum(count) AS count").filter(
        F.col("count") >= min_support
    )
    with scratch_scope():
        frequent_terms = collect_most_frequent(
            stage(positive_counts), _MAX_CANDIDATE_TERMS
        )
    terms = frequent_terms["term"].cast(pa.large_string()).combine_chunks()
    terms_bc = sample.sparkSession.sparkContext.broadcast(terms)

    def count_frequent_terms(batches: Batches) -> Batches:
        counts = np.zeros(len(terms_bc.value), np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, Terms(batch["text"]).count(terms_bc.value)[1], 1)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = sample.filter("label < 0.5").mapInArrow(
        count_frequent_terms, "number long, count long"
    )
    negative_counts = aggregate(
        partial_counts, ["number"], "sum(count) AS count"
    ).toArrow()
    totals = frequent_terms["count"].to_numpy().copy()
    totals[negative_counts["number"].to_numpy()] += negative_counts["count"].to_numpy()
    return terms.filter(frequent_terms["count"].to_numpy() >= _MIN_PRECISION * totals)


def _featurize_sample(
    sample: DataFrame, terms: pa.Array, patterns: Sequence[str]
) -> DataFrame:
    """Return each `row`'s signature, label, word count, pattern matches and term counts (`cells`)."""
    terms_bc = sample.sparkSession.sparkContext.broadcast(terms)

    def featurize_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            batch_terms = Terms(batch["text"])
            text_idx, *fields = (
                column.astype(np.int32) for column in batch_terms.count(terms_bc.value)
            )
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            term_counts = pa.StructArray.from_arrays(fields, ["term", "count"])
            columns = {
                "signature": pa.array(
                    list(batch_terms.signatures()), pa.list_(pa.int64())
                ),
                "label": batch["label"],
                "words": batch_terms.words_per_text,
                "matches": pa.array(
                    list(count_pattern_matches(batch["text"], patterns)),
                    pa.list_(pa.int64()),
                ),
                "cells": pa.ListArray.from_arrays(offsets, term_counts),
            }
            yield pa.record_batch(columns)

    schema = """signature array<long>, label double, words long, matches array<long>,
        cells array<struct<term: int, count: int>>"""
    return sample.mapInArrow(featurize_partition, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _assign_example_weights(metadata: pa.Table) -> pa.Table:
    """Add a content-ordered `example` index and a `weight` that downweights near duplicates."""
    cluster_ids = cluster_near_duplicates(
        pc.list_flatten(metadata["signature"]).to_numpy().reshape(-1, _NUM_MINHASHES)
    )
    labels = metadata["label"].to_numpy()
    group_ids = 2 * cluster_ids + (labels >= 0.5)
    weights = 1 / np.bincount(group_ids)[group_ids]
    weighted = metadata.drop_columns("signature").append_column("weight", [weights])
    ordered = weighted.take(
        np.lexsort([metadata["words"].to_numpy(), labels, cluster_ids])
    )
    return ordered.append_column("example", [np.arange(len(ordered), dtype=np.int32)])


def _select_independent_terms(
    term_counts: DataFrame,
    terms: pa.Array,
    base_rate: float,
    threshold: float,
    max_terms: int,
) -> np.ndarray:
    """Return a mask of the terms with enough evidence that are not redundant with a stronger term.

    Each example is attributed to its strongest term. A term must retain some evidence after
    excluding the examples attributed to the other term that accounts for most of its support. This
    rejects harmless words from a positive text with many near duplicates. A term that shares a stem
    with a selected term needs only half the threshold, because far fewer such terms are tested.
    """
    support = aggregate(
        term_counts, ["term"], "sum(positive) AS positives", "sum(weight) AS total"
    )
    scored = support.withColumn(
        "evidence", _log_likelihood_ratio(F.col("positives"), F.col("total"), base_rate)
    )
    # Safe to broadcast: this is a subset of the candidate terms, which were already broadcast.
    strong_terms = F.broadcast(stage(scored.filter(F.col("evidence") >= threshold / 2)))
    with_top_term = (
        term_counts.filter("positive > 0")
        .join(strong_terms, "term")
        .withColumn(
            "leader", F.expr("max(struct(evidence, term)) OVER (PARTITION BY example)")
        )
    )
    overlaps = aggregate(
        with_top_term,
        ["term", "leader"],
        "sum(if(leader.term = term, 0, positive)) AS taken",
    )
    max_overlaps = aggregate(overlaps, ["term"], "max(taken) AS taken").join(
        strong_terms, "term"
    )
    marginal_evidence = _log_likelihood_ratio(
        F.col("positives") - F.col("taken"), F.col("total") - F.col("taken"), base_rate
    )
    ranked = max_overlaps.filter(marginal_evidence >= _MIN_MARGINAL_EVIDENCE).orderBy(
        F.desc("evidence"), "term"
    )

    is_selected = np.zeros(len(terms), bool)
    stems = set()
    for term_id, evidence in ranked.select("term", "evidence").take(max_terms):
        stem = terms[term_id].as_py()[: STEM_LENGTHS[0]]
        if evidence >= threshold or stem in stems:
            is_selected[term_id] = True
            stems.add(stem)
    return is_selected


def _not_covered_by_stem(terms: list[str]) -> np.ndarray:
    term_set = set(terms)
    stems = (
        {term[:length] for length in STEM_LENGTHS if length < len(term)}
        for term in terms
    )
    return np.fromiter(map(term_set.isdisjoint, stems), bool)


def _log_likelihood_ratio(positives: Column, total: Column, base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's positive rate against `base_rate`."""
    rate = F.least(positives / F.greatest(total, F.lit(1)), F.lit(1 - 1e-9))
    divergence = rate * F.log(rate / base_rate) + (1 - rate) * F.log(
        (1 - rate) / (1 - base_rate)
    )
    evidence = F.when(
        rate >= max(base_rate, _MIN_PRECISION), total * divergence
    ).otherwise(0)
    return F.round(evidence, 6)
