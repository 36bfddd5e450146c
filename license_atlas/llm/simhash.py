"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding", 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from license_atlas.llm.batches import (
    Batches,
    iter_byte_spans,
    sizes_to_group_ids,
    concat_ranges,
    slice_batches,
)
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.hamming_trie import LEAVES_PER_TASK, find_hamming_edges
from license_atlas.llm.words import split_words
from license_atlas.operators.components import with_component_totals
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.sources.scratch import stage, stage_result

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's `doc_id` and 64-bit SimHash `fingerprint`.

    ASCII letters are lowercased, and every shingle of `shingle_words` words, including duplicates,
    is joined with spaces and hashed with XXH64. A bit is set if it is set in over half of the hashes.
    A shorter text forms a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            hashes, shingle_counts = _hash_shingles(batch["text"], shingle_words)
            fingerprints = _majority_bits(hashes, shingle_counts)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns each row's `doc_id` and `fingerprint`, the group's smallest id as `component_id`, and
    its row count as `group_size`. Texts without words are linked like any others.
    """
    return group_fingerprints(
        stage(compute_fingerprints(docs, shingle_words)), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, leaves_per_task: int = LEAVES_PER_TASK
) -> DataFrame:
    """Compute the `find_near_duplicates` groups from materialized `doc_id` and `fingerprint` rows."""

    def find_duplicate_groups() -> DataFrame:
        # Deduplicate fingerprints so that each becomes a single trie leaf.
        leaf_aggs = ["min(doc_id) AS first_id", "count(*) AS copies"]
        leaves = stage(aggregate(fingerprints, ["fingerprint"], *leaf_aggs))
        edges = find_hamming_edges(leaves, max_distance, leaves_per_task)
        component_aggs = ["min(first_id) AS component_id", "sum(copies) AS group_size"]
        components = with_component_totals(
            leaves, "fingerprint", edges, *component_aggs
        )
        return components.filter("group_size > 1").select(
            "fingerprint", "component_id", "group_size"
        )

    return lookup_join(
        fingerprints, stage_result(find_duplicate_groups), ["fingerprint"], "doc_id"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = np.minimum(
        starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)
    )
    shingles = iter_byte_spans(
        words.data, words.offsets[starts], words.offsets[stops] - 1
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8", len(starts)), shingle_counts


def _majority_bits(hashes: np.ndarray, shingle_counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, eight bits at a time via byte histograms."""
    histogram_offsets = 256 * sizes_to_group_ids(shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")
