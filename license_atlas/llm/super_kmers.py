"""Word-level super-k-mers: pack sliding windows for the shuffle and count them within each bucket.

A window's minimiser is the minimum hash of its short n-grams, so equal windows have equal minimisers.
Consecutive windows usually share a minimiser and are shuffled as one string that covers them all
(Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting", 2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from license_atlas.llm.batches import (
    iter_byte_spans,
    from_bytes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    to_bytes,
)
from license_atlas.llm.words import SPACE, Vocabulary, split_words

# A packed word is zero or more bytes with `_CONTINUATION_BIT` set, then a terminator byte without it.
# Codebook words are varint-style ranks terminated by 1 to 127. Others are literals terminated by 0.
_CONTINUATION_BIT = 0x80
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_HASHES = np.random.default_rng(0).integers(2**62, size=256)


@dataclass(frozen=True)
class Windows:
    """All sliding windows in a batch of texts.

    Words are dictionary-encoded: `distinct[word]` is the flattened word sequence. Window `i` starts
    at index `first[i]` of that sequence, which is word `start[i]` of text `text[i]`.
    """

    distinct: pa.Array
    word: np.ndarray
    per_text: np.ndarray
    text: np.ndarray
    start: np.ndarray
    first: np.ndarray
    minimiser: np.ndarray


def find_windows(texts: pa.Array, window: int, minimiser_words: int) -> Windows:
    """Return all windows of `window` words, with minimisers over n-grams of `minimiser_words` words."""
    words = split_words(texts)
    distinct_words, word_ids = words.distinct()
    word_bytes = distinct_words.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[word_ids]

    min_hashes = word_hashes
    for offset in range(1, minimiser_words):
        min_hashes = min_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    covered_words = minimiser_words
    while covered_words < window:
        step = min(covered_words - minimiser_words + 1, window - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words += step

    window_counts = np.maximum(words.per_text - window + 1, 0)
    text_indices = sizes_to_group_ids(window_counts)
    word_starts = concat_ranges(words.bounds[:-1], window_counts)
    positions = word_starts - words.bounds[text_indices]
    return Windows(
        distinct_words,
        word_ids,
        window_counts,
        text_indices,
        positions,
        word_starts,
        min_hashes[word_starts].view(np.int64),
    )


def pack_words(windows: Windows, codebook: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed bytes of all words and their offsets. The encoding is collision-free."""
    ranks = codebook.numbers(windows.distinct)
    codes = pc.if_else(
        ranks < len(codebook), _encode_ranks(ranks), _encode_literals(windows.distinct)
    )
    return to_bytes(codes.take(windows.word))


def _encode_ranks(ranks: np.ndarray) -> pa.Array:
    high, low = np.divmod(ranks, _CONTINUATION_BIT - 1)
    digits = high[:, None] >> np.array([21, 14, 7, 0])
    encoded = np.column_stack([digits & 0x7F | _CONTINUATION_BIT, low + 1]).astype(
        np.uint8
    )
    byte_mask = np.column_stack([digits > 0, np.ones(len(ranks), bool)])
    return from_bytes(encoded[byte_mask], sizes_to_offsets(byte_mask.sum(axis=1)))


def _encode_literals(words: pa.Array) -> pa.Array:
    data, offsets = to_bytes(words)
    encoded = np.where(data == SPACE, np.uint8(0), data | _CONTINUATION_BIT)
    # Words never contain spaces, so a space can escape bytes whose high bit was already set.
    escape_positions = np.flatnonzero(data >= _CONTINUATION_BIT)
    encoded = np.insert(encoded, escape_positions, SPACE | _CONTINUATION_BIT)
    return from_bytes(encoded, offsets + np.searchsorted(escape_positions, offsets))


def find_unique_windows(packed: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word position of each window that occurs exactly once in `packed`.

    Windows are sorted by checksum first, and those with equal checksums are then sorted by bytes.
    """
    data, offsets = to_bytes(packed)
    word_offsets = np.append(0, np.flatnonzero(data < _CONTINUATION_BIT) + 1)
    bounds = np.searchsorted(word_offsets, offsets)
    window_counts = np.maximum(np.diff(bounds) - window + 1, 0)
    row_indices = sizes_to_group_ids(window_counts)
    word_starts = concat_ranges(bounds[:-1], window_counts)
    byte_starts = word_offsets[word_starts]
    byte_stops = word_offsets[word_starts + window]

    prefix_sums = sizes_to_offsets(_BYTE_HASHES[data])
    checksums = prefix_sums[byte_stops] - prefix_sums[byte_starts]
    order = np.argsort(checksums)
    candidates = order[_equals_neighbor(pa.array(checksums[order]))]

    candidate_bytes = pa.array(
        iter_byte_spans(data, byte_starts[candidates], byte_stops[candidates]),
        pa.large_binary(),
    )
    order = pc.sort_indices(candidate_bytes).to_numpy()
    duplicates = candidates[order[_equals_neighbor(candidate_bytes.take(order))]]
    return np.delete(row_indices, duplicates), np.delete(
        word_starts - bounds[row_indices], duplicates
    )


def _equals_neighbor(values: pa.Array) -> np.ndarray:
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = pc.equal(values[1:], values[:-1])
    return equals_previous[1:] | equals_previous[:-1]
