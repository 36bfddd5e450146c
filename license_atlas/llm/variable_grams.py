"""Variable-length gram index for finding words within edit distance 1.

This follows Li, Wang and Yang, "VGRAM: improving performance of approximate queries on string
collections using variable-length grams" (2007). A gram is extended one character at a time while it
is frequent, so common substrings get long grams and all posting lists stay short.

A posting list is keyed by word length, gram position and gram characters. Each word is indexed
under its own length, and under length - 1 with either its last or its first character removed. A
gram depends only on its key, so a word and a near match (of equal length or one character longer)
share every posting list whose gram is unaffected by the edit.

Keys are 64-bit hashes. A collision can only add candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_HASH_BASE = np.uint64(pow(int(_HASH_BASE), -1, 2**64))


class Grams(NamedTuple):
    """Posting list key, posting list size and end offset of the gram at each word position."""

    keys: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray


class Postings(NamedTuple):
    """Parallel arrays of word row indices and posting list keys."""

    rows: np.ndarray
    keys: np.ndarray


@dataclass(frozen=True)
class GramDictionary:
    """Gram trie pruned to its frequent nodes, stored as sorted `keys` and their `counts`.

    All methods take equal-length words as a matrix of code points.
    """

    shortest: int
    longest: int
    max_list: int
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def trie_nodes(self, words: np.ndarray) -> np.ndarray:
        """Return the keys of all grams the words could be indexed under, including duplicates."""
        levels = (level for view in _views(words) for level in self._levels(view))
        return np.concatenate([keys[:, is_valid].ravel() for keys, is_valid in levels])

    def decompose(self, words: np.ndarray) -> Grams:
        """Select the shortest infrequent gram at each position, falling back to the longest gram.

        Infrequent grams report a posting list size of 0.
        """
        grams = Grams(*np.zeros((3, *words.shape), np.int64))
        should_extend = np.ones(words.shape, bool)
        for gram_length, (keys, is_valid) in enumerate(self._levels(words), 1):
            idx = np.nonzero(should_extend & is_valid)
            grams.keys[idx], grams.ends[idx] = keys[idx], idx[1] + gram_length
            grams.sizes[idx] = self._counts_of(keys[idx])
            should_extend[idx] = (grams.sizes[idx] > 0) | (gram_length < self.shortest)
        return grams

    def entries(self, words: np.ndarray) -> Postings:
        """Build the index postings for the words.

        Posting lists with more than `max_list` words are dropped. If that removes either of a
        word's two anchor grams, the word is indexed by its single-character deletions instead.
        """
        postings = []
        needs_fallback = np.zeros(len(words), bool)
        for view in _views(words):
            grams = self.decompose(view)
            within_limit = grams.sizes <= self.max_list
            postings.append(
                Postings(np.nonzero(within_limit)[0], grams.keys[within_limit])
            )
            needs_fallback |= ~within_limit[:, _anchor_positions(view)].all(axis=1)
        return _concat_postings(
            [
                *postings,
                _build_deletion_postings(words, needs_fallback, with_whole=False),
            ]
        )

    def probes(self, words: np.ndarray) -> tuple[Postings, np.ndarray]:
        """Return each word's posting lists to probe and the minimum overlap required for a match.

        The minimum overlap is the word's gram count minus the most grams one edit can affect. Grams
        contained in the preceding gram are skipped. Anchor grams never overlap, so the bound is
        positive unless an anchor's list exceeds `max_list`. Deletion keys are then probed as well.
        """
        grams = self.decompose(words)
        is_used = np.diff(grams.ends, axis=1, prepend=0) > 0
        is_used[:, _anchor_positions(words)] = True
        is_used &= grams.sizes <= self.max_list

        rows, starts = np.nonzero(is_used)
        coverage_deltas = np.pad(is_used.astype(np.int64), [(0, 0), (0, 1)])
        np.subtract.at(coverage_deltas, (rows, grams.ends[rows, starts]), 1)
        min_overlap = is_used.sum(axis=1) - coverage_deltas.cumsum(axis=1).max(axis=1)

        gram_postings = Postings(rows, grams.keys[rows, starts])
        return _concat_postings(
            [
                gram_postings,
                _build_deletion_postings(words, min_overlap < 1, with_whole=True),
            ]
        ), np.maximum(min_overlap, 1)

    def _levels(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the gram keys and a mask of valid start positions for gram lengths 1, 2, ..."""
        length = words.shape[1]
        positions = np.arange(length)
        max_lengths = np.minimum(
            length - positions, min(self.longest, (length + 1) // 2)
        )
        max_lengths[0] = min(max_lengths[0], max(length // 2, 1))
        keys = (positions.astype(np.uint64) + np.uint64(length << 32)) * _HASH_BASE
        for gram_length in range(1, max_lengths.max() + 1):
            keys = (keys + np.roll(words, 1 - gram_length, axis=1)) * _HASH_BASE
            yield keys.view(np.int64), max_lengths >= gram_length

    def _counts_of(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        indices = np.searchsorted(self.keys, keys) % len(self.keys)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


def group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and code point matrix for each distinct word length."""
    lengths = pc.utf8_length(words).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, _code_points(words.take(indices), length)


def within_one_edit(words: pa.Array, candidates: pa.Array) -> np.ndarray:
    """Test pairs for edit distance <= 1. Each candidate is as long as its word or one longer."""
    match_lengths = np.zeros(len(words), np.int64)
    for indices, codes in group_by_length(words):
        length = codes.shape[1]
        paired = candidates.take(indices)
        prefix_matches = codes == _code_points(
            pc.utf8_slice_codeunits(paired, 0, length), length
        )
        suffix_matches = codes == _code_points(
            pc.utf8_slice_codeunits(paired, -length), length
        )
        for is_equal in (prefix_matches, suffix_matches[:, ::-1]):
            match_lengths[indices] += np.logical_and.accumulate(is_equal, axis=1).sum(
                axis=1
            )
    return match_lengths >= pc.utf8_length(candidates).to_numpy() - 1


def bigram_bitmask(words: np.ndarray) -> np.ndarray:
    """Hash each word's bigrams into a 64-bit mask. An edit clears at most two bits and sets two."""
    padded = np.pad(words, [(0, 0), (1, 1)])
    bits = (padded[:, :-1] * _HASH_BASE + padded[:, 1:]) * _HASH_BASE >> np.uint64(58)
    return np.bitwise_or.reduce(np.uint64(1) << bits, axis=1).view(np.int64)


def _code_points(words: pa.Array, length: int) -> np.ndarray:
    encoded = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4").reshape(-1, length).astype(np.uint64)


def _views(words: np.ndarray) -> list[np.ndarray]:
    return [words, words[:, :-1], words[:, 1:]]


def _anchor_positions(words: np.ndarray) -> list[int]:
    """Return the start of each word half. No single edit affects the grams at both positions."""
    return [0, words.shape[1] // 2]


def _build_deletion_postings(
    words: np.ndarray, mask: np.ndarray, with_whole: bool
) -> Postings:
    """Hash all single-character deletions of the selected words, in time linear in word length."""
    terms = (words[mask] + np.uint64(1)) * np.cumprod(
        np.full(words.shape[1], _HASH_BASE)
    )
    prefix_hashes = terms.cumsum(axis=1)
    word_hashes = prefix_hashes[:, -1:]
    keys = prefix_hashes - terms + (word_hashes - prefix_hashes) * _INVERSE_HASH_BASE
    keys = np.hstack([keys, word_hashes]) if with_whole else keys
    return Postings(
        np.repeat(np.flatnonzero(mask), keys.shape[1]), keys.ravel().view(np.int64)
    )


def _concat_postings(parts: list[Postings]) -> Postings:
    return Postings(*map(np.concatenate, zip(*parts, strict=True)))
