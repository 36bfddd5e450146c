"""NumPy implementation of a hashed maximum-entropy language model, run on one task's tokens.

Uses a class-based hierarchical softmax (Goodman, "Classes for fast maximum entropy training",
2001): each word is a leaf of a 16-ary class tree. The decision at each node is a softmax over its
children's log frequencies plus one weight row per context feature. The row index is a hash of the
feature and the node (Mikolov et al., "Strategies for training large scale neural network language
models", 2011).
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from license_atlas.llm.batches import sizes_to_offsets, concat_ranges

_SLOT_BITS = 4
NUM_CLASSES = 2**_SLOT_BITS

_ROW_DTYPE = np.dtype((np.void, 4 * NUM_CLASSES))
_TOKENS_PER_STEP = 2**10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Flattened token arrays, where text `t` spans `bounds[t]:bounds[t + 1]`.

    `words` holds the vocabulary ids used as prediction targets, and `hashes` identifies the tokens
    as context, so tokens that share a vocabulary id still produce different context features.
    """

    words: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def build_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a Huffman tree of word classes, so that frequent words have the shortest paths.

    Nodes are indexed with words first, then classes. Returns each node's position, encoded as
    `parent_class * NUM_CLASSES + slot` (-1 for the root), and the log frequency of each slot in
    each class.
    """
    class_count = max(-(-(len(counts) - 1) // (NUM_CLASSES - 1)), 1)
    positions = np.full(len(counts) + class_count, -1)
    slot_counts = np.zeros((class_count, NUM_CLASSES))
    heap = sorted(zip(counts.tolist(), range(len(counts)), strict=True))
    for class_id in range(class_count):
        # Only the class containing the rarest words can have empty slots.
        for slot in range(len(heap) - (class_count - class_id - 1) * (NUM_CLASSES - 1)):
            slot_counts[class_id, slot], node = heapq.heappop(heap)
            positions[node] = class_id * NUM_CLASSES + slot
        heapq.heappush(heap, (slot_counts[class_id].sum(), len(counts) + class_id))
    with np.errstate(divide="ignore"):
        return positions, np.log(
            slot_counts / slot_counts.sum(axis=1, keepdims=True)
        ).astype(np.float32)


class Maxent:
    """Maximum-entropy language model over a vocabulary of integer word ids.

    Each entry in `features` lists backward offsets from the target word: (1, 2) is the trigram
    feature, and (2,) is a skip-gram. The model keeps its own copy of the weights.
    """

    def __init__(
        self,
        features: Sequence[Sequence[int]],
        positions: np.ndarray,
        log_frequency: np.ndarray,
        weights: np.ndarray,
    ):
        self._features = features
        self._log_frequency = _align_to_cache_lines(log_frequency)
        self._paths, self._path_starts = _paths(
            positions, len(positions) - len(log_frequency)
        )
        self.weights = _align_to_cache_lines(weights)

    def log10_probabilities(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the log10 probability of each word given the preceding words in its text."""
        log_probs = [np.empty(0)]
        for starts, class_ids, targets, rows in self._choices(texts):
            exp_logits, totals = self._odds(class_ids, self.weights.take(rows, axis=0))
            log_probs.append(
                np.add.reduceat(
                    np.log(exp_logits.take(targets) / totals), starts, dtype=float
                )
            )
        return np.concatenate(log_probs) / math.log(10)

    def learn(
        self, texts: TokenizedTexts, update_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run one epoch of stochastic gradient ascent, incrementing `update_counts` in place.

        A row's step size decays with its update count. Its gradients within a mini-batch are
        summed. They all use the same weights, so they are damped by their count to avoid
        overshooting.
        """
        for _, class_ids, targets, rows in self._choices(texts):
            prior_counts = update_counts.take(rows)
            np.add.at(update_counts, rows.ravel(), 1.0)
            batch_counts = (update_counts.take(rows) - prior_counts).astype(np.float32)
            damping = (
                prior_counts.astype(np.float32) * (1 / NUM_CLASSES) + batch_counts * 0.5
            )
            damping += 1 / learning_rate

            # The gradient is (exp_logits - totals * one_hot(target)) / -totals.
            active_weights = self.weights.take(rows, axis=0)
            exp_logits, totals = self._odds(class_ids, active_weights)
            exp_logits.reshape(-1)[targets] -= totals
            updates = np.repeat(-1 / (damping * totals), NUM_CLASSES).reshape(
                active_weights.shape
            )
            updates *= exp_logits
            self._add(
                rows, active_weights, updates, repeated=np.flatnonzero(batch_counts > 1)
            )

    def _add(
        self,
        rows: np.ndarray,
        active_weights: np.ndarray,
        updates: np.ndarray,
        repeated: np.ndarray,
    ) -> None:
        """Add `updates` to the weights at `rows`, whose current values are `active_weights`.

        Overwrites both `active_weights` and `updates`. Whole-row assignment is fastest, but would
        keep only one update per `repeated` row, so those are accumulated separately.
        """
        repeated_updates = _as_rows(updates).take(repeated)
        _as_rows(updates)[repeated] = np.zeros(1, _ROW_DTYPE)
        active_weights += updates
        _as_rows(self.weights)[rows.ravel()] = _as_rows(active_weights)

        # View as complex64 to update two float32 weights per operation.
        pairs = self.weights.view(np.complex64)
        indices = (
            np.arange(pairs.shape[1])[:, None] + rows.take(repeated) * pairs.shape[1]
        )
        pair_updates = repeated_updates.view(np.complex64).reshape(-1, pairs.shape[1]).T
        np.add.at(pairs.reshape(-1), indices.ravel(), pair_updates.ravel())

    def _odds(
        self, class_ids: np.ndarray, active_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax numerators and their sum for each decision."""
        logits = self._log_frequency.take(class_ids, axis=0)
        for weights in active_weights:
            logits += weights
        exp_logits = np.exp(logits, out=logits)
        return exp_logits, np.einsum("ij->i", exp_logits)

    def _choices(self, texts: TokenizedTexts) -> Iterator[tuple]:
        """Yield the hierarchical softmax decisions for each mini-batch.

        Each tuple holds the offset of each token's first decision, followed by the class id, flat
        target index and weight row indices of every decision.
        """
        context_hashes = self._history_hashes(texts.hashes, texts.bounds)
        path_starts = self._path_starts.take(texts.words)
        depths = self._path_starts[1:].take(texts.words) - path_starts
        paths = self._paths.take(concat_ranges(path_starts, depths))
        offsets = sizes_to_offsets(depths)
        for start in range(0, len(depths), _TOKENS_PER_STEP):
            stop = min(start + _TOKENS_PER_STEP, len(depths))
            positions = paths[offsets[start] : offsets[stop]].astype(np.intp)
            class_ids = positions >> _SLOT_BITS
            targets = (positions & (NUM_CLASSES - 1)) + np.arange(
                0, NUM_CLASSES * len(positions), NUM_CLASSES
            )
            rows = np.repeat(context_hashes[:, start:stop], depths[start:stop], axis=1)
            rows += class_ids
            rows &= len(self.weights) - 1
            yield offsets[start:stop] - offsets[start], class_ids, targets, rows

    def _history_hashes(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        position = concat_ranges(np.zeros_like(bounds[1:]), np.diff(bounds))
        hashes = np.empty((len(self._features), len(tokens)), np.int64)
        for feature_id, distances in enumerate(self._features):
            state = np.full(len(tokens), feature_id + 1, np.uint64) * _HASH_MULTIPLIER
            for distance in distances:
                context_tokens = np.where(
                    position >= distance, np.roll(tokens, distance), 0
                )
                state = (
                    state ^ state >> 32 ^ context_tokens.astype(np.uint64)
                ) * _HASH_MULTIPLIER
            hashes[feature_id] = state >> 32
        return hashes


def _paths(positions: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened leaf-to-root paths of all words, and the start offset of each path."""
    levels = [positions[:vocab_size]]
    while (levels[-1] >= 0).any():
        levels.append(
            np.where(
                levels[-1] >= 0, positions[vocab_size + (levels[-1] >> _SLOT_BITS)], -1
            )
        )
    padded = np.array(levels, np.int32).T
    return padded[padded >= 0], sizes_to_offsets((padded >= 0).sum(axis=1)).astype(
        np.int32
    )


def _align_to_cache_lines(table: np.ndarray) -> np.ndarray:
    """Return a copy with rows aligned to cache lines, which halves the cost of random access."""
    buffer = np.empty(table.nbytes + _ROW_DTYPE.itemsize, np.uint8)
    aligned = buffer[-buffer.ctypes.data % _ROW_DTYPE.itemsize :][: table.nbytes].view(
        np.float32
    )
    aligned[:] = table.ravel()
    return aligned.reshape(table.shape)


def _as_rows(weights: np.ndarray) -> np.ndarray:
    return weights.reshape(-1).view(_ROW_DTYPE)
