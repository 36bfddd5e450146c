"""Whitespace tokenization of text batches into flat arrays."""

from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa

from license_atlas.llm.batches import from_bytes, to_bytes

SPACE = 0x20


@dataclass(frozen=True)
class Words:
    """Words stored contiguously in `data`, each with one trailing space.

    Word `i` starts at byte `offsets[i]`, and text `t` spans the words from `bounds[t]` up to
    `bounds[t + 1]`. Any space-joined run of consecutive words is therefore one slice of `data`.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array, including trailing spaces."""
        return from_bytes(self.data, self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words (with trailing spaces) and each position's dictionary index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class Vocabulary:
    """A word-to-index mapping, built once per task and reused across batches."""

    def __init__(self, words: pa.Array):
        self._numbers = dict(zip(words.to_numpy(zero_copy_only=False), count()))

    def __len__(self) -> int:
        return len(self._numbers)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or the vocabulary size for out-of-vocabulary words."""
        indices = map(
            self._numbers.get, words.to_numpy(zero_copy_only=False), repeat(len(self))
        )
        return np.fromiter(indices, np.int64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, text_offsets = to_bytes(texts)
    data = np.insert(data, text_offsets[1:], SPACE)
    is_whitespace = (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))
    word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    bounds = np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets)))

    data[word_ends] = SPACE
    is_whitespace[word_ends] = False
    data = data[~is_whitespace]
    return Words(data, np.append(0, np.flatnonzero(data == SPACE) + 1), bounds)
