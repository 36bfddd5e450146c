"""Fixed-length vectors of language-agnostic text statistics for quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from license_atlas.llm.batches import (
    Batches,
    from_bytes,
    sizes_to_group_ids,
    slice_batches,
    to_bytes,
)
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.words import split_words

_BYTE_CLASSES = {
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "blank": string.whitespace.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "quoting": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in members for members in _BYTE_CLASSES.values()].index(True)
        for byte in range(256)
    ]
)
_IS_LETTER = np.isin(
    np.arange(256), [*string.ascii_letters.encode(), *range(0x80, 0x100)]
)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_SHORT_LINE_BYTES = 30
_PHRASE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

STATISTICS = (
    *(f"{name}_bytes" for name in _BYTE_CLASSES),
    "log_words",
    "log_word_bytes",
    "short_words",
    "long_words",
    "words_without_letters",
    "sentence_ends",
    "repeated_words",
    "commonest_word",
    "repeated_phrases",
    "short_lines",
    "finished_lines",
    "repeated_line_bytes",
)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its `statistics` array, in the order of `STATISTICS`.

    Apart from the logarithms, each statistic is a fraction of the text's bytes, words or lines. A
    zero denominator yields 0, so all statistics of a null or empty text are 0.
    """

    def compute_partition_statistics(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            values = compute_batch_statistics(batch["text"])
            offsets = np.arange(0, values.size + 1, len(STATISTICS), dtype=np.int32)
            statistics = pa.ListArray.from_arrays(offsets, values.ravel())
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    return select_texts(docs).mapInArrow(
        compute_partition_statistics, "doc_id long, statistics array<float>"
    )


def compute_batch_statistics(batch: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` for a batch of texts, one row per text."""
    columns = [
        *_compute_byte_statistics(batch),
        *_compute_word_statistics(batch),
        *_compute_line_statistics(batch),
    ]
    return np.column_stack(columns).astype(np.float32)


def _compute_byte_statistics(batch: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(batch)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES)
    bin_ids = sizes_to_group_ids(sizes) * num_classes + _CLASS_OF_BYTE[data]
    counts = np.bincount(bin_ids, minlength=len(batch) * num_classes).reshape(
        -1, num_classes
    )
    return counts.T / np.maximum(sizes, 1)


def _compute_word_statistics(batch: pa.Array) -> list[np.ndarray]:
    words = split_words(batch)
    text_idx = sizes_to_group_ids(words.per_text)
    sizes = np.diff(words.offsets) - 1
    word_ids = words.distinct()[1].astype(np.uint64)

    def mean_per_word(
        group_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(batch)) / np.maximum(
            words.per_text, 1
        )

    word_text_idx, word_counts = _count_items_per_text(text_idx, word_ids)
    max_repeats = np.zeros(len(batch), np.int64)
    np.maximum.at(max_repeats, word_text_idx, word_counts - 1)

    starts = np.flatnonzero(
        np.arange(len(text_idx)) + _PHRASE_WORDS <= words.bounds[1:][text_idx]
    )
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset in range(_PHRASE_WORDS):
        ngram_hashes = (ngram_hashes + word_ids[starts + offset]) * _HASH_MULTIPLIER
    ngram_text_idx, ngram_counts = _count_items_per_text(
        text_idx[starts], ngram_hashes >> np.uint64(20)
    )

    return [
        np.log1p(words.per_text),
        np.log1p(mean_per_word(text_idx, sizes)),
        mean_per_word(text_idx, sizes <= _SHORT_WORD_BYTES),
        mean_per_word(text_idx, sizes > _LONG_WORD_BYTES),
        mean_per_word(
            text_idx,
            ~np.logical_or.reduceat(_IS_LETTER[words.data], words.offsets[:-1]),
        ),
        mean_per_word(text_idx, _ENDS_SENTENCE[words.data[words.offsets[1:] - 2]]),
        mean_per_word(word_text_idx, word_counts - 1),
        max_repeats / np.maximum(words.per_text, 1),
        mean_per_word(ngram_text_idx, ngram_counts - 1),
    ]


def _compute_line_statistics(batch: pa.Array) -> list[np.ndarray]:
    data, offsets = to_bytes(batch)
    data = np.insert(data, offsets[1:], ord("\n"))
    ends = np.flatnonzero(data == ord("\n"))
    line_ids = (
        from_bytes(data, np.append(0, ends + 1)).dictionary_encode().indices.to_numpy()
    )
    sizes = np.diff(ends, prepend=-1) - 1
    ends = ends[sizes > 0]
    line_ids = line_ids[sizes > 0]
    sizes = sizes[sizes > 0]
    text_idx = np.searchsorted(offsets[1:] + np.arange(len(batch)), ends)

    def weighted_fraction(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.bincount(text_idx, weights, len(batch))
        return np.bincount(text_idx, mask * weights, len(batch)) / np.maximum(total, 1)

    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[np.unique(text_idx << 32 | line_ids, return_index=True)[1]] = False
    last_bytes = data[ends - 1 - (data[ends - 1] == ord("\r"))]
    return [
        weighted_fraction(sizes < _SHORT_LINE_BYTES, np.ones(len(line_ids))),
        weighted_fraction(_ENDS_SENTENCE[last_bytes], np.ones(len(line_ids))),
        weighted_fraction(is_duplicate, sizes),
    ]


def _count_items_per_text(
    text_idx: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct (text, item). Items must fit in 44 bits."""
    keys, counts = np.unique(
        text_idx.astype(np.uint64) << np.uint64(44) | items, return_counts=True
    )
    return (keys >> np.uint64(44)).astype(np.int64), counts
