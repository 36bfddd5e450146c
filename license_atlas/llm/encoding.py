"""Encode texts as token ids using a vocabulary file for the `tokenizers` library."""

import json
import os
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from license_atlas.llm.batches import (
    Batches,
    iter_byte_spans,
    from_bytes,
    sizes_to_offsets,
    slice_batches,
    to_bytes,
)
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.words import SPACE

ID_TYPE = np.dtype("<u4")

# Each batch is (document ids, flattened token ids, per-document offsets into the token ids).
EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

# Each task caches the first words it sees, without eviction, since common words appear early.
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 2**8

# Mask of the bytes that cannot start a UTF-8 whitespace character.
_STARTS_WORD = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_DELIMITERS = ".,\n"


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def map_encoded(
    docs: DataFrame,
    tokenizer_path: str,
    map_func: Callable[[EncodedBatches], Batches],
    schema: str,
) -> DataFrame:
    """Encode all texts without adding special tokens, and apply `map_func` to each partition's ids.

    The vocabulary is read on the driver and broadcast, so executors do not need the file.
    """
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode_partition(batches: Batches) -> Batches:
        encoder = Encoder(broadcast_json.value)
        slices = slice_batches(batches)
        return map_func(
            (batch["doc_id"].to_numpy(), *encoder.encode(batch["text"]))
            for batch in slices
        )

    return select_texts(docs).mapInArrow(encode_partition, schema)


class Encoder:
    """A tokenizer wrapper that produces identical ids but caches the encodings of repeated words.

    Caching is safe for byte-level BPE, whose tokens never span word boundaries.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_sizes = _byte_level_token_sizes(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into flattened token ids and per-text offsets."""
        if self._token_sizes is None:
            return self._encode_whole(texts.to_pylist())

        data, text_offsets = to_bytes(texts)
        boundaries = _find_token_boundaries(data, text_offsets)
        segments = from_bytes(data, boundaries).dictionary_encode()
        ids, offsets = to_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, unique_segments: pa.Array) -> pa.Array:
        segments = unique_segments.to_numpy(zero_copy_only=False)
        data, offsets = to_bytes(unique_segments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        second_bytes = data[starts + (sizes > 1)]
        is_cacheable = sizes <= _MAX_CACHED_WORD_BYTES
        is_word = (data[starts] == SPACE) & _STARTS_WORD[second_bytes] & is_cacheable

        ids = np.fromiter(map(self._known.get, segments), object, len(segments))
        is_cache_miss = ~ids.astype(bool)
        word_misses = is_cache_miss & is_word
        other_misses = is_cache_miss & ~is_word
        ids[word_misses] = _to_object_array(
            *self._encode_words(segments[word_misses], sizes[word_misses])
        )
        ids[other_misses] = _to_object_array(
            *self._encode_whole(
                [segment.decode() for segment in segments[other_misses]]
            )
        )
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(
                zip(
                    segments[is_cache_miss & is_cacheable],
                    ids[is_cache_miss & is_cacheable],
                    strict=True,
                )
            )
        return pa.array(ids, pa.large_binary())

    def _encode_words(
        self, words: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, recovering word offsets from token byte lengths."""
        texts = [b"".join(chunk).decode() for chunk in batched(words, _WORDS_PER_CALL)]
        ids, _ = self._encode_whole(texts)
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), sizes_to_offsets(sizes)
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), sizes_to_offsets(
            sizes
        )


def _find_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at which texts can be split without changing their byte-level tokenization.

    Boundaries fall before a word's leading space, between a letter and a delimiter, and between an
    isolated newline and a letter. To be safe, only ASCII letters are treated as letters.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_delimiter = np.logical_or.reduce(
        [data == ord(delimiter) for delimiter in _DELIMITERS]
    )
    is_boundary[1:-1] = is_letter[:-1] & is_delimiter[1:]

    newlines = np.flatnonzero((data[1:-1] == ord("\n")) & is_letter[2:]) + 1
    is_boundary[
        newlines[(data[newlines - 1] > SPACE) & (data[newlines - 1] < 0x80)] + 1
    ] = True
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_object_array(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    offsets = offsets * ID_TYPE.itemsize
    return np.fromiter(
        iter_byte_spans(ids, offsets[:-1], offsets[1:]), object, len(offsets) - 1
    )


def _byte_level_token_sizes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless this is plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[key]
            for token in added_tokens
            for key in ("lstrip", "rstrip", "single_word")
        )
        and all(
            set(token["content"]).isdisjoint(f" {_DELIMITERS}")
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
