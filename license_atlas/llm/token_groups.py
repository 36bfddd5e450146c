"""Merge the overlapping byte ranges of two tokenizations of the same texts into groups."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from license_atlas.llm.batches import (
    from_bytes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_bounds,
    to_bytes,
)
from license_atlas.llm.byte_tokenizers import ByteTokenizer


class Tokens(NamedTuple):
    """One tokenizer's tokens for a batch of concatenated texts.

    Token `i` spans bytes `edges[i]` up to `edges[i + 1]`, and text `t` spans tokens
    `by_text[t]` up to `by_text[t + 1]`.
    """

    ids: np.ndarray
    edges: np.ndarray
    by_text: np.ndarray


class Links(NamedTuple):
    """The distinct linked id pairs of each text, with occurrence counts and per-text offsets."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    uses: np.ndarray
    by_text: np.ndarray


@dataclass(frozen=True)
class Alignment:
    """Group `g` spans tokens `a_bounds[g]` up to `a_bounds[g + 1]` of `a`, and likewise for `b`.

    Text `t` spans groups `by_text[t]` up to `by_text[t + 1]`.
    """

    a: Tokens
    b: Tokens
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    by_text: np.ndarray

    def links_per_text(self) -> np.ndarray:
        """Count each text's links: pairs of tokens in the same group, one from each tokenizer."""
        return np.diff(
            sizes_to_offsets(np.diff(self.a_bounds) * np.diff(self.b_bounds))[
                self.by_text
            ]
        )

    def links(self) -> Links:
        """Count each text's links by id pair.

        In a long run of one syllable the tokenizers may never share a boundary. Ids are therefore
        pre-aggregated within each group before taking the cross product.
        """
        a_ids, a_counts, a_group = _count_ids_per_group(self.a.ids, self.a_bounds)
        b_ids, b_counts, b_group = _count_ids_per_group(self.b.ids, self.b_bounds)
        b_bounds = run_bounds(b_group)
        fanout = np.diff(b_bounds)[a_group]
        b_idx = concat_ranges(b_bounds[a_group], fanout)

        a_range = int(a_ids.max(initial=0)) + 1
        b_range = int(b_ids.max(initial=0)) + 1
        text_idx = sizes_to_group_ids(np.diff(self.by_text))[a_group]
        keys = np.repeat((text_idx * a_range + a_ids) * b_range, fanout) + b_ids[b_idx]
        order = np.argsort(keys)
        run_starts = run_bounds(keys[order])[:-1]
        counts = np.add.reduceat(
            (np.repeat(a_counts, fanout) * b_counts[b_idx])[order], run_starts
        )
        text_a_keys, b_ids = np.divmod(keys[order[run_starts]], b_range)
        text_offsets = np.searchsorted(
            text_a_keys, np.arange(len(self.by_text)) * a_range
        )
        return Links(text_a_keys % a_range, b_ids, counts, text_offsets)

    def overlaps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices in `a` and `b` of overlapping tokens, and the overlap size in bytes."""
        first_b_idx = np.searchsorted(self.b.edges, self.a.edges[:-1], "right") - 1
        fanout = np.searchsorted(self.b.edges, self.a.edges[1:]) - first_b_idx
        a_idx = sizes_to_group_ids(fanout)
        b_idx = concat_ranges(first_b_idx, fanout)
        stops = np.minimum(self.a.edges[a_idx + 1], self.b.edges[b_idx + 1])
        return (
            a_idx,
            b_idx,
            stops - np.maximum(self.a.edges[a_idx], self.b.edges[b_idx]),
        )


def align(batch: pa.Array, a: ByteTokenizer, b: ByteTokenizer) -> Alignment:
    """Encode and align texts with both tokenizers. Texts that fail a round trip get no tokens."""
    prefixed_texts = pc.binary_replace_slice(batch.cast(pa.large_string()), 0, 0, " ")
    encoded = [_encode(prefixed_texts, tokenizer) for tokenizer in (a, b)]
    both_lossless = np.logical_and(*(is_lossless for _, is_lossless in encoded))
    is_valid = both_lossless & (pc.binary_length(batch).to_numpy() > 0)
    return coalesce(
        *(_filter_tokens_by_text(tokens, is_valid) for tokens, _ in encoded)
    )


def coalesce(a: Tokens, b: Tokens) -> Alignment:
    """Sort all tokens by start offset and merge overlapping byte ranges into groups."""
    starts = np.concatenate([a.edges[:-1], b.edges[:-1]])
    ends = np.concatenate([a.edges[1:], b.edges[1:]])
    order = np.lexsort([starts])
    running_max_end = np.maximum.accumulate(ends[order])
    group_starts = np.flatnonzero(starts[order] >= np.append(0, running_max_end)[:-1])

    # The sort is stable, so each group starts with its first `a` token, then its first `b` token.
    a_bounds = np.append(order[group_starts], len(a.ids))
    b_bounds = np.append(order[group_starts + 1] - len(a.ids), len(b.ids))
    return Alignment(a, b, a_bounds, b_bounds, np.searchsorted(a_bounds, a.by_text))


def _encode(
    prefixed_texts: pa.Array, tokenizer: ByteTokenizer
) -> tuple[Tokens, np.ndarray]:
    """Return the tokens and a mask of the texts that round-trip byte for byte."""
    ids, text_offsets = tokenizer.encode(prefixed_texts)
    data, byte_offsets = to_bytes(tokenizer.spellings.take(ids))
    is_lossless = pc.equal(
        from_bytes(data, byte_offsets[text_offsets]),
        prefixed_texts.cast(pa.large_binary()),
    )
    return Tokens(ids, byte_offsets, text_offsets), is_lossless.to_numpy(
        zero_copy_only=False
    )


def _filter_tokens_by_text(tokens: Tokens, text_mask: np.ndarray) -> Tokens:
    if text_mask.all():
        return tokens
    counts = np.diff(tokens.by_text)
    token_mask = np.repeat(text_mask, counts)
    byte_offsets = sizes_to_offsets(np.diff(tokens.edges)[token_mask])
    return Tokens(
        tokens.ids[token_mask], byte_offsets, sizes_to_offsets(counts * text_mask)
    )


def _count_ids_per_group(
    ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ids of each group, with their counts and group indices."""
    keys = np.sort(sizes_to_group_ids(np.diff(bounds)) << 32 | ids)
    runs = run_bounds(keys)
    distinct_keys = keys[runs[:-1]]
    return distinct_keys & 0xFFFFFFFF, np.diff(runs), distinct_keys >> 32
