"""Align the tokens of two tokenizers to transfer labels, logits or embeddings between models.

Both tokenizers encode a text with one leading space. Tokens are split into groups at the byte
offsets where both have a token boundary. Every cross-tokenizer pair within a group is a link.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import (
    Batches,
    from_bytes,
    sizes_to_group_ids,
    slice_batches,
    to_bytes,
)
from license_atlas.llm.byte_tokenizers import TokenizerFile
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.counting import find_count_threshold
from license_atlas.llm.token_groups import Alignment, align
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import salted_join
from license_atlas.sources.scratch import stage, stage_result

PAIR_KEY = ["a_id", "b_id"]

_COUNTS_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
_DETAIL_TYPES = {
    "groups": "array<struct<start: int, stop: int, a_ids: array<int>, b_ids: array<int>>>",
    "overlaps": "array<struct<a_token: int, b_token: int, bytes: int>>",
    "links": "array<struct<a_id: int, b_id: int, uses: long>>",
    "notation": "string",
}

# Separator after an id: within a side, between sides, between groups, and at the end of the text.
_SEPARATORS = [",", "|", ";", ""]


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, details: Sequence[str] = ("groups",)
) -> DataFrame:
    """Return `doc_id`, token counts `n_a` and `n_b`, `n_groups`, `n_links` and `details` per row:

    - `groups`: each group's byte range (counting the leading space) and token ids, in order.
    - `overlaps`: the positions of overlapping tokens in the text, and the overlap size in bytes.
    - `links`: the distinct pairs of linked ids, with their occurrence count (`uses`) in the text.
    - `notation`: the groups' ids formatted as `a1,a2|b1;a3|b2,b3`.

    Each path points to a byte-level BPE `.json` file or a SentencePiece model. Special token
    strings are treated as plain text. A text gets zero counts and empty details if it is null or
    empty, or if it does not round-trip exactly through both tokenizers. Requires no shuffle.
    """
    schema = ", ".join(
        [_COUNTS_SCHEMA, *(f"`{name}` {_DETAIL_TYPES[name]}" for name in details)]
    )
    files_bc = docs.sparkSession.sparkContext.broadcast(
        [tuple(TokenizerFile.read(path)) for path in (a_path, b_path)]
    )

    def align_partition(batches: Batches) -> Batches:
        tokenizers = None
        for batch in slice_batches(batches):
            tokenizers = tokenizers or [
                TokenizerFile(*file).open() for file in files_bc.value
            ]
            aligned = align(batch["text"], *tokenizers)
            counts = {
                "n_a": np.diff(aligned.a.by_text),
                "n_b": np.diff(aligned.b.by_text),
                "n_groups": np.diff(aligned.by_text),
                "n_links": aligned.links_per_text(),
            }
            detail_columns = {name: _DETAIL_BUILDERS[name](aligned) for name in details}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **counts, **detail_columns}
            )

    return select_texts(docs).mapInArrow(align_partition, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Build a translation table of all linked (`a_id`, `b_id`) pairs from the `links` column.

    `count` is the number of rows that link the pair. `is_best` marks the pairs with the highest
    count for their `a_id`, including ties.
    """
    return _aggregate_link_counts(aligned.selectExpr("inline(links)"))


def score_links(aligned: DataFrame, max_broadcast_pairs: int = 2**19) -> DataFrame:
    """Replace each row's `links` with scores based on their frequency across the whole table.

    `n_best` is the number of the row's links marked `is_best` in `link_counts`, and `count_sum`
    sums the counts of all its links. Both are 0 without links. Other columns are preserved.

    Up to `max_broadcast_pairs` of the most frequent pairs are broadcast. This resolves nearly all
    links, including every hot key, without a shuffle. The remaining links use a salted join.
    """

    def compute_scores() -> DataFrame:
        passthrough = F.struct(
            *(aligned[name] for name in aligned.columns if name != "links")
        )
        row_id = F.monotonically_increasing_id()
        with_row_id = aligned.select(
            row_id.alias("row"), "links", passthrough.alias("own")
        )
        # Explode to one link per row to keep reader memory low regardless of text length.
        exploded = stage(
            with_row_id.select(
                "*", F.posexplode_outer("links").alias("place", "link")
            ).selectExpr("row", "link.*", "if(place > 0, NULL, own) AS own")
        )
        links = exploded.filter("uses IS NOT NULL").drop("own")
        counts = stage(_aggregate_link_counts(links))

        count_threshold = find_count_threshold(counts, max_broadcast_pairs)
        frequent_counts = F.broadcast(counts.filter(F.col("count") > count_threshold))
        joined = links.join(frequent_counts, PAIR_KEY)
        if count_threshold:
            rare_links = stage(links.join(frequent_counts, PAIR_KEY, "left_anti"))
            rare_counts = counts.filter(F.col("count") <= count_threshold)
            joined = joined.unionByName(
                salted_join(rare_links, rare_counts, PAIR_KEY, spread_by="row")
            )

        agg_exprs = [
            "sum(if(is_best, uses, 0)) AS n_best",
            "sum(uses * count) AS count_sum",
        ]
        rows = exploded.filter("own IS NOT NULL").select("row", "own")
        scores = aggregate(joined, ["row"], *agg_exprs).hint("merge")
        return rows.join(scores, "row", "left").selectExpr(
            "own.*",
            "zeroifnull(n_best) AS n_best",
            "zeroifnull(count_sum) AS count_sum",
        )

    return stage_result(compute_scores)


def _aggregate_link_counts(links: DataFrame) -> DataFrame:
    counts = aggregate(links, PAIR_KEY, "count(*) AS count")
    # Window partitions stay small: each has at most one row per id in the other vocabulary.
    return counts.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY a_id) AS is_best"
    )


def _to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _to_int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32)


def _build_groups_array(aligned: Alignment) -> pa.Array:
    byte_offsets = aligned.a.edges[aligned.a_bounds]
    text_start = np.repeat(byte_offsets[aligned.by_text[:-1]], np.diff(aligned.by_text))
    groups = _to_struct_array(
        start=_to_int32(byte_offsets[:-1] - text_start),
        stop=_to_int32(byte_offsets[1:] - text_start),
        a_ids=_to_list_array(aligned.a_bounds, _to_int32(aligned.a.ids)),
        b_ids=_to_list_array(aligned.b_bounds, _to_int32(aligned.b.ids)),
    )
    return _to_list_array(aligned.by_text, groups)


def _build_overlaps_array(aligned: Alignment) -> pa.Array:
    a_idx, b_idx, overlap_bytes = aligned.overlaps()
    text_offsets = np.searchsorted(a_idx, aligned.a.by_text)
    text_idx = sizes_to_group_ids(np.diff(text_offsets))
    a_idx = a_idx - aligned.a.by_text[text_idx]
    b_idx = b_idx - aligned.b.by_text[text_idx]
    return _to_list_array(
        text_offsets,
        _to_struct_array(
            a_token=_to_int32(a_idx),
            b_token=_to_int32(b_idx),
            bytes=_to_int32(overlap_bytes),
        ),
    )


def _build_links_array(aligned: Alignment) -> pa.Array:
    a_ids, b_ids, counts, text_offsets = aligned.links()
    return _to_list_array(
        text_offsets,
        _to_struct_array(a_id=_to_int32(a_ids), b_id=_to_int32(b_ids), uses=counts),
    )


def _build_notation_array(aligned: Alignment) -> pa.Array:
    a = aligned.a
    b = aligned.b
    a_bounds = aligned.a_bounds
    b_bounds = aligned.b_bounds
    ids = np.empty(len(a.ids) + len(b.ids), np.int32)
    ids[np.arange(len(a.ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = a.ids
    ids[np.arange(len(b.ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = b.ids

    text_offsets = a.by_text + b.by_text
    separators = np.zeros(len(ids), np.int32)
    separators[a_bounds[1:] + b_bounds[:-1] - 1] = _SEPARATORS.index("|")
    separators[a_bounds[1:] + b_bounds[1:] - 1] = _SEPARATORS.index(";")
    separators[text_offsets[text_offsets > 0] - 1] = _SEPARATORS.index("")

    # Dictionary-encode so that each distinct (id, separator) pair is formatted only once.
    items = pa.array(ids * len(_SEPARATORS) + separators).dictionary_encode()
    token_ids, separator_idx = np.divmod(items.dictionary.to_numpy(), len(_SEPARATORS))
    formatted = pc.binary_join_element_wise(
        pa.array(token_ids).cast(pa.string()),
        pa.array(_SEPARATORS).take(separator_idx),
        "",
    )
    data, offsets = to_bytes(formatted.cast(pa.large_binary()).take(items.indices))
    return from_bytes(data, offsets[text_offsets]).cast(pa.string())


_DETAIL_BUILDERS: dict[str, Callable[[Alignment], pa.Array]] = {
    "groups": _build_groups_array,
    "overlaps": _build_overlaps_array,
    "links": _build_links_array,
    "notation": _build_notation_array,
}
