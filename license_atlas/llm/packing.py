"""Pack documents into training sequences using best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Each piece consumes capacity in three dimensions: tokens, one document slot, and
attention cost, which is its length squared under intra-document attention. In descending length
order, each piece is assigned to the sequence that fits it in all three dimensions and leaves the
smallest weighted residual norm (Panigrahy et al., "Heuristics for vector bin packing", 2011).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import (
    Batches,
    from_bytes,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from license_atlas.llm.corpus import unique_column_name
from license_atlas.llm.encoding import ID_TYPE, EncodedBatches, map_encoded
from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import stage

PIECES_PER_SHARD = 2**14


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits, and the residual weights used to select a sequence.

    If unset, `documents` and `attention` default to the maximum possible for `tokens`. Their
    residuals still contribute to the norm: each is divided by its limit, squared and weighted.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def __post_init__(self):
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: Capacity = Capacity()
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer_path, eos_id, capacity.longest_piece),
        capacity,
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append `eos_id`, and split it into pieces of `max_length` tokens.

    Only the first piece may be shorter. Returns `doc_id`, the `piece` index, its `start` offset in
    the document, its `length`, and its `ids` as little-endian 32-bit integers. An empty text
    produces one piece containing only `eos_id`.
    """

    def split_batches(encoded: EncodedBatches) -> Batches:
        for doc_ids, ids, offsets in encoded:
            ids = np.insert(ids, offsets[1:], eos_id)
            num_full, remainder = np.divmod(np.diff(offsets), max_length)
            doc_index = sizes_to_group_ids(num_full + 1)
            piece = concat_ranges(np.zeros_like(num_full), num_full + 1)
            first_length = remainder[doc_index] + 1
            length = np.where(piece == 0, first_length, max_length)
            columns = {
                "doc_id": doc_ids[doc_index],
                "piece": piece.astype(np.int32),
                "start": first_length + piece * max_length - length,
                "length": length,
                "ids": from_bytes(ids, sizes_to_offsets(length) * ID_TYPE.itemsize),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_encoded(docs, tokenizer_path, split_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack rows contiguously by `length`, adding `sequence_id` and `offset` columns.

    Pieces that fill a sequence skip the shuffle. The rest are hash-partitioned into shards of about
    `shard_pieces` rows, so each shard reflects the corpus's length distribution and is packed
    independently.

    Pieces of equal length are processed in input order. Ties on residual norm go to the sequence
    that was opened first.
    """
    # Each piece starts in its own sequence. A packed sequence keeps the id of its first piece.
    initial_columns = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    indexed_pieces = stage(pieces.withColumns(initial_columns))
    is_full = F.col("length") >= capacity.tokens
    short_pieces = indexed_pieces.filter(~is_full)
    num_shards = short_pieces.count() // shard_pieces + 1
    shard_col = unique_column_name(indexed_pieces, "shard")
    columns = indexed_pieces.columns

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        first_piece, offset = best_fit(table["length"].to_numpy(), capacity)
        assignments = {
            "sequence_id": table["sequence_id"].take(first_piece),
            "offset": offset,
        }
        return pa.table({name: assignments.get(name, table[name]) for name in columns})

    sharded = short_pieces.withColumn(
        shard_col, F.pmod(F.xxhash64("sequence_id"), F.lit(num_shards))
    )
    packed = sharded.groupBy(shard_col).applyInArrow(pack_shard, indexed_pieces.schema)
    return indexed_pieces.filter(is_full).union(packed)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, in order, to its best-fitting sequence.

    Returns, for each piece, the index of its sequence's first piece and its own token offset.
    """
    limits = np.array(capacity.limits, np.int64)
    weights = (np.array(capacity.weights) / limits.astype(float) ** 2)[:, None]
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), lengths.astype(np.int64) ** 2]
    )
    min_demand = demands.min(axis=0)

    # The first `num_open` columns are the sequences that can still fit the shortest piece.
    residuals = np.empty((3, len(lengths)), np.int64)
    opened_by = np.empty(len(lengths), np.int64)
    num_open = 0
    first_piece = np.empty_like(opened_by)
    offset = np.empty_like(opened_by)
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (residuals[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            remaining = (residuals[:, candidates] - demand[:, None]).astype(float)
            norms = (weights * remaining**2).sum(axis=0)
            tied = candidates[norms == norms.min()]
            best = tied[opened_by[tied].argmin()]
        else:
            best, num_open = num_open, num_open + 1
            residuals[:, best], opened_by[best] = limits, piece

        first_piece[piece], offset[piece] = (
            opened_by[best],
            limits[0] - residuals[0, best],
        )
        residuals[:, best] -= demand
        if (residuals[:, best] < min_demand).any():
            num_open -= 1
            residuals[:, best], opened_by[best] = (
                residuals[:, num_open],
                opened_by[num_open],
            )
    return first_piece, offset


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `offsets` and `doc_ids`."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    return aggregate(packed, ["sequence_id"], pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )
