"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

The join traverses pairs of trie nodes. Each step fixes more bits on both sides, and a pair is
pruned as soon as the number of fixed bits that differ exceeds the maximum distance.

Spark partitions by trie prefix. The bits are split into `max_distance + prefix_blocks` blocks, so
two fingerprints within the maximum distance match on at least `prefix_blocks` whole blocks. Each
combination of that many blocks is the prefix of one trie. The prefix must match exactly, so each
subtree below it can be processed independently. A subtree that is too large for one task is split
into runs of consecutive leaves, and run pairs are pruned by the same rule as node pairs.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from license_atlas.llm.batches import (
    Batches,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
)
from license_atlas.operators.components import union_components
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.ordering import with_group_position
from license_atlas.sources.scratch import stage

LEAVES_PER_TASK = 2**16

# Above roughly this size, traversing a subtree costs more than copying its leaves to more tries.
_TARGET_SUBTREE_LEAVES = 128
_PAIRS_PER_STEP = 2**17


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, leaves_per_task: int = LEAVES_PER_TASK
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be unique on `fingerprint` and is scanned several times. Each task emits a
    spanning forest of the pairs it finds, which avoids emitting every pair in a dense cluster.
    """
    masks = _prefix_masks(max_distance, fingerprints.count())
    subtree_keys_sql = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    leaves = fingerprints.selectExpr(
        "fingerprint", f"explode(array({subtree_keys_sql})) AS subtree"
    )

    subtree_sizes = leaves.groupBy("subtree").count()
    skewed_subtrees = stage(
        subtree_sizes.filter(f"count > {leaves_per_task}").select("subtree")
    )
    single_task_exprs = ["subtree AS task", "0L AS side", "fingerprint"]
    if skewed_subtrees.isEmpty():
        task_rows = leaves.selectExpr(*single_task_exprs)
    else:
        regular_leaves, skewed_leaves = (
            lookup_join(leaves, skewed_subtrees, ["subtree"], "fingerprint", how)
            for how in ("left_anti", "left_semi")
        )
        task_rows = regular_leaves.selectExpr(*single_task_exprs).union(
            _assign_run_pairs(skewed_leaves, max_distance, leaves_per_task)
        )

    def join_subtrees(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "task"):
            task, side, values = (column.to_numpy() for column in batch.columns)
            roots = find_components(task, side, values.view(np.uint64), max_distance)
            has_edge = values != values[roots]
            yield pa.record_batch({"a": values[has_edge], "b": values[roots][has_edge]})

    sorted_rows = task_rows.repartition("task").sortWithinPartitions(
        "task", "side", "fingerprint"
    )
    return sorted_rows.mapInArrow(join_subtrees, "a long, b long")


def _prefix_masks(max_distance: int, num_leaves: int) -> list[int]:
    """Return each trie's prefix bitmask, using the fewest blocks that keep typical subtrees small."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    for prefix_blocks in (1, 2, 3):
        num_blocks = max_distance + prefix_blocks
        if num_leaves >> (prefix_blocks * (64 // num_blocks)) <= _TARGET_SUBTREE_LEAVES:
            break
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    unsigned_masks = np.array(
        [sum(selected) for selected in combinations(block_masks, prefix_blocks)],
        np.uint64,
    )
    return unsigned_masks.view(np.int64).tolist()


def _assign_run_pairs(
    leaves: DataFrame, max_distance: int, leaves_per_task: int
) -> DataFrame:
    """Split subtrees into runs, and assign a task to each run pair that may contain a match."""
    runs = stage(
        with_group_position(leaves, ["subtree"], ["fingerprint"]).selectExpr(
            "subtree", f"position div {leaves_per_task} AS side", "fingerprint"
        )
    )
    fixed_bit_exprs = ["bit_and(fingerprint) AS ones", "bit_and(~fingerprint) AS zeros"]
    run_masks = aggregate(runs, ["subtree", "side"], *fixed_bit_exprs)
    assignments = (
        run_masks.alias("a")
        .join(run_masks.alias("b"), "subtree")
        .filter("a.side <= b.side")
        .filter(f"bit_count(a.ones & b.zeros | a.zeros & b.ones) <= {max_distance}")
        .selectExpr(
            "subtree",
            "xxhash64(subtree, a.side, b.side) AS task",
            "explode(array_distinct(array(a.side, b.side))) AS side",
        )
    )
    return runs.join(assignments, ["subtree", "side"]).select(
        "task", "side", "fingerprint"
    )


class Trie:
    """Path-compressed binary tries over runs of sorted fingerprints. Node `i` is run `i`'s root.

    A node covers the leaves in `[start, stop)`. The masks `ones` and `zeros` hold the bits set and
    clear in all of those leaves. Its children are `child` and `child + 1`; `child` is 0 for a leaf.
    """

    def __init__(self, values: np.ndarray, run_offsets: np.ndarray):
        # A node splits between the two adjacent values that differ in the most significant bit.
        adjacent_xors = np.append(values[1:] ^ values[:-1], np.uint64(0))
        start, stop = run_offsets[:-1], run_offsets[1:]
        levels, num_nodes = [], 0
        while len(start):
            num_nodes += len(start)
            leaf_indices = concat_ranges(start, stop - start)
            offsets = sizes_to_offsets(stop - start)
            ones = np.bitwise_and.reduceat(values[leaf_indices], offsets[:-1])
            zeros = ~np.bitwise_or.reduceat(values[leaf_indices], offsets[:-1])

            inner_xors = adjacent_xors[leaf_indices]
            inner_xors[offsets[1:] - 1] = 0
            max_xors = np.maximum.reduceat(inner_xors, offsets[:-1])
            is_internal = max_xors > 0
            split_points = (
                leaf_indices[
                    (inner_xors == np.repeat(max_xors, stop - start)) & (inner_xors > 0)
                ]
                + 1
            )
            child = np.where(
                is_internal, num_nodes + 2 * (np.cumsum(is_internal) - 1), 0
            )

            levels.append((start, stop, ones, zeros, child))
            start = np.column_stack([start[is_internal], split_points]).ravel()
            stop = np.column_stack([split_points, stop[is_internal]]).ravel()
        columns = map(np.concatenate, zip(*levels, strict=True))
        self.start, self.stop, self.ones, self.zeros, self.child = columns

    def errors(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Count the bits in which every leaf below `a` differs from every leaf below `b`."""
        return np.bitwise_count(
            self.ones[a] & self.zeros[b] | self.zeros[a] & self.ones[b]
        )

    def descend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Expand node pairs into a two-row array of child pairs. No pair may be two leaves."""
        left = self.child[a[a == b]]
        a, b = a[a != b], b[a != b]
        fixed_bits_a, fixed_bits_b = (
            np.bitwise_count(self.ones[n] | self.zeros[n]) for n in (a, b)
        )
        expanded, other = np.where(
            fixed_bits_a <= fixed_bits_b, [self.child[a], b], [self.child[b], a]
        )
        self_join_pairs = [[left, left], [left + 1, left + 1], [left, left + 1]]
        return np.hstack([*self_join_pairs, [expanded, other], [expanded + 1, other]])


def find_components(
    task: np.ndarray, side: np.ndarray, values: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index of the first row in each row's connected component.

    Rows must be sorted by all three columns. A task with one side is self-joined; a task with two
    joins one side to the other.
    """
    run_offsets = run_bounds(task, side)
    trie = Trie(values, run_offsets)
    task_offsets = run_bounds(task[run_offsets[:-1]])
    pending = [np.stack([task_offsets[:-1], task_offsets[1:] - 1])]
    roots = np.arange(len(values))
    # Each leaf's segment ID. A segment is a range of adjacent leaves that are already connected.
    segment_ids = roots.copy()
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > _PAIRS_PER_STEP:
            pending.extend(reversed(np.array_split(pairs, 2, axis=1)))
            continue
        a, b = pairs[:, trie.errors(*pairs) <= max_distance]
        is_leaf_pair = (trie.child[a] == 0) & (trie.child[b] == 0)
        if is_leaf_pair.any():
            roots = union_components(
                roots, trie.start[a[is_leaf_pair]], trie.start[b[is_leaf_pair]]
            )
            segment_ids = sizes_to_offsets(roots[1:] != roots[:-1])

        is_connected_a, is_connected_b = (
            segment_ids[trie.start[n]] == segment_ids[trie.stop[n] - 1] for n in (a, b)
        )
        is_resolved = is_leaf_pair | is_connected_a & is_connected_b & (
            roots[trie.start[a]] == roots[trie.start[b]]
        )
        if not is_resolved.all():
            pending.append(trie.descend(a[~is_resolved], b[~is_resolved]))
    return roots
