"""Mix sources to target weights using balanced sampling.

For a source sampled at `rate`, each document is included `floor(rate)` times, plus once more with
probability equal to the fractional part. Independent draws would miss the target due to sampling
variance. The cube method (Deville and Tillé, "Efficient balanced sampling", 2004) instead runs a
random walk on the inclusion probabilities in the null space of two constraints, the source's word
and document counts, until all but a few are 0 or 1 (the flight phase). The rest are rounded to best
preserve the totals (the landing phase).

The flight phase runs in blocks of bounded size. Undecided rows are regrouped with those from other
blocks of the same source, so the landing phase runs once per source regardless of its size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.corpus import (
    WORD,
    select_texts,
    unique_column_name,
    sanitized_text,
)
from license_atlas.llm.id_filter import build_id_filter
from license_atlas.operators.groups import aggregate, union_by_name
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.ordering import with_group_position
from license_atlas.sources.scratch import release, stage

DOCUMENTS_PER_BLOCK = 2**12
LANDING_PHASE_DOCUMENTS = 14

# Weight of the word count error (in units of average document size) relative to the document
# count error in the landing phase.
_WORD_BALANCE_WEIGHT = 1000.0
_ROUNDING_TOLERANCE = 1e-9

# Null-safe join key that sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('0', string(source)), '1') AS source_key"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = select_texts(docs, "source").selectExpr("source", _SOURCE_KEY).distinct()
    weight = F.lit([float(value) for value in cycle])[F.col("position") % len(cycle)]
    return with_group_position(sources, [], ["source_key"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Compute how many `copies` of each row to sample. `docs` must also have a `source` column.

    A total of `budget` times the corpus word count is allocated to sources in proportion to their
    `weight` in `weights`. Each source is capped at `max_repeats` times its own word count, and the
    excess is redistributed to the others. Null is treated as a regular source, and sources without
    a weight get no copies. A source with no words needs no balancing, so its rows are kept once.

    Returns each row's `doc_id`, `source`, `size` in words, its source's `source_size` and `target`,
    its `copies` and the sampled word count (`taken`). The result is deterministic for the same rows
    and seed, regardless of partitioning.
    """
    size = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    doc_sizes = stage(
        select_texts(docs, "source").select(
            "doc_id", "source", F.expr(_SOURCE_KEY), size
        )
    )
    sources = _with_targets(
        _source_totals(doc_sizes, weights), budget, max_repeats
    ).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"ceil(documents / {block_documents}) AS blocks",
    )
    pending = lookup_join(
        doc_sizes, sources, ["source_key"], spread_by="doc_id"
    ).selectExpr(
        "*",
        "if(source_size = 0, 1, target / source_size) AS copies",
        f"xxhash64({seed}L, doc_id) AS draw",
        f"pmod(xxhash64({seed}L, doc_id), blocks) AS block",
    )

    next_num_blocks = F.ceil(
        F.col("blocks") / max(block_documents // LANDING_PHASE_DOCUMENTS, 2)
    )
    regroup_columns = {
        "blocks": next_num_blocks,
        "block": F.pmod("block", next_num_blocks),
    }
    is_undecided = F.col("copies") != F.floor("copies")
    decided_dfs = []
    while not decided_dfs or not pending.isEmpty():
        sampled = stage(
            pending.groupBy("source_key", "block").applyInArrow(
                _sample_block, pending.schema
            )
        )
        decided_dfs.append(sampled.filter(~is_undecided))
        pending = sampled.filter(is_undecided).withColumns(regroup_columns)
    release(doc_sizes)

    return union_by_name(decided_dfs).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "bigint(copies) AS copies",
        "bigint(copies) * size AS taken",
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its `copies` in `mix`, preserving its id and all columns.

    Rows are deduplicated by id and source: the row whose text sorts first is kept and gets the
    group's total copies. Text is only compared for duplicate keys; other text is never sorted.
    """
    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    join_key = F.expr("struct(bigint(doc_id) AS doc_id, string(source) AS source)")
    totals = F.struct(
        F.sum("copies").alias("copies"), F.count("*").alias("rows")
    ).alias(plan_col)
    plan = stage(
        mix.groupBy(join_key.alias(key_col))
        .agg(totals)
        .filter(f"{plan_col}.copies > 0")
    )
    unique_keys = plan.filter(f"{plan_col}.rows = 1")
    duplicate_keys = plan.filter(f"{plan_col}.rows > 1")

    keyed_docs = docs.withColumn(key_col, join_key)
    # The plan has one row per document, so avoid broadcasting it.
    selected = keyed_docs.join(unique_keys.hint("shuffle_hash"), key_col)
    if not duplicate_keys.isEmpty():
        duplicates = keyed_docs.filter(
            build_id_filter(duplicate_keys.select(f"{key_col}.doc_id"))
        ).join(duplicate_keys, key_col)
        first_row = F.min_by(F.struct("*"), sanitized_text()).alias(plan_col)
        selected = selected.union(
            duplicates.groupBy(key_col).agg(first_row).select(f"{plan_col}.*")
        )
    copies = F.explode(F.sequence(F.lit(1), F.col(f"{plan_col}.copies")))
    return selected.withColumn(plan_col, copies).drop(key_col, plan_col)


def _source_totals(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = aggregate(
        doc_sizes, ["source_key"], "sum(size) AS source_size", "count(*) AS documents"
    )
    positive_weights = weights.filter("weight > 0").selectExpr(
        _SOURCE_KEY, "double(weight) AS weight"
    )
    source_weights = aggregate(
        positive_weights, ["source_key"], "sum(weight) AS weight"
    )
    return stage(
        totals.join(source_weights, "source_key", "left").fillna({"weight": 0})
    )


def _with_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Add a `target` word count to each source using water-filling.

    Increases the words per unit of weight until the sources below their cap fill the budget.
    """
    cap = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            is_capped.cast("int") * cap
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_level,) = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by(
        [(name, "ascending") for name in ("size", "draw", "doc_id", "copies")]
    )
    sizes = block["size"].to_numpy().astype(float)
    probs, base_copies = np.modf(block["copies"].to_numpy())
    seed, num_blocks = (block[name][0].as_py() for name in ("draw", "blocks"))
    probs = run_flight_phase(
        probs, sizes, np.random.default_rng([seed % 2**64, num_blocks])
    )
    if num_blocks == 1:
        probs = run_landing_phase(probs, sizes)
    return block.set_column(
        block.column_names.index("copies"), "copies", [base_copies + probs]
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most `LANDING_PHASE_DOCUMENTS` remain fractional.

    Preserves their sum, their size-weighted sum and each one's expected value. Any three units have
    a direction that preserves both sums, so adjacent triples are updated in parallel, each until it
    reaches a face of the unit cube.
    """
    probs = probs.copy()
    undecided = np.flatnonzero(probs % 1)
    while len(undecided) > LANDING_PHASE_DOCUMENTS:
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_PHASE_DOCUMENTS)
        triples = undecided[-3 * num_triples :].reshape(num_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)

        current = probs[triples]
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        is_forward = rng.random(num_triples) * (forward + backward) < backward
        updated = (
            current + np.where(is_forward, forward, -backward)[:, None] * direction
        )
        probs[triples] = np.where(
            abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
        undecided = undecided[probs[undecided] % 1 != 0]
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search to best preserve both totals."""
    undecided = np.flatnonzero(probs % 1)
    if not len(undecided):
        return probs
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    word_errors = deltas @ sizes[undecided] / max(sizes[undecided].mean(), 1)
    rounded = probs.copy()
    rounded[undecided] = roundings[
        np.argmin(_WORD_BALANCE_WEIGHT * word_errors**2 + deltas.sum(1) ** 2)
    ]
    return rounded


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along `direction` that keeps its probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
