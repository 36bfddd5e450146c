"""Train a hashed maximum-entropy language model on a corpus and score documents with it.

Each text is tokenized into ASCII-lowercased words followed by one end token. Exact counts of all
training tokens are kept in a distributed table. The most frequent (head) tokens are predicted
individually from their context. The remaining rare tokens share one class, whose probability is
also predicted from the context and then split by count through a join with that table.
Out-of-vocabulary (OOV) tokens are one extra member of that class, with a count of 1. In the
context, every token is represented by a hash of its own bytes.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). In each epoch, tasks of
bounded size take gradient steps on a new subset of the documents, and their updates are merged in
a shuffle. Each epoch sees three times as much text as all previous epochs combined, so its tasks
start close to convergence and the number of epochs is logarithmic in the corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import (
    Batches,
    from_bytes,
    sizes_to_offsets,
    slice_batches,
    to_bytes,
)
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.counting import preaggregate, collect_most_frequent
from license_atlas.llm.maxent import NUM_CLASSES, Maxent, TokenizedTexts, build_classes
from license_atlas.llm.words import split_words
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.sources.scratch import scratch_scope, stage

# Words include a trailing space, so the empty token cannot collide with a word.
_END_TOKEN = pa.array([b""], pa.large_binary())

_BLOCK_ROWS = 2**10
_INITIAL_TASKS = 4
_EPOCH_GROWTH_FACTOR = 4
_POOLED_AT_ONCE = 1024

# Curvature added per use of a weight row when merging updates from several tasks.
_CURVATURE = 1 / 8


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model hyperparameters. The broadcast size depends only on these, not on the corpus.

    The weights take 64 bytes for each of `2**table_bits` rows, and up to `head_words` words of at
    most `head_word_bytes` are predicted individually. Every training document is seen once. In each
    epoch, a task trains on about `task_tokens` tokens, or on one input split if that is larger.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    table_bits: int = 18
    head_words: int = 2**18
    head_word_bytes: int = 64
    task_tokens: int = 2**22
    learning_rate: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    `counts` holds every training `token` with its `count`, and `head` lists the most frequent.
    `classes` covers the words in `head`, followed by one placeholder for all other words.
    """

    settings: LanguageModelConfig
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    head: pa.Array
    head_counts: np.ndarray
    classes: tuple[np.ndarray, np.ndarray]
    weights: np.ndarray


def _rare_count(train_tokens: int, head_counts: np.ndarray) -> int:
    return train_tokens - int(head_counts.sum()) + 1


def train_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train on all rows of `docs`. If it is empty, every token is OOV and has probability 1."""
    texts = select_texts(docs)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token binary, count long"
    )
    counts = stage(aggregate(partial_counts, ["token"], "sum(count) AS count"))
    num_tokens, num_distinct = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()

    eligible = counts.filter(f"count > 1 AND length(token) <= {config.head_word_bytes}")
    most_frequent = collect_most_frequent(eligible, config.head_words)
    head = most_frequent["token"].cast(pa.large_binary()).combine_chunks()
    head_counts = most_frequent["count"].to_numpy()
    classes = build_classes(
        np.append(head_counts, _rare_count(num_tokens, head_counts))
    )

    sc = docs.sparkSession.sparkContext
    weights = np.zeros((2**config.table_bits, NUM_CLASSES), np.float32)
    # In single precision, the usage count of a frequent row would saturate at 2**24.
    usage = np.zeros(len(weights), np.float64)
    with scratch_scope():
        for epoch_texts, num_tasks in _split_into_epochs(
            texts, num_tokens / config.task_tokens
        ):
            broadcast_state = sc.broadcast((head, classes, weights, usage))
            delta, epoch_usage = _aggregate_weight_updates(
                epoch_texts, num_tasks, broadcast_state, config
            )
            broadcast_state.destroy()
            weights, usage = weights + delta, usage + epoch_usage
    return LanguageModel(
        config, counts, num_tokens, num_distinct, head, head_counts, classes, weights
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two scores per row.

    `score` is the model's log10 probability of the text. `base_score` is the same for a baseline
    unigram model with add-0.5 smoothing over all known tokens and one OOV token. An empty text
    consists of just the end token.
    """
    features = model.settings.features
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.head, model.head_counts, model.classes, model.weights)
    )

    def score_head(batches: Batches) -> Batches:
        head, head_counts, classes, weights = broadcast_model.value
        maxent = Maxent(features, *classes, weights)
        vocabulary = _HeadVocabulary(head)
        log_counts = np.append(np.log10(head_counts + 0.5), 0)
        for batch in slice_batches(batches):
            unique_tokens, token_indices, offsets = _tokenize_batch(batch["text"])
            encoded = vocabulary.number(unique_tokens, token_indices, offsets)
            is_rare = encoded.words == len(head)
            rare_offsets = sizes_to_offsets(is_rare)[offsets].astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_rare": np.diff(rare_offsets),
                "base_score": np.add.reduceat(log_counts[encoded.words], offsets[:-1]),
                "score": np.add.reduceat(
                    maxent.log10_probabilities(encoded), offsets[:-1]
                ),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, unique_tokens.take(token_indices[is_rare])
                ),
            }
            yield pa.record_batch(columns)

    scored = select_texts(docs).mapInArrow(
        score_head,
        "doc_id long, n_tokens long, n_rare int, base_score double, score double, "
        "rare array<binary>",
    )
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))

    rare_tokens = scored.selectExpr("row", "explode(rare) AS token")
    corrections = aggregate(
        lookup_join(rare_tokens, model.counts, ["token"], spread_by="row", how="inner"),
        ["row"],
        "count(*) AS known",
        "sum(log10(2 * count + 1)) AS base_gain",
        "sum(log10(count)) AS gain",
    )
    # Score all rare tokens as OOV first, then add a correction for those matched by the join.
    smoothed_total = model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    rare_count = _rare_count(model.train_tokens, model.head_counts)
    base_adjustment_sql = f"n_rare * log10(0.5D) - n_tokens * log10({smoothed_total}D)"
    return (
        scored.join(corrections, "row", "left")
        .fillna(0, ["known", "base_gain", "gain"])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_rare + known AS n_known",
            f"base_score + {base_adjustment_sql} + base_gain AS base_score",
            f"score - n_rare * log10({rare_count}) + gain AS score",
        )
    )


def _tokenize_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the unique tokens, the token index at each position, and the offsets of the texts."""
    words = split_words(pc.ascii_lower(texts))
    unique_words, word_indices = words.distinct()
    token_indices = np.insert(word_indices, words.bounds[1:], len(unique_words))
    return (
        pa.concat_arrays([unique_words, _END_TOKEN]),
        token_indices,
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unique_tokens, token_indices, _ = _tokenize_batch(batch["text"])
        # Arrow groups by binary (32-bit offsets) much faster than by large_binary.
        return pa.record_batch(
            {
                "token": unique_tokens.cast(pa.binary()),
                "count": np.bincount(token_indices),
            }
        )

    return preaggregate(map(count_batch, slice_batches(batches)), ["token"])


class _HeadVocabulary:
    """Encodes tokens as their index in `head`. All other tokens share the ID `len(head)`.

    Every token is hashed anyway, so lookups search by hash and then check for equality.
    """

    def __init__(self, head: pa.Array):
        hashes = _hash_tokens(head)
        self._head, self._order = head, np.argsort(hashes)
        self._sorted = hashes[self._order]

    def number(
        self, unique_tokens: pa.Array, token_indices: np.ndarray, offsets: np.ndarray
    ) -> TokenizedTexts:
        hashes = _hash_tokens(unique_tokens)
        word_ids = np.full(len(unique_tokens), len(self._head))
        if len(self._head):
            hash_order = np.argsort(hashes)
            candidate_ids = self._order[
                np.searchsorted(self._sorted[:-1], hashes[hash_order])
            ]
            is_match = np.asarray(
                pc.equal(self._head.take(candidate_ids), unique_tokens.take(hash_order))
            )
            word_ids[hash_order[is_match]] = candidate_ids[is_match]
        return TokenizedTexts(
            word_ids.take(token_indices), hashes.take(token_indices), offsets
        )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, np.asarray(tokens)), np.uint64, len(tokens)
    )


def _split_into_epochs(
    texts: DataFrame, num_tasks: float, depth: int = 0
) -> Iterator[tuple[DataFrame, int]]:
    """Split `num_tasks` tasks' worth of texts into growing epochs, each with its task count.

    The rows for all earlier epochs are staged separately to avoid a full corpus scan per epoch.
    """
    if num_tasks > _INITIAL_TASKS:
        in_earlier_epoch = F.expr(
            f"pmod(xxhash64({depth}, doc_id), {_EPOCH_GROWTH_FACTOR}) = 0"
        )
        yield from _split_into_epochs(
            stage(texts.filter(in_earlier_epoch)),
            num_tasks / _EPOCH_GROWTH_FACTOR,
            depth + 1,
        )
        texts = texts.filter(~in_earlier_epoch)
        num_tasks = num_tasks - num_tasks / _EPOCH_GROWTH_FACTOR
    yield texts.select("text"), max(math.ceil(num_tasks), 1)


def _aggregate_weight_updates(
    epoch_texts: DataFrame,
    num_tasks: int,
    broadcast_state: Broadcast,
    config: LanguageModelConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Train one epoch and return each weight row's delta and usage count, merged across tasks.

    A delta is a sum of gradients divided by a curvature that grows with the row's usage. Merging
    adds up the gradient sums and divides by the curvature of the combined usage. As a result,
    deltas for a rare row add up, as they would in a single task, while deltas for a frequent row
    are averaged.
    """
    table_rows = 2**config.table_bits
    block_rows = min(_BLOCK_ROWS, table_rows)
    update_dtype = np.dtype(
        [("uses", "<f4", block_rows), ("change", "<f2", (block_rows, NUM_CLASSES))]
    )

    def serialize_updates(
        block_ids: np.ndarray, usage: np.ndarray, delta: np.ndarray
    ) -> pa.RecordBatch:
        updates = np.empty(len(block_ids), update_dtype)
        updates["uses"], updates["change"] = usage, delta.reshape(
            -1, block_rows, NUM_CLASSES
        )
        serialized = from_bytes(
            updates.view(np.uint8),
            np.arange(len(block_ids) + 1) * update_dtype.itemsize,
        )
        return pa.record_batch({"block": block_ids, "update": serialized})

    def deserialize_updates(batch: pa.RecordBatch) -> zip:
        return zip(
            batch["block"].to_pylist(),
            to_bytes(batch["update"])[0].view(update_dtype),
            strict=True,
        )

    def train_partition(batches: Batches) -> Batches:
        head, classes, weights, previous_usage = broadcast_state.value
        maxent = Maxent(config.features, *classes, weights)
        vocabulary = _HeadVocabulary(head)
        # An unpickled array has its own dtype instance, which forces `add.at` onto its slow path.
        usage = previous_usage.astype(np.float64)
        for batch in slice_batches(batches):
            encoded = vocabulary.number(*_tokenize_batch(batch["text"]))
            maxent.learn(encoded, usage, config.learning_rate)
        usage = (usage - previous_usage).reshape(-1, block_rows)
        update_batch = serialize_updates(
            np.arange(len(usage)), usage, maxent.weights - weights
        )
        yield update_batch.filter(usage.any(axis=1))

    def merge_updates(batches: Batches) -> Batches:
        previous_usage = broadcast_state.value[-1].reshape(-1, block_rows)

        def estimate_curvature(block_id: int, usage: np.ndarray) -> np.ndarray:
            initial_curvature = (
                1 / config.learning_rate + previous_usage[block_id] / NUM_CLASSES
            )
            return (initial_curvature + _CURVATURE * usage)[:, None]

        block_totals: dict[int, tuple] = {}
        for block_id, (usage, delta) in (
            row for batch in batches for row in deserialize_updates(batch)
        ):
            total_usage, gradient = block_totals.get(
                block_id, (np.zeros(block_rows), 0)
            )
            block_totals[block_id] = (
                total_usage + usage,
                gradient + estimate_curvature(block_id, usage) * delta,
            )
        for block_id, (usage, gradient) in block_totals.items():
            yield serialize_updates(
                np.array([block_id]),
                usage,
                gradient / estimate_curvature(block_id, usage),
            )

    schema = "block long, update binary"
    partial_updates = epoch_texts.coalesce(num_tasks).mapInArrow(
        train_partition, schema
    )
    if num_tasks > _POOLED_AT_ONCE:
        salt = F.spark_partition_id() % math.isqrt(num_tasks)
        partial_updates = partial_updates.repartition("block", salt).mapInArrow(
            merge_updates, schema
        )
    merged_updates = partial_updates.repartition("block").mapInArrow(
        merge_updates, schema
    )
    table = np.zeros(table_rows // block_rows, update_dtype)
    for batch in merged_updates.toArrow().to_batches():
        for block_id, block_update in deserialize_updates(batch):
            table[block_id] = block_update
    return table["change"].reshape(-1, NUM_CLASSES), table["uses"].reshape(-1)
