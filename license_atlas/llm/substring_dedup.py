"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

1. A first pass finds the frequent words, which get short codes, and the hot (skewed) minimisers.
2. Windows are packed into super-k-mers and bucketed by minimiser. Windows with a hot minimiser are
   instead deduplicated within each task and bucketed individually by their own hash.
3. Each bucket sorts its windows and emits the runs of those that occur exactly *once*. This avoids
   shuffling a result back to every occurrence of a frequent window.
4. The gaps between a document's runs are its duplicate windows. Texts are shuffled only at this step.

The first pass affects only how windows are encoded and partitioned. The result is always exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.llm.batches import (
    Batches,
    iter_byte_spans,
    from_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    slice_batches,
    to_bytes,
    rebatch_by_key,
)
from license_atlas.llm.corpus import select_texts
from license_atlas.llm.counting import preaggregate, collect_most_frequent
from license_atlas.llm.id_filter import build_id_filter
from license_atlas.llm.super_kmers import find_windows, find_unique_windows, pack_words
from license_atlas.llm.words import Vocabulary, split_words
from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import release, stage

MINIMISER_WORDS = 6
HOT_MINIMISER_WINDOWS = 2**15

# Size limits for the two broadcast lists, at most about 10 MB each.
_CODEBOOK_WORDS, _CODEBOOK_WORD_BYTES = 2**18, 32
_MAX_HOT_MINIMISERS = 2**20

_MAX_BUFFER_BYTES = 2**25
_BUFFER_ENTRY_BYTES = 256

# `variant` is a hash of the text that distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_SHUFFLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "packed": pa.large_binary(),
        "doc_id": pa.int64(),
        "variant": pa.int32(),
        "start": pa.int32(),
    }
)
# Marks a window duplicated within a task. It is emitted only so other copies count as duplicates.
_SENTINEL_POSITION = (0, 0, -1)


def remove_repeats(
    docs: DataFrame, window: int = 35, hot_threshold: int = HOT_MINIMISER_WINDOWS
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once.

    Words are compared without normalization, and duplicates may be in the same document. All
    occurrences are removed, so duplicate rows become empty; a text shorter than `window` words
    keeps all its words.

    Returns each row's `doc_id`, `n_words`, `n_removed`, `removed_spans` as half-open word index
    ranges from `start` to `stop`, and `kept_text`: the remaining words, joined by single spaces.
    """
    texts = select_texts(docs).withColumn("variant", F.hash("text"))
    spans = stage(
        _find_duplicate_spans(_find_unique_runs(texts, window, hot_threshold), window)
    )
    may_have_spans = build_id_filter(spans)
    joined = texts.filter(may_have_spans).join(spans, _DOCUMENT_KEY, "left")
    all_texts = joined.unionByName(
        texts.filter(~may_have_spans), allowMissingColumns=True
    )
    return all_texts.mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long, "
        "removed_spans array<struct<start: int, stop: int>>, kept_text string",
    )


def _find_unique_runs(texts: DataFrame, window: int, hot_threshold: int) -> DataFrame:
    """Return runs of unique windows, plus an empty run after each document's last window."""
    minimiser_words = min(MINIMISER_WORDS, window)
    sc = texts.sparkSession.sparkContext
    routing_bc = sc.broadcast(
        _find_frequent_words_and_minimisers(
            texts, window, minimiser_words, hot_threshold
        )
    )

    def encode_windows(batches: Batches) -> Batches:
        return _ShuffleEncoder(window, minimiser_words, *routing_bc.value).ship(batches)

    def emit_unique_runs(batches: Batches) -> Batches:
        for batch in rebatch_by_key(slice_batches(batches, "packed"), "bucket"):
            row_indices, positions = find_unique_windows(batch["packed"], window)
            runs = run_bounds(row_indices, positions - np.arange(len(positions)))
            end_markers = np.flatnonzero(
                pc.binary_length(batch["packed"]).to_numpy() == 0
            )
            run_rows = batch.drop_columns("packed").take(
                np.append(row_indices[runs[:-1]], end_markers)
            )
            start = run_rows["start"].to_numpy() + np.pad(
                positions[runs[:-1]], (0, len(end_markers))
            )
            stop = start + np.pad(np.diff(runs), (0, len(end_markers)))
            bounds = {"start": start.astype(np.int32), "stop": stop.astype(np.int32)}
            yield pa.record_batch(
                {name: run_rows[name] for name in _DOCUMENT_KEY} | bounds
            ).filter(start >= 0)

    return (
        texts.mapInArrow(
            encode_windows,
            "bucket int, packed binary, doc_id long, variant int, start int",
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(emit_unique_runs, "doc_id long, variant int, start int, stop int")
    )


def _find_frequent_words_and_minimisers(
    texts: DataFrame, window: int, minimiser_words: int, hot_threshold: int
) -> tuple[pa.Array, pa.Array]:
    """Return the most frequent words and hot minimisers, counting only those that recur in a task."""

    def count_occurrences(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            windows = find_windows(batch["text"], window, minimiser_words)
            word_counts = np.bincount(windows.word)
            fits_codebook = (
                pc.binary_length(windows.distinct).to_numpy() <= _CODEBOOK_WORD_BYTES
            )
            columns = {
                "word": windows.distinct,
                "minimiser": np.zeros_like(word_counts),
                "count": word_counts,
            }
            yield pa.record_batch(columns).filter(fits_codebook)

            runs = run_bounds(windows.minimiser)
            null_words = pa.nulls(len(runs) - 1, pa.large_binary())
            run_minimisers = windows.minimiser[runs[:-1]]
            yield pa.record_batch(
                {
                    "word": null_words,
                    "minimiser": run_minimisers,
                    "count": np.diff(runs),
                }
            )

    def count_recurring(batches: Batches) -> Batches:
        for batch in preaggregate(count_occurrences(batches), ["word", "minimiser"]):
            repeat_threshold = pc.if_else(batch["word"].is_valid(), 1, window)
            yield batch.filter(pc.greater(batch["count"], repeat_threshold))

    partial_counts = texts.select("text").mapInArrow(
        count_recurring, "word binary, minimiser long, count long"
    )
    counts = stage(
        aggregate(partial_counts, ["word", "minimiser"], "sum(count) AS count")
    )
    frequent_words = collect_most_frequent(
        counts.filter("word IS NOT NULL"), _CODEBOOK_WORDS
    )["word"]
    hot_counts = counts.filter(f"word IS NULL AND count > {hot_threshold}")
    hot_minimisers = collect_most_frequent(hot_counts, _MAX_HOT_MINIMISERS)["minimiser"]
    release(counts)
    return (
        frequent_words.cast(pa.large_binary()).combine_chunks(),
        hot_minimisers.combine_chunks(),
    )


class _ShuffleEncoder:
    """Encodes one task's texts as bucketed rows for the shuffle."""

    def __init__(
        self,
        window: int,
        minimiser_words: int,
        codebook: pa.Array,
        hot_minimisers: pa.Array,
    ):
        self._window = window
        self._phrase = minimiser_words
        self._codebook = Vocabulary(codebook)
        self._crowded = np.sort(hot_minimisers)
        self._held: dict[bytes, tuple[int, int, int]] = {}
        self._held_bytes = 0

    def ship(self, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield from self._ship_texts(batch)
        yield from self._ship_held()

    def _ship_texts(self, batch: pa.RecordBatch) -> Batches:
        windows = find_windows(batch["text"], self._window, self._phrase)
        data, offsets = pack_words(windows, self._codebook)
        doc_id, variant = (batch[name].to_numpy() for name in _DOCUMENT_KEY)

        def iter_packed(first: np.ndarray, last: np.ndarray) -> Iterator[bytes]:
            stops = offsets[windows.first[last] + self._window]
            return iter_byte_spans(data, offsets[windows.first[first]], stops)

        def get_positions(indices: np.ndarray) -> list[np.ndarray]:
            return [
                doc_id[windows.text[indices]],
                variant[windows.text[indices]],
                windows.start[indices],
            ]

        runs = run_bounds(windows.text, windows.minimiser)
        run_minimisers = windows.minimiser[runs[:-1]]
        hot_minimisers = self._crowded
        is_hot = hot_minimisers.searchsorted(
            run_minimisers
        ) < hot_minimisers.searchsorted(run_minimisers, "right")
        first = runs[:-1][~is_hot]
        last = runs[1:][~is_hot] - 1
        yield _build_shuffle_batch(
            windows.minimiser[first],
            list(iter_packed(first, last)),
            *get_positions(first),
        )

        # Emit an empty string as an end-of-document marker so that trailing gaps are detected.
        nonempty = np.flatnonzero(windows.per_text)
        end_positions = doc_id[nonempty], variant[nonempty], windows.per_text[nonempty]
        yield _build_shuffle_batch(
            doc_id[nonempty] ^ variant[nonempty], [b""] * len(nonempty), *end_positions
        )

        hot_indices = concat_ranges(runs[:-1][is_hot], np.diff(runs)[is_hot])
        hot_positions = zip(
            *(column.data for column in get_positions(hot_indices)), strict=True
        )
        for packed, position in zip(
            iter_packed(hot_indices, hot_indices), hot_positions, strict=True
        ):
            if packed in self._held:
                self._held[packed] = _SENTINEL_POSITION
                continue
            self._held[packed] = position
            self._held_bytes += len(packed) + _BUFFER_ENTRY_BYTES
            if self._held_bytes > _MAX_BUFFER_BYTES:
                yield from self._ship_held()

    def _ship_held(self) -> Batches:
        if self._held:
            buckets = np.fromiter(map(xxhash.xxh32_intdigest, self._held), np.int64)
            yield _build_shuffle_batch(
                buckets, list(self._held), *np.array(list(self._held.values())).T
            )
        self._held, self._held_bytes = {}, 0


def _build_shuffle_batch(
    hashes: np.ndarray, packed: list[bytes], *position_columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [hashes.astype(np.int32), packed, *position_columns], schema=_SHUFFLE_SCHEMA
    )


def _find_duplicate_spans(runs: DataFrame, window: int) -> DataFrame:
    """Convert gaps between unique runs into merged word spans, one row per affected document."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    gaps = runs.select(
        *_DOCUMENT_KEY,
        F.lag("stop", 1, 0).over(window_spec).alias("gap_start"),
        F.col("start").alias("gap_stop"),
    ).filter("gap_stop > gap_start")
    word_spans = gaps.selectExpr(
        *_DOCUMENT_KEY, "gap_start AS start", f"gap_stop + {window - 1} AS stop"
    )
    starts_new_span = F.col("start") > F.lag("stop", 1, -1).over(window_spec)
    with_span_ids = word_spans.withColumn(
        "span", F.count_if(starts_new_span).over(window_spec)
    )
    merged = aggregate(
        with_span_ids,
        [*_DOCUMENT_KEY, "span"],
        "min(start) AS start",
        "max(stop) AS stop",
    )
    spans_agg = "sort_array(collect_list(struct(start, stop))) AS removed_spans"
    return aggregate(merged, _DOCUMENT_KEY, spans_agg)


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        spans = batch["removed_spans"].fill_null([])
        start, stop = (column.to_numpy() for column in spans.flatten().flatten())
        text_start = np.repeat(words.bounds[:-1], spans.value_lengths())
        keep_mask = np.ones(words.bounds[-1], bool)
        keep_mask[concat_ranges(text_start + start, stop - start)] = False

        data, offsets = to_bytes(words.to_arrow().filter(keep_mask))
        kept_bounds = sizes_to_offsets(keep_mask)[words.bounds]
        kept_text = from_bytes(data, offsets[kept_bounds]).cast(pa.large_string())
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.per_text,
            "n_removed": words.per_text - np.diff(kept_bounds),
            "removed_spans": spans,
            "kept_text": pc.ascii_rtrim(kept_text, " "),
        }
        yield pa.record_batch(columns)
