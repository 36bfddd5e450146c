"""Exact token counts from a histogram of encoded lengths.

Documents are encoded once and pre-aggregated by length within each task. A corpus of T tokens
has fewer than sqrt(2 T) distinct lengths, and all downstream queries run on that histogram.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.llm.batches import Batches
from license_atlas.llm.counting import preaggregate
from license_atlas.llm.encoding import EncodedBatches, map_encoded
from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import stage

# Suffix sums are computed within length buckets of this width. A text has under 2**31 bytes, so the
# unpartitioned window across buckets has at most 2**15 rows.
_LENGTH_BUCKET_WIDTH = 2**16


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct encoded `length`. Null and empty texts have length 0.

    - `documents`: the number of documents of that length.
    - `documents_at_least`, `tokens_at_least`: document and token counts at that length or above.
    - `total_documents`, `total_tokens`: document and token counts for the whole corpus.
    - `quantile`: the fraction of documents of that length or less.
    - `truncated_tokens`: the tokens that remain if all documents are truncated to that length.
    """

    def count_lengths(encoded: EncodedBatches) -> Batches:
        histograms = (np.unique_counts(np.diff(offsets)) for _, _, offsets in encoded)
        batches = (
            pa.record_batch(list(hist), names=["length", "documents"])
            for hist in histograms
        )
        return preaggregate(batches, ["length"])

    partial_counts = map_encoded(
        docs, tokenizer_path, count_lengths, "length long, documents long"
    )
    return with_suffix_sums(
        stage(aggregate(partial_counts, ["length"], "sum(documents) AS documents"))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add the cumulative columns of `length_histogram` to counts of `documents` per `length`."""
    bucketed = counts.selectExpr(
        "*",
        "length * documents AS tokens",
        f"length div {_LENGTH_BUCKET_WIDTH} AS band",
    )
    bucket_totals = aggregate(
        bucketed, ["band"], "sum(documents) AS documents", "sum(tokens) AS tokens"
    )
    running_window = Window.orderBy(F.desc("band"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_window = Window.partitionBy("band").orderBy(F.desc("length"))
    metric_columns = ("documents", "tokens")

    bucket_offsets = bucket_totals.select(
        "band",
        *[
            (F.sum(c).over(running_window) - F.col(c)).alias(f"{c}_above")
            for c in metric_columns
        ],
        *[F.sum(c).over(total_window).alias(f"total_{c}") for c in metric_columns],
    )
    suffix_sums = {
        f"{c}_at_least": F.sum(c).over(bucket_window) + F.col(f"{c}_above")
        for c in metric_columns
    }
    return (
        bucketed.join(F.broadcast(bucket_offsets), "band")
        .withColumns(suffix_sums)
        .selectExpr(
            "length",
            "documents",
            *suffix_sums,
            "total_documents",
            "total_tokens",
            "(total_documents - documents_at_least + documents) / total_documents AS quantile",
            "total_tokens - tokens_at_least + length * documents_at_least AS truncated_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Return the smallest `length` whose cumulative fraction of documents reaches each `level`."""
    with_levels = histogram.withColumn(
        "level", F.explode(F.lit([float(level) for level in levels]))
    )
    return aggregate(
        with_levels.filter("quantile >= level"), ["level"], "min(length) AS length"
    )


def truncation_report(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count the documents that exceed each `context_limit` and the tokens left after truncation."""
    limits = F.lit(list(context_limits)).cast("array<long>")
    over_limit_filter = "FILTER (WHERE length > context_limit)"
    return aggregate(
        histogram.withColumn("context_limit", F.explode(limits)),
        ["context_limit", "total_tokens"],
        f"coalesce(max(documents_at_least) {over_limit_filter}, 0) AS cut_documents",
        f"coalesce(max(tokens_at_least) {over_limit_filter}, 0) AS their_tokens",
    ).selectExpr(
        "context_limit",
        "cut_documents",
        "total_tokens - their_tokens + context_limit * cut_documents AS truncated_tokens",
    )
