"""Frequency counts for words and other high-cardinality keys."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.llm.batches import Batches

_MAX_BUFFERED_ROWS = 2**19


def preaggregate(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Batches:
    """Sum the non-key columns by `keys` before a shuffle, using bounded memory.

    This is a partial aggregation, so a key may appear more than once in the output.
    """

    def sum_by_key(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffered)
        value_columns = [name for name in table.column_names if name not in keys]
        summed = table.group_by(keys, use_threads=False).aggregate(
            [(name, "sum") for name in value_columns]
        )
        renamed = summed.rename_columns({f"{name}_sum": name for name in value_columns})
        return renamed.select(table.column_names).to_batches()

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _MAX_BUFFERED_ROWS:
            yield from sum_by_key(buffered)
            buffered = []
    if buffered:
        yield from sum_by_key(buffered)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` rows with the highest `count`, in descending order.

    If a group of tied rows would exceed the limit, the whole group is excluded.
    """
    top_rows = counts.filter(
        F.col("count") > find_count_threshold(counts, limit)
    ).toArrow()
    tiebreakers = [(name, "ascending") for name in counts.columns if name != "count"]
    return top_rows.sort_by([("count", "descending"), *tiebreakers])


def find_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the lowest threshold such that at most `limit` rows have a `count` above it.

    Uses a histogram of the counts to avoid a global sort. The histogram has fewer than
    `sqrt(2 * sum(count))` rows.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("rows")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        histogram["rows"].to_numpy().cumsum() > limit
    ]
    return int(excluded_counts.max(initial=0))
