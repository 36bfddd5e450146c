"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows.

A single pass over the join keys detects hot keys, including null. Each hot key gets salts in
proportion to its row count, and rows are assigned a salt by hashing `spread_by`, the column or
columns that identify a row. Only hot-key rows on the right side are replicated. Join keys must have
the same types on both sides. `how` must be a join type that is evaluated independently per left
row: inner, left, left_semi or left_anti.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import stage

# Maps each hot key's hash to its number of salts.
type Salts = dict[int, int]

# A key is hot when it fills half a shuffle partition, with that share of the rows clamped to
# these bounds. The lower bound also caps the number of hot keys at about a thousand.
_MIN_HOT_SHARE = 0.001
_MAX_HOT_SHARE = 0.02

# Salts are hash-partitioned, so an even distribution needs several salts for each partition's
# worth of a key's rows.
_SALTS_PER_PARTITION = 8

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
_SKETCH_BUCKETS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize `df` so the planner knows its size, unless it can already be broadcast.

    The planner estimates an aggregate to be as large as its input. Materializing it exposes the
    actual size, which can enable a broadcast join and avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else stage(df)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `keys_df` if the keys can be broadcast; otherwise return it unchanged."""
    join_keys = keys_df.select(*on)
    return (
        df.join(join_keys, list(on), "left_semi") if fits_broadcast(join_keys) else df
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one row per key.

    Small lookup tables are left for Spark to broadcast. For larger tables, any hot keys are
    salted.
    """
    return lookup_join_all(df, [(lookup_df, on)], spread_by, how)


def lookup_join_all(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join each (lookup table, join keys) pair to `df`, detecting all hot keys in one pass."""
    large_indices = [
        i for i, (lookup_df, _) in enumerate(lookups) if not fits_broadcast(lookup_df)
    ]
    hot_keys = dict(
        zip(
            large_indices,
            _find_hot_keys(df, [lookups[i][1] for i in large_indices]),
            strict=True,
        )
    )
    for i, (lookup_df, on) in enumerate(lookups):
        df = _join_with_salts(df, lookup_df, on, hot_keys.get(i, {}), spread_by, how)
    return df


def bucketed_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, for a table bucketed by `on` that would lose its partitioning if salted.

    Hot keys use a broadcast join instead. The broadcast stays small because the table has one row
    per key and there are at most about a thousand hot keys.
    """
    hot_keys = {} if fits_broadcast(lookup_df) else _find_hot_keys(df, [on])[0]
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    is_hot = F.expr(_key_hash(on)).isin(*hot_keys)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), list(on), how
    )
    return df.filter(~is_hot).join(lookup_df, list(on), how).union(hot_joined)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join without broadcasting, for inputs whose size the planner cannot estimate."""
    (hot_keys,) = _find_hot_keys(left, [on])
    return _join_with_salts(left, right.hint("merge"), on, hot_keys, spread_by, how)


def frequent_items(df: DataFrame, min_share: float, min_per_pool: int = 1) -> DataFrame:
    """Find each column's values that occur in approximately `min_share` of the rows or more.

    Returns the `column` index, the `item`, its `count` and the `total` row count. Heavy-hitter
    sketches estimate each count to within a fifth of `min_share`, and only the sketches are
    shuffled. Each bucket of tasks omits values it sees fewer than `min_per_pool` times. All
    columns must have the same type.
    """
    top_k = math.ceil(10 / min_share)
    sketches = ", ".join(
        f"filter(approx_top_k({name}, {top_k}, {3 * top_k}), top -> top.count >= {min_per_pool})"
        for name in df.columns
    )
    bucketed = df.selectExpr("*", f"spark_partition_id() % {_SKETCH_BUCKETS} AS _pool")
    entries = (
        aggregate(
            bucketed, ["_pool"], "count(*) AS total", f"array({sketches}) AS columns"
        )
        .selectExpr("sum(total) AS total", "collect_list(columns) AS pools")
        .selectExpr("total", "explode(pools) AS columns")
        .selectExpr("total", "posexplode(columns) AS (column, entries)")
        .selectExpr("total", "column", "inline(entries)")
    )
    merged = aggregate(
        entries, ["column", "item"], "sum(count) AS count", "max(total) AS total"
    )
    return merged.filter(f"count >= total * {min_share}D")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _find_hot_keys(df: DataFrame, join_keys: list[Sequence[str]]) -> list[Salts]:
    if not join_keys:
        return []
    num_partitions = get_shuffle_partitions(df)
    min_share = min(max(0.5 / num_partitions, _MIN_HOT_SHARE), _MAX_HOT_SHARE)
    hashes = df.selectExpr(
        *[f"{_key_hash(on)} AS key{i}" for i, on in enumerate(join_keys)]
    )
    hot_keys: list[Salts] = [{} for _ in join_keys]
    for col_idx, key, count, total in frequent_items(
        hashes, min_share, min_per_pool=2
    ).collect():
        hot_keys[col_idx][key] = math.ceil(
            _SALTS_PER_PARTITION * num_partitions * count / total
        )
    return hot_keys


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_keys: Salts,
    spread_by: str,
    how: str,
) -> DataFrame:
    if not hot_keys:
        return left.join(right, list(on), how)
    is_hot = f"{_key_hash(on)} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    salt_map = f"map({', '.join(f'{key}L, {num_salts}' for key, num_salts in hot_keys.items())})"
    num_salts = f"if({is_hot}, {salt_map}[{_key_hash(on)}], 1)"
    salted = left.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {num_salts})) AS _salt"
    )
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
