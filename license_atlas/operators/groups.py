"""Per-group aggregation and row selection. Map-side reduction keeps skewed groups cheap."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TOP_N_BUCKETS = 256


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `keys` and evaluate SQL aggregate expressions, such as `count(*) AS records`."""
    return df.groupBy(*keys).agg(*[F.expr(expr) for expr in agg_exprs])


def sum_exprs(columns: Iterable[str]) -> list[str]:
    """Build SQL expressions that sum each column, keeping its name and treating nulls as 0."""
    return [f"coalesce(sum({name}), 0) AS {name}" for name in columns]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the row with the lowest `order_by` per key, plus any aggregates over its group."""
    return _select_row_per_key("min", df, keys, order_by, agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the row with the highest `order_by` per key, plus any aggregates over its group."""
    return _select_row_per_key("max", df, keys, order_by, agg_exprs)


def _select_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: Sequence[str],
) -> DataFrame:
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    row_expr = f"{agg_func}(struct({', '.join(fields)})) AS _chosen"
    return (
        aggregate(df, keys, row_expr, *agg_exprs)
        .selectExpr("*", "_chosen.*")
        .drop("_chosen")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key with a 1-based `rank`.

    Each task's top rows are first ranked within a fixed number of buckets, so the final ranking
    processes a bounded number of rows per key regardless of the task count.
    """

    def filter_top_n(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("rank", rank).filter(F.col("rank") <= n)

    bucketed = df.withColumn("_heat", F.spark_partition_id() % _TOP_N_BUCKETS)
    return filter_top_n(filter_top_n(bucketed, [*keys, "_heat"]), keys).drop("_heat")
