"""Skew-tolerant row numbers, lags, running sums and medians within groups.

A window function sends an entire group to one task. This module instead range-partitions rows by
the group and sort keys, which splits a large group across consecutive partitions. Windows run
within each partition, and a small offset table corrects the groups that span partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.operators.groups import aggregate
from license_atlas.sources.scratch import stage


def with_group_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`.

    If `carry` is given, also add `previous`: a struct of those columns from the preceding row, or
    null for the first row. For each column in `running`, add its inclusive running sum as
    `running_<name>`. Keys must be non-null, and `order_by` must be unique within a group. If `keys`
    is empty, all rows form one group.
    """
    # Range boundaries are sampled, so materialize the result to keep partition assignments stable.
    partitioned = df.repartitionByRange(*keys, *order_by)
    staged = stage(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice", "0 AS _all")
    )
    boundary_rows = _get_boundary_groups(staged, keys) if keys else staged
    keys = keys or ["_all"]
    lag_value = F.struct(*carry) if carry else F.lit(0)
    partition_keys = [*keys, "_slice"]

    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_slice")
    sum_offsets = {
        f"_before_{name}": F.sum(name).over(offset_window) - F.col(name)
        for name in running
    }
    offsets = (
        boundary_rows.groupBy(*partition_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.max_by(lag_value, F.struct(*order_by)).alias("_last"),
            *[F.sum(name).alias(name) for name in running],
        )
        .withColumns(
            {
                "_before": F.sum("_rows").over(offset_window) - F.col("_rows"),
                "_total": F.sum("_rows").over(group_window),
                "_carried": F.lag("_last").over(offset_window),
                **sum_offsets,
            }
        )
        .filter("_total > _rows")
        .select(*partition_keys, "_before", "_total", "_carried", *sum_offsets)
    )

    partition_window = Window.partitionBy(*partition_keys)
    ordered_window = partition_window.orderBy(*order_by)
    new_columns = {
        "position": F.coalesce("_before", F.lit(0))
        + F.row_number().over(ordered_window)
        - 1,
        "group_size": F.coalesce("_total", F.count("*").over(partition_window)),
    }
    for name in running:
        new_columns[f"running_{name}"] = F.zeroifnull(f"_before_{name}") + F.sum(
            name
        ).over(ordered_window)
    if carry:
        new_columns["previous"] = F.coalesce(
            F.lag(lag_value).over(ordered_window), "_carried"
        )

    # Only a partition's first and last groups can cross a boundary, so the broadcast table has at
    # most two rows per partition.
    joined = staged.join(F.broadcast(offsets), partition_keys, "left")
    return joined.withColumns(new_columns).select(*df.columns, *new_columns)


def _get_boundary_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in each partition's first and last groups.

    The broadcast table has only one row per partition.
    """
    key_expr = f"struct({', '.join(keys)})"
    bounds = aggregate(
        df, ["_slice"], f"min({key_expr}) AS _lowest", f"max({key_expr}) AS _highest"
    )
    return df.join(F.broadcast(bounds), "_slice").filter(
        f"{key_expr} <= _lowest OR {key_expr} >= _highest"
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each of `columns` per key, along with the `group_size`.

    Even-sized groups use the mean of the two middle values. The columns must be non-null.
    """
    # The order of ties is irrelevant; the hash only lets many equal values span several partitions.
    unpivoted = df.select(
        *keys,
        F.xxhash64(*df.columns).alias("tiebreak"),
        F.posexplode(F.array(*columns)).alias("axis", "value"),
    )
    ranked = with_group_position(unpivoted, [*keys, "axis"], ["value", "tiebreak"])
    middle_rows = ranked.filter(
        "position IN ((group_size - 1) div 2, group_size div 2)"
    )
    median_exprs = [
        f"avg(value) FILTER (WHERE axis = {i}) AS {name}"
        for i, name in enumerate(columns)
    ]
    return aggregate(middle_rows, keys, *median_exprs, "max(group_size) AS group_size")
