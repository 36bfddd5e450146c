"""Schema drift detection that distinguishes renamed columns from new ones in a download.

When a header is renamed, the expected column loads as null and gold silently loses its data. The
values are still in `other_columns`, so the rename can be detected and the column restored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.operators.downloads import cells
from license_atlas.operators.groups import aggregate, union_by_name
from license_atlas.operators.joins import lookup_join
from license_atlas.profiles import FeedLayout
from license_atlas.sources.scratch import stage

_COLUMN_KEY = ["file_id", "column_name"]


def detect_unknown_columns(
    records: DataFrame, layout: FeedLayout, min_overlap: float = 0.5
) -> DataFrame:
    """Report each file's non-empty unknown columns, with a `cells` count and any inferred rename.

    `renamed_from` is a known column that is empty throughout the file. `evidence` is `name` if the
    two names match, ignoring case and non-alphanumeric characters. Otherwise it is `values` if
    `familiar_values / different_values`, the fraction of distinct values that other files have in
    the known column, is at least `min_overlap`.

    Candidates are ranked with name matches first, then by most overlapping values, then
    alphabetically. If several unknown columns match the same known column, only the top-ranked
    match is kept. New columns have nulls in the match fields.
    """
    value_counts = stage(
        aggregate(
            cells(records, layout, ["file_id"]),
            [*_COLUMN_KEY, "value"],
            "count(*) AS cells",
        )
    )
    is_known = F.col("column_name").isin(*layout.header_names)
    known = value_counts.filter(is_known)
    unknown = value_counts.filter(~is_known)

    columns_by_value = aggregate(known, ["value"], "collect_set(column_name) AS homes")
    value_matches = lookup_join(
        unknown, columns_by_value, ["value"], spread_by="file_id", how="inner"
    ).selectExpr(*_COLUMN_KEY, "explode(homes) AS renamed_from", "1 AS familiar")
    column_stats = aggregate(
        unknown, _COLUMN_KEY, "sum(cells) AS cells", "count(*) AS different_values"
    )
    known_header = F.explode(F.lit(list(layout.header_names))).alias("renamed_from")
    column_pairs = aggregate(
        union_by_name(
            [
                value_matches,
                column_stats.select(*_COLUMN_KEY, known_header, "different_values"),
            ]
        ),
        [*_COLUMN_KEY, "renamed_from"],
        "count(familiar) AS familiar_values",
        "max(different_values) AS different_values",
    )

    normalize_header = "regexp_replace(upper({}), '[^A-Z0-9]', '')".format
    evidence_expr = f"""CASE WHEN {normalize_header("column_name")} = {normalize_header("renamed_from")} THEN 'name'
        WHEN familiar_values >= {min_overlap}D * different_values THEN 'values' END AS evidence"""
    populated_columns = known.selectExpr(
        "file_id", "column_name AS renamed_from"
    ).distinct()
    candidates = (
        column_pairs.selectExpr(
            *_COLUMN_KEY, "renamed_from", evidence_expr, "familiar_values"
        )
        .filter("evidence IS NOT NULL")
        .join(populated_columns, ["file_id", "renamed_from"], "left_anti")
    )
    # Each window partition is bounded by the number of columns in one header.
    rank_order = ["evidence", F.desc("familiar_values"), "renamed_from", "column_name"]
    for partition_key in ("column_name", "renamed_from"):
        rank = F.row_number().over(
            Window.partitionBy("file_id", partition_key).orderBy(*rank_order)
        )
        candidates = candidates.withColumn("rank", rank).filter("rank = 1").drop("rank")
    return column_stats.join(candidates, _COLUMN_KEY, "left")


def undo_renames(records: DataFrame, layout: FeedLayout) -> DataFrame:
    """Backfill known columns from the renamed columns found by `detect_unknown_columns`."""
    renamed = detect_unknown_columns(records, layout).filter("renamed_from IS NOT NULL")
    rename_map_expr = (
        "map_from_entries(collect_list(struct(renamed_from, column_name))) AS new_names"
    )
    renames_by_file = stage(aggregate(renamed, ["file_id"], rename_map_expr))
    restored_columns = {
        column: F.coalesce(column, F.col("other_columns")[F.col("new_names")[header]])
        for column, header in zip(layout.columns, layout.header_names, strict=True)
    }
    joined = lookup_join(
        records, renames_by_file, ["file_id"], spread_by=", ".join(layout.columns)
    )
    return joined.withColumns(restored_columns).select(*records.columns)
