"""Exact distance joins that avoid all-pairs comparisons, even for densely clustered points.

A grid join compares all points in neighboring cells, which is quadratic in dense areas. This module
builds a packed R-tree instead: points are sorted along a Z-order curve and grouped into nested
bounding boxes with a fanout of 16 (Kamel and Faloutsos, "On packing R-trees", 1993). A search runs
one equi-join per level. It prunes boxes outside the radius, uses the precomputed aggregates of
boxes fully inside it, and expands only the boxes that cross its boundary.

Query points come from `deduplicate_coordinates`. The indexed points they search must also have
passed through `with_curve_position`. A query point matches only points with the same `by` values.

Distances are chord lengths between unit vectors, which preserve great-circle distance ordering.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.functions.geometry import (
    chord_to_meters,
    meters_to_chord,
    unit_vector,
    z_order,
)
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import (
    fits_broadcast,
    lookup_join,
    get_shuffle_partitions,
)
from license_atlas.operators.ordering import with_group_position
from license_atlas.schemas import POINT
from license_atlas.sources.scratch import create_scratch_folder, stage

_AXES = ["x", "y", "z"]
_FANOUT_BITS = 4

# The square root of 3, with a margin for floating-point error.
_CUBE_DIAGONAL = 1.75

# Chord length differences below this (under a micrometer) are treated as floating-point error.
_TIE_TOLERANCE = 1e-13


def _euclidean_norm_sql(deltas: list[str]) -> str:
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


# Minimum and maximum distance from a query point to a bounding box, and the distance to a sample
# point in that box. All three are equal for a single-point box.
_MIN_BOX_DISTANCE = _euclidean_norm_sql(
    [f"greatest(box.{a}_min - {a}, {a} - box.{a}_max, 0D)" for a in _AXES]
)
_MAX_BOX_DISTANCE = _euclidean_norm_sql(
    [f"greatest({a} - box.{a}_min, box.{a}_max - {a})" for a in _AXES]
)
_SAMPLE_DISTANCE = _euclidean_norm_sql([f"({a} - box.{a}_sample)" for a in _AXES])


def deduplicate_coordinates(
    points: DataFrame, by: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Deduplicate points by coordinates within each group. `spot_id` is the lowest `point_id`."""
    unique_points = aggregate(
        points, [*by, *POINT], "min(point_id) AS spot_id", *agg_exprs
    )
    return unique_points.withColumns({**unit_vector(), "curve": z_order()})


def with_curve_position(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each point's Z-order `position` in its group. Nearby points tend to sort together."""
    return stage(
        with_group_position(points, by, ["curve", "spot_id"]).drop(
            "curve", "group_size"
        )
    )


def with_grid_cells(
    points: DataFrame, by: Sequence[str], radius_m: float, *agg_exprs: str
) -> DataFrame:
    """Assign points to cubic grid cells sized so any two points in a cell are within the radius.

    Adds `cell_id`, the lowest `spot_id` in the cell, and any per-cell aggregates. The `curve` sort
    key is adjusted to keep each cell contiguous, so few bounding boxes span multiple cells.
    """
    cell_size = meters_to_chord(radius_m) / _CUBE_DIAGONAL
    cell_keys = [*by, "cube"]
    binned = points.withColumn(
        "cube", F.struct(*[F.floor(F.col(a) / cell_size).alias(a) for a in _AXES])
    )
    cells = aggregate(
        binned, cell_keys, "min(spot_id) AS cell_id", "min(curve) AS entry", *agg_exprs
    )
    return (
        lookup_join(binned, cells, cell_keys, spread_by="spot_id")
        .withColumn("curve", F.struct("entry", "curve"))
        .drop("cube", "entry")
    )


def find_boxes_within_radius(
    query_points: DataFrame,
    indexed_points: DataFrame,
    by: Sequence[str],
    radius_m: float,
    agg_exprs: Sequence[str],
    wanted: str = "true",
    whole: str = "true",
) -> DataFrame:
    """For each query point, find boxes that cover every point within the radius exactly once.

    Returns the query point's columns and a `box` struct with `agg_exprs`, SQL aggregates over the
    box's points. Two SQL predicates on the query point and box control the search: boxes that fail
    `wanted` are pruned, and boxes that fail `whole` are expanded even if fully within the radius.
    `whole` must always be true for a single-point box.
    """
    radius_sql = f"{meters_to_chord(radius_m)!r}D"
    # Query points in dense areas are the most expensive, so repartition by id to avoid skew.
    query_points = query_points.drop("position").repartition(
        get_shuffle_partitions(query_points), "spot_id"
    )
    candidates = query_points.selectExpr("*", "0L AS parent")
    for level in _build_box_hierarchy(indexed_points, by, agg_exprs):
        # An already accepted box has a null `parent` join key and passes through unchanged.
        boxes_expr = (
            "coalesce(boxes, array(box))" if "box" in candidates.columns else "boxes"
        )
        candidates = (
            _expand_boxes(candidates, level, by)
            .selectExpr(*query_points.columns, f"explode({boxes_expr}) AS box")
            .filter(f"({wanted}) AND {_MIN_BOX_DISTANCE} <= {radius_sql}")
            .selectExpr(
                "*",
                f"if(({whole}) AND {_MAX_BOX_DISTANCE} <= {radius_sql}, NULL, box.node) AS parent",
            )
        )
    return candidates.drop("parent")


def find_nearest_neighbors(
    query_points: DataFrame, indexed_points: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return `nearest_id` and `distance_m` for each query point, breaking ties by lowest id."""
    query_keys = [*by, *POINT]
    sample_exprs = [f"min_by({a}, position) AS {a}_sample" for a in _AXES]
    candidates = query_points.selectExpr("*", "0L AS parent", "2D AS reach")
    for level in _build_box_hierarchy(
        indexed_points, by, [*sample_exprs, "min(spot_id) AS nearest_id"]
    ):
        # The closest sample gives an upper bound on the nearest distance, so prune boxes beyond it.
        candidates = (
            _expand_boxes(candidates, level, by)
            .selectExpr(*query_points.columns, "reach", "explode(boxes) AS box")
            .selectExpr(
                "* EXCEPT (box)",
                f"{_MIN_BOX_DISTANCE} - {_TIE_TOLERANCE} AS near",
                f"{_SAMPLE_DISTANCE} AS sample",
                "box.node AS parent",
                "box.nearest_id",
            )
            .filter("near <= reach")
            .withColumn("reach", F.min("sample").over(Window.partitionBy(*query_keys)))
            .filter("near <= reach")
        )
    nearest = aggregate(
        candidates, query_keys, "min(nearest_id) AS nearest_id", "min(reach) AS reach"
    )
    return nearest.withColumn("distance_m", chord_to_meters("reach")).drop("reach")


def find_cells_within_radius(
    query_points: DataFrame,
    indexed_points: DataFrame,
    by: Sequence[str],
    radius_m: float,
    wanted: str,
) -> DataFrame:
    """Pair each query point with the `other_cell` ids of the points within the radius.

    The result may contain duplicates. `indexed_points` must come from `with_grid_cells` and
    `with_curve_position`. `wanted` may reference `box.first_cell`, the lowest cell id in a box.
    """
    agg_exprs = ["min(cell_id) AS first_cell", "max(cell_id) AS last_cell"]
    is_single_cell = "box.first_cell = box.last_cell"
    matches = find_boxes_within_radius(
        query_points,
        indexed_points,
        by,
        radius_m,
        agg_exprs,
        wanted,
        whole=is_single_cell,
    )
    return matches.withColumn("other_cell", F.col("box.first_cell")).drop("box")


def _build_box_hierarchy(
    points: DataFrame, by: Sequence[str], agg_exprs: Sequence[str]
) -> list[DataFrame]:
    """Materialize the R-tree and return its levels top-down, with child `boxes` per `parent`."""
    spark = points.sparkSession
    # Filtering can leave gaps in the positions, so derive the depth from the maximum position.
    num_slots = points.agg(F.max("position") + 1).first()[0]
    depth = math.ceil((num_slots or 1).bit_length() / _FANOUT_BITS)

    points_by_level = points.selectExpr(
        "*", f"explode(sequence(0, {depth - 1})) AS level"
    )
    nodes = points_by_level.selectExpr(
        "*", f"shiftright(position, level * {_FANOUT_BITS}) AS node"
    )
    bound_exprs = [
        f"{bound}({a}) AS {a}_{bound}" for a in _AXES for bound in ("min", "max")
    ]
    boxes = aggregate(nodes, ["level", *by, "node"], *bound_exprs, *agg_exprs)
    boxes_by_parent = aggregate(
        boxes.withColumn("parent", F.shiftright("node", _FANOUT_BITS)),
        ["level", *by, "parent"],
        f"collect_list(struct({', '.join(boxes.drop('level', *by).columns)})) AS boxes",
    )

    # Read each level from its own partition directory so the planner sees how small the top
    # levels are.
    folder = create_scratch_folder(spark, "boxes")
    boxes_by_parent.write.mode("append").partitionBy("level").parquet(folder)
    reader = spark.read.schema(boxes_by_parent.drop("level").schema)
    paths = (
        [f"{folder}/level={level}" for level in reversed(range(depth))]
        if num_slots
        else [folder]
    )
    return [reader.parquet(path) for path in paths]


def _expand_boxes(
    candidates: DataFrame, level: DataFrame, by: Sequence[str]
) -> DataFrame:
    # A salted join reads its input twice, so materialize the candidates to avoid recomputing them.
    df = candidates if fits_broadcast(level) else stage(candidates)
    return lookup_join(df, level, [*by, "parent"], spread_by="spot_id")
