"""Cluster each state's shops into compact territories using k-means weighted by license count.

Centers are initialized by fitting a fixed-size grid summary of each state, then refined with
Lloyd's algorithm over all shops. This warm start makes it converge in few iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.spatial import filter_mapped_shops
from license_atlas.sources.scratch import release, stage

# Length of a degree of longitude relative to a degree of latitude in the mapped states.
LON_SCALE = 0.87

# In degrees. The mapped region has under 130,000 such cells, which bounds a state's summary size.
_SUMMARY_CELL_SIZE = 0.05
_SUMMARY_ITERATIONS = 200
_MAX_ITERATIONS = 200

_WEIGHTED_MEAN = [
    "sum(weight * y) / sum(weight) AS y",
    "sum(weight * x) / sum(weight) AS x",
]


def cluster_territories(
    points: DataFrame,
    num_territories: int = 12,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Assign each shop a `territory` in its state, numbered from 1, and that territory's center.

    Every shop belongs to its nearest center, and every center lies within `tolerance` degrees of
    the weighted mean of its shops. Each state gets `num_territories` territories, or one per
    distinct point if it has fewer points than that.
    """
    shops = filter_mapped_shops(points).selectExpr(
        "point_id",
        "state",
        "lat AS y",
        f"lon * {LON_SCALE}D AS x",
        "double(greatest(total_licenses, 1)) AS weight",
    )
    centers = stage(_fit_summaries(shops, num_territories, seed))
    for _ in range(_MAX_ITERATIONS):
        assigned = _assign_nearest_center(shops, centers, num_territories)
        previous_centers = centers
        centers = stage(_update_centers(assigned, num_territories, tolerance))
        release(previous_centers)
        if centers.filter("NOT settled").isEmpty():
            return _assign_nearest_center(shops, centers, num_territories).selectExpr(
                "point_id",
                "state",
                "territory",
                "center.y AS center_lat",
                f"center.x / {LON_SCALE}D AS center_lon",
            )
    raise RuntimeError(f"the territories did not settle in {_MAX_ITERATIONS} passes")


def _assign_nearest_center(
    shops: DataFrame, centers: DataFrame, num_territories: int
) -> DataFrame:
    """Add each shop's nearest `center`, its `territory` number and the distance to it (`gap`)."""
    distance_exprs = [
        f"hypot(get(centers, {i}).y - y, get(centers, {i}).x - x)"
        for i in range(num_territories)
    ]
    return (
        lookup_join(
            shops, centers.select("state", "centers"), ["state"], spread_by="point_id"
        )
        .selectExpr("*", f"array({', '.join(distance_exprs)}) AS gaps")
        .selectExpr("*", "array_min(gaps) AS gap")
        .selectExpr("*", "int(array_position(gaps, gap)) AS territory")
        .selectExpr(
            *shops.columns,
            "gap",
            "territory",
            "element_at(centers, territory) AS center",
        )
    )


def _update_centers(
    assigned: DataFrame, num_territories: int, tolerance: float
) -> DataFrame:
    """Run one k-means update for each state that has not converged (`settled` is false).

    Empty clusters are dropped. A state with too few clusters seeds new ones at the shops farthest
    from the centers of its existing clusters.
    """
    cluster_stats = aggregate(
        assigned,
        ["state", "territory", "center"],
        *_WEIGHTED_MEAN,
        "min(y) < max(y) OR min(x) < max(x) AS divisible",
        "max(struct(gap, y, x)) AS farthest",
    )
    state_stats = aggregate(
        cluster_stats,
        ["state"],
        "max(hypot(y - center.y, x - center.x)) AS drift",
        "sort_array(collect_list(struct(territory, center))).center AS current",
        "sort_array(collect_list(struct(y, x))) AS means",
        "sort_array(collect_list(farthest) FILTER (WHERE divisible), false) AS spares",
    )
    extra_centers = f"transform(slice(spares, 1, {num_territories} - size(means)), s -> struct(s.y, s.x))"
    return (
        state_stats.selectExpr("*", f"{extra_centers} AS extra")
        .selectExpr("*", f"drift <= {tolerance}D AND size(extra) = 0 AS settled")
        .selectExpr(
            "state", "settled", "if(settled, current, concat(means, extra)) AS centers"
        )
    )


def _fit_summaries(shops: DataFrame, num_territories: int, seed: int) -> DataFrame:
    def fit_state(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("cell_y", "ascending"), ("cell_x", "ascending")])
        coords = np.column_stack([cells["y"], cells["x"]])
        fitted_centers = _k_means(
            coords, cells["weight"].to_numpy(), num_territories, seed
        )
        center_type = pa.struct({"y": pa.float64(), "x": pa.float64()})
        centers = pa.array([sorted(map(tuple, fitted_centers))], pa.list_(center_type))
        return pa.table({"state": cells["state"][:1], "centers": centers})

    grid_cols = {
        f"cell_{axis}": F.floor(F.col(axis) / _SUMMARY_CELL_SIZE) for axis in ("y", "x")
    }
    summary = aggregate(
        shops.withColumns(grid_cols),
        ["state", *grid_cols],
        *_WEIGHTED_MEAN,
        "sum(weight) AS weight",
    )
    schema = "state string, centers array<struct<y: double, x: double>>"
    return summary.groupBy("state").applyInArrow(fit_state, schema)


def _k_means(coords: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit weighted k-means with k-means++ initialization and return the centers."""

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centers) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centers, sampling_weights = coords[:0], weights
    while len(centers) < k and sampling_weights.sum() > 0:
        centers = np.vstack(
            [centers, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centers).min(axis=1)

    labels = None
    for _ in range(_SUMMARY_ITERATIONS):
        labels, previous_labels = squared_distances(centers).argmin(axis=1), labels
        if np.array_equal(labels, previous_labels):
            break
        masks = [labels == label for label in np.unique(labels)]
        centers = np.array(
            [np.average(coords[mask], axis=0, weights=weights[mask]) for mask in masks]
        )
    return centers
