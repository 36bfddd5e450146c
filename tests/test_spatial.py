"""Tests for spatial jobs with dense points, distance ties and degenerate inputs."""

import random

import numpy as np
import pytest

from license_atlas.operators import spatial
from license_atlas.operators.proximity import (
    with_curve_position,
    deduplicate_coordinates,
    find_boxes_within_radius,
)
from license_atlas.operators.territories import LON_SCALE, cluster_territories
from license_atlas.queries import market, market_sql
from license_atlas.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    data_dir,
    collect_sorted_rows,
    table,
    write_tables,
)


def make_random_points(count, spread, **fields):
    rng = random.Random(spread)
    return [
        {
            "lat": 26 + rng.uniform(0, spread),
            "lon": -81 + rng.uniform(0, spread),
            "address_clean": f"{rng.randrange(3)} OAK ST {rng.randrange(10**6)}",
            "address_type": rng.choice(["Commercial", "Commercial", "Residential"]),
            "total_licenses": rng.randrange(9),
            **fields,
        }
        for _ in range(count)
    ]


def spots_along_curve(spark, points):
    return with_curve_position(
        deduplicate_coordinates(table(spark, "state_exports", *points), []), []
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    points = (
        make_random_points(300, 0)
        + make_random_points(900, 0.01)
        + make_random_points(3000, 0.15)
        + make_random_points(600, 1.5)
    )
    return write_tables(tmp_path_factory.mktemp("crowded"), state_exports=points)


@pytest.mark.parametrize(
    "name",
    [
        "competitors_within_radius",
        "nearest_shop_to_homes",
        "shop_districts",
        "resolve_buildings",
    ],
)
def test_query_matches_all_pairs_sql_on_dense_points(spark, crowded_dir, name):
    result_df = getattr(market, name)(spark, crowded_dir)
    assert_matches_sql(result_df, getattr(market_sql, name.upper()), crowded_dir)


def test_radius_search_aggregates_dense_points_by_bounding_box(spark):
    coords_df = spots_along_curve(spark, make_random_points(4000, 0.004))
    matches_df = find_boxes_within_radius(
        coords_df, coords_df, [], 1000, ["count(*) AS spots"]
    )
    row_count, pair_count = matches_df.selectExpr("count(*)", "sum(box.spots)").first()
    assert pair_count == 4000**2 and row_count <= 16 * 4000


def test_radius_search_finds_points_at_end_of_curve(spark):
    coords_df = spots_along_curve(spark, make_random_points(600, 0.001))
    matches_df = find_boxes_within_radius(
        coords_df, coords_df.where("position >= 597"), [], 1000, ["count(*) AS spots"]
    )
    assert matches_df.selectExpr("sum(box.spots)").first()[0] == 3 * 600


def test_nearest_shop_handles_ties_and_states_without_shops(spark):
    home = {"address_type": "Residential", "lon": -80.5}
    shops = [{"lon": -80.25}, {"lon": -80.75}, {"lon": -80.25}]
    points_df = table(spark, "state_exports", *shops, home, {**home, "state": "TX"})
    assert collect_sorted_rows(
        spatial.find_nearest_shops(points_df), "point_id", "shop_id"
    ) == [(4, 1), (5, None)]


def assert_converged(points_df):
    shops_pdf = spatial.filter_mapped_shops(points_df).drop("state").toPandas()
    clustered_pdf = cluster_territories(points_df).toPandas()
    assert sorted(clustered_pdf.point_id) == sorted(shops_pdf.point_id)
    for _, state_pdf in clustered_pdf.merge(shops_pdf, on="point_id").groupby("state"):
        coords = state_pdf[["lat", "lon"]].to_numpy() * [1, LON_SCALE]
        centroids = state_pdf[["center_lat", "center_lon"]].to_numpy() * [1, LON_SCALE]
        expected_clusters = min(12, len(np.unique(coords, axis=0)))
        assert sorted(state_pdf.territory.unique()) == list(
            range(1, expected_clusters + 1)
        )

        min_distances = np.linalg.norm(
            coords[:, None] - np.unique(centroids, axis=0), axis=2
        ).min(axis=1)
        assert (
            np.linalg.norm(coords - centroids, axis=1) <= min_distances + 1e-9
        ).all()
        weights = state_pdf.total_licenses.clip(lower=1).to_numpy()
        for members in state_pdf.groupby("territory").indices.values():
            mean = np.average(coords[members], axis=0, weights=weights[members])
            assert np.linalg.norm(centroids[members] - mean, axis=1).max() <= 0.005


def test_territories_converge_on_sample_data(spark):
    assert_converged(Inputs(spark, data_dir("sf0.1"))["state_exports"])


def test_territories_converge_for_few_close_or_identical_points(spark, as_if_large):
    points = [
        *make_random_points(40, 0, state="ONE"),
        *make_random_points(5, 0.0001, state="FEW") * 3,
        *make_random_points(200, 0.001, state="CLOSE"),
    ]
    assert_converged(table(spark, "state_exports", *points))
    assert_converged(table(spark, "state_exports"))
