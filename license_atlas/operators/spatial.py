"""Spatial proximity operators: competitor counts, likely workplaces, districts and buildings.

Each job deduplicates points by coordinates, searches the distinct coordinates, and joins the
results back to the original points.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.actions import run_concurrently
from license_atlas.functions.addresses import house_number, zip5
from license_atlas.functions.geometry import in_bbox
from license_atlas.operators.components import with_component_totals
from license_atlas.operators.groups import aggregate, union_by_name
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.proximity import (
    with_curve_position,
    find_cells_within_radius,
    deduplicate_coordinates,
    find_nearest_neighbors,
    with_grid_cells,
    find_boxes_within_radius,
)
from license_atlas.operators.similarity import PATTERN, explode_wildcard_patterns
from license_atlas.profiles import MAPPED_REGION
from license_atlas.schemas import POINT
from license_atlas.sources.scratch import stage

# Adjacency is symmetric, so search for each edge between cells only from the higher cell ID.
_HAS_LOWER_CELL = "box.first_cell < cell_id"


def filter_to_mapped_region(points: DataFrame) -> DataFrame:
    return points.filter(in_bbox(MAPPED_REGION))


def filter_mapped_shops(points: DataFrame) -> DataFrame:
    return filter_to_mapped_region(points).filter(
        "count_salon > 0 OR count_barbershop > 0"
    )


def count_competitors(points: DataFrame, radius_m: float = 1000) -> DataFrame:
    """For each shop, count the other shops within the radius and sum their licenses."""
    shops = filter_mapped_shops(points).select("point_id", *POINT, "total_licenses")
    coords = deduplicate_coordinates(
        shops, [], "count(*) AS shops", "sum(total_licenses) AS licenses"
    )
    agg_exprs = ["sum(shops) AS shops", "sum(licenses) AS licenses"]
    indexed_coords = with_curve_position(coords, [])
    matched_boxes = find_boxes_within_radius(
        indexed_coords, indexed_coords, [], radius_m, agg_exprs
    )
    nearby_totals = aggregate(
        matched_boxes.select("spot_id", *POINT, "box.*"),
        ["spot_id", *POINT],
        *agg_exprs,
    )
    return lookup_join(shops, nearby_totals, POINT, spread_by="point_id").selectExpr(
        "point_id",
        "shops - 1 AS competitors",
        "licenses - total_licenses AS competitor_licenses",
    )


def find_nearest_shops(points: DataFrame) -> DataFrame:
    """Find each residence's nearest same-state shop at any distance, breaking ties by lowest ID."""
    group_cols = ["state"]
    residences = (
        filter_to_mapped_region(points)
        .filter("address_type = 'Residential'")
        .select("point_id", *group_cols, *POINT)
    )
    shops = deduplicate_coordinates(
        filter_mapped_shops(points).filter("address_type != 'Residential'"), group_cols
    )
    nearest = find_nearest_neighbors(
        deduplicate_coordinates(residences, group_cols),
        with_curve_position(shops, group_cols),
        group_cols,
    )
    joined = lookup_join(
        residences, nearest, [*group_cols, *POINT], spread_by="point_id"
    )
    return joined.selectExpr("point_id", "nearest_id AS shop_id", "distance_m")


def cluster_districts(
    points: DataFrame, radius_m: float = 250, min_neighbors: int = 4
) -> DataFrame:
    """Cluster shops into dense districts using DBSCAN.

    A shop with at least `min_neighbors` others within the radius is a core point. Connected core
    points form a district, identified by its lowest core ID. Border points are assigned the lowest
    district ID within the radius.
    """
    shops = filter_mapped_shops(points).select("point_id", *POINT)
    coords = stage(_with_core_flag(shops, radius_m, min_neighbors))
    core_points = coords.filter("is_core")

    edges = stage(
        find_cells_within_radius(
            coords,
            core_points,
            [],
            radius_m,
            wanted=f"NOT is_core OR {_HAS_LOWER_CELL}",
        )
        .selectExpr("is_core", "if(is_core, cell_id, spot_id) AS a", "other_cell AS b")
        .distinct()
    )
    core_cells = aggregate(core_points, ["cell_id"], "min(spot_id) AS first_core")
    cell_districts = with_component_totals(
        core_cells, "cell_id", edges.filter("is_core"), "min(first_core) AS district_id"
    )
    border_memberships = edges.filter("NOT is_core").selectExpr(
        "a AS spot_id", "b AS cell_id"
    )
    memberships = core_points.select("spot_id", "cell_id").unionByName(
        border_memberships
    )
    coord_districts = aggregate(
        lookup_join(memberships, cell_districts, ["cell_id"], spread_by="spot_id"),
        ["spot_id"],
        "min(district_id) AS district_id",
    )
    labeled_coords = coords.join(coord_districts, "spot_id", "left")
    labeled_shops = lookup_join(shops, labeled_coords, POINT, spread_by="point_id")
    return labeled_shops.select("point_id", "is_core", "district_id")


def _with_core_flag(shops: DataFrame, radius_m: float, min_neighbors: int) -> DataFrame:
    shop_counts = deduplicate_coordinates(shops, [], "count(*) AS shops")
    coords = with_curve_position(
        with_grid_cells(shop_counts, [], radius_m, "sum(shops) AS in_cell"), []
    )
    # Every point in a dense cell is core, so only points in sparse cells need a radius search.
    sparse_coords = coords.filter(F.col("in_cell") <= min_neighbors)
    matched_boxes = find_boxes_within_radius(
        sparse_coords, coords, [], radius_m, ["sum(shops) AS shops"]
    )
    nearby_counts = aggregate(matched_boxes, ["spot_id"], "sum(box.shops) AS in_reach")
    is_core = F.coalesce("in_reach", "in_cell") > min_neighbors
    return coords.join(nearby_counts, "spot_id", "left").withColumn("is_core", is_core)


def cluster_buildings(points: DataFrame, radius_m: float = 30) -> DataFrame:
    """Cluster points that are suites or address variants of the same building.

    Points with the same state and house number are linked if they lie within the radius, or if
    they share a ZIP and their addresses have an edit distance of at most one.
    """
    mapped_points = filter_to_mapped_region(points)
    blocking_key = ["state", "house_number"]
    numbered_points = mapped_points.select(
        "point_id",
        "state",
        *POINT,
        house_number("address_clean").alias("house_number"),
        F.upper("address_clean").alias("address"),
        zip5("zip_clean").alias("zip5"),
    ).filter("house_number IS NOT NULL")
    edges = run_concurrently(
        points.sparkSession,
        lambda: _links_by_distance(numbered_points, blocking_key, radius_m),
        lambda: _links_by_spelling(
            numbered_points.filter("zip5 IS NOT NULL"), [*blocking_key, "zip5"]
        ),
    )
    return with_component_totals(
        mapped_points.select("point_id", "total_licenses"),
        "point_id",
        union_by_name(edges),
        "min(point_id) AS building_id",
        "count(*) AS building_rows",
        "sum(total_licenses) AS building_licenses",
    ).drop("component", "total_licenses")


def _links_by_distance(
    points: DataFrame, group_cols: list[str], radius_m: float
) -> DataFrame:
    coords = with_curve_position(
        with_grid_cells(
            deduplicate_coordinates(points, group_cols), group_cols, radius_m
        ),
        group_cols,
    )
    point_cells = lookup_join(
        points, coords, [*group_cols, *POINT], spread_by="point_id"
    )
    cell_pairs = find_cells_within_radius(
        coords, coords, group_cols, radius_m, wanted=_HAS_LOWER_CELL
    )
    return point_cells.selectExpr("point_id AS a", "cell_id AS b").unionByName(
        cell_pairs.selectExpr("cell_id AS a", "other_cell AS b")
    )


def _links_by_spelling(points: DataFrame, group_cols: list[str]) -> DataFrame:
    variants = stage(aggregate(points, [*group_cols, "address"], "min(point_id) AS a"))
    exact_matches = lookup_join(
        points, variants, [*group_cols, "address"], spread_by="point_id"
    )
    multi_variant_groups = aggregate(
        variants, group_cols, "count(*) AS spellings"
    ).filter("spellings > 1")
    candidates = lookup_join(
        variants, multi_variant_groups, group_cols, spread_by="a", how="left_semi"
    )
    # Strings that share a pattern differ in one character, so alphabet size bounds the window size.
    min_match_id = F.min("a").over(Window.partitionBy(*PATTERN))
    fuzzy_matches = explode_wildcard_patterns(
        candidates, "address", within=group_cols
    ).select("a", min_match_id.alias("b"))
    return exact_matches.selectExpr("a", "point_id AS b").unionByName(fuzzy_matches)
