"""Market analysis queries: aggregates, rankings and spatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from license_atlas.geocoding.cache import deduplicate_points
from license_atlas.operators import market, shops, spatial
from license_atlas.operators.locations import repair_keys, union_states
from license_atlas.operators.territories import cluster_territories
from license_atlas.queries import resolve_output_dir
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.tables import publish


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mapped location and license counts by ZIP, city, state and nation."""
    return market.area_rollup(Inputs(spark, data_dir)["state_exports"])


def shop_gaps_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP's shop count with the count expected from its licensed practitioners."""
    return market.shop_gaps(Inputs(spark, data_dir)["state_exports"])


def shop_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List salon and barbershop locations with name, licensee, staff count and cached point."""
    inputs = Inputs(spark, data_dir)
    points_df = deduplicate_points(repair_keys(inputs.optional("geo_cache")))
    extracts = (
        inputs["fl_licenses"],
        inputs["tx_licenses"],
        inputs.optional("tax_outlets"),
    )
    return shops.build_shop_listings(*extracts, points_df)


def registry_only_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find beauty businesses in the tax registry at addresses with no licensed shop or school."""
    inputs = Inputs(spark, data_dir)
    return shops.find_unlicensed_outlets(inputs["tax_outlets"], inputs["tx_licenses"])


def top_locations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten commercial addresses in each city, ranked by license count."""
    return market.top_locations_per_city(Inputs(spark, data_dir)["state_exports"])


def map_tile_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish web map tile aggregates partitioned by zoom, so maps need not load every point."""
    tiles_df = market.tile_pyramid(Inputs(spark, data_dir)["state_exports"])
    return publish(
        tiles_df, f"{resolve_output_dir(spark, out_dir)}/tiles", partition_by=["zoom"]
    )


def chain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """List business chains across both states with their site and license counts."""
    inputs = Inputs(spark, data_dir)
    return market.chain_footprint(inputs["fl_licenses"], inputs["tx_licenses"])


def frequent_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent Texas business names, which skew backfills toward their first shop."""
    return market.frequent_business_names(Inputs(spark, data_dir)["tx_licenses"])


def approx_distinct_licensees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct licensees (people and companies) per feed, per state and nationally."""
    return market.estimate_distinct_licensees(
        union_states(Inputs(spark, data_dir).licenses_by_state())
    )


def approx_location_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of licenses per location."""
    return market.location_size_quantiles(Inputs(spark, data_dir)["stored_locations"])


def competitors_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competing shops and their licenses within 1 km of each salon or barbershop."""
    return spatial.count_competitors(Inputs(spark, data_dir)["state_exports"])


def nearest_shop_to_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest shop to each residential address, as the licensee's likely workplace."""
    return spatial.find_nearest_shops(Inputs(spark, data_dir)["state_exports"])


def shop_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster salons and barbershops into districts by density."""
    return spatial.cluster_districts(Inputs(spark, data_dir)["state_exports"])


def resolve_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suites and address variants into buildings and sum the licenses per building."""
    return spatial.cluster_buildings(Inputs(spark, data_dir)["state_exports"])


def market_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each state's shops into twelve compact territories, weighted by license count."""
    return cluster_territories(Inputs(spark, data_dir)["state_exports"])
