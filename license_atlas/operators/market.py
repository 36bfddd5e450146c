"""Market aggregations and rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import zip5
from license_atlas.functions.geometry import in_bbox, mercator_tile
from license_atlas.functions.licenses import first_category
from license_atlas.functions.names import licensee_key
from license_atlas.functions.text import strip_and_upper, null_if_empty, null_if_marker
from license_atlas.operators import florida, texas
from license_atlas.operators.groups import (
    aggregate,
    first_per_key,
    union_by_name,
    sum_exprs,
    top_per_key,
)
from license_atlas.operators.joins import (
    frequent_items,
    lookup_join,
    materialize_for_size_estimate,
)
from license_atlas.operators.locations import MEASURES, union_states
from license_atlas.profiles import FLORIDA, MAPPED_REGION
from license_atlas.schemas import KEY

_LOCATION_COUNTS = {
    "locations": "count(*)",
    "residential_locations": "count_if(address_type = 'Residential')",
}
_LOCATION_COUNT_EXPRS = [
    f"{count} AS {name}" for name, count in _LOCATION_COUNTS.items()
]

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def business_name_key() -> Column:
    """Return a raw record's business name, trimmed and uppercased for matching."""
    return strip_and_upper(null_if_marker("business_name"))


def area_rollup(points: DataFrame) -> DataFrame:
    """Roll up location and license counts to ZIP, city, state and national levels."""
    areas = points.fillna("", ["city_clean", "zip_clean"]).withColumns(
        {"city": strip_and_upper("city_clean"), "zip5": zip5("zip_clean")}
    )
    levels = ["state", "city", "zip5"]
    measures = [*_LOCATION_COUNTS, *MEASURES]
    # Pre-aggregate by ZIP, because grouping sets replicate their input once per level.
    by_zip = aggregate(areas, levels, *_LOCATION_COUNT_EXPRS, *sum_exprs(MEASURES))
    level = "element_at(array('zip', 'city', 'state'), bit_count(grouping_id()) + 1) AS area_level"
    by_area = by_zip.groupingSets([levels, levels[:2], levels[:1]], *levels)
    national = aggregate(by_zip, [], "'nation' AS area_level", *sum_exprs(measures))
    rollup = union_by_name(
        [by_area.agg(*map(F.expr, [level, *sum_exprs(measures)])), national]
    )
    return rollup.selectExpr("area_level", *levels, *measures)


def shop_gaps(points: DataFrame) -> DataFrame:
    """Compute expected shops per ZIP from the state's ratio of shops to barbers and cosmetologists.

    `shop_gap` is expected minus actual shops. Locations are deduplicated by key, so repeated
    exports count once.
    """
    locations = points.filter("zip_clean IS NOT NULL").selectExpr(
        *KEY,
        "point_id",
        "count_barber + count_cosmetologist AS practitioners",
        "int(count_salon > 0 OR count_barbershop > 0) AS shops",
    )
    deduped = first_per_key(locations, KEY, ["point_id"]).withColumn(
        "zip5", zip5("zip_clean")
    )
    by_zip = materialize_for_size_estimate(
        aggregate(deduped, ["state", "zip5"], *sum_exprs(["practitioners", "shops"]))
    )
    state_rates = aggregate(
        by_zip, ["state"], "try_divide(sum(shops), sum(practitioners)) AS rate"
    )
    return lookup_join(by_zip, state_rates, ["state"], spread_by="zip5").selectExpr(
        *by_zip.columns,
        "practitioners * rate AS expected_shops",
        "practitioners * rate - shops AS shop_gap",
    )


def top_locations_per_city(points: DataFrame, n: int = 10) -> DataFrame:
    """Return each city's top `n` commercial addresses by license count and its commercial total."""
    commercial = points.filter(
        "address_type = 'Commercial' AND address_clean IS NOT NULL AND city_clean IS NOT NULL"
    )
    deduped = first_per_key(
        commercial.select(*KEY, "point_id", "total_licenses"), KEY, ["point_id"]
    ).withColumn("city", strip_and_upper("city_clean"))
    keys = ["state", "city"]
    top_locations = top_per_key(
        deduped, keys, [F.desc("total_licenses"), "point_id"], n
    )
    city_totals = aggregate(deduped, keys, "sum(total_licenses) AS city_licenses")
    return top_locations.join(city_totals, keys).selectExpr(
        *keys,
        "rank AS city_rank",
        "point_id",
        "address_clean",
        "total_licenses",
        "city_licenses",
    )


def tile_pyramid(points: DataFrame, min_zoom: int = 4, max_zoom: int = 14) -> DataFrame:
    """Aggregate totals per Web Mercator tile, rolling up lower zoom levels from `max_zoom`."""
    measures = [*_LOCATION_COUNTS, "total_licenses"]
    base_tiles = aggregate(
        points.filter(in_bbox(MAPPED_REGION)).withColumns(mercator_tile(max_zoom)),
        ["tile_x", "tile_y"],
        *_LOCATION_COUNT_EXPRS,
        *sum_exprs(["total_licenses", "lat", "lon"]),
    )
    exploded = base_tiles.withColumn(
        "zoom", F.expr(f"explode(sequence({min_zoom}, {max_zoom}))")
    )
    parents = {
        c: F.expr(f"shiftright({c}, {max_zoom} - zoom)") for c in ("tile_x", "tile_y")
    }
    return aggregate(
        exploded.withColumns(parents),
        ["zoom", "tile_x", "tile_y"],
        *sum_exprs(measures),
        "sum(lat) / sum(locations) AS mean_lat",
        "sum(lon) / sum(locations) AS mean_lon",
    )


def chain_footprint(
    florida_licenses: DataFrame, texas_licenses: DataFrame, min_sites: int = 3
) -> DataFrame:
    """Count sites and all records per business name with `min_sites` or more salons/barbershops."""
    chain = business_name_key().alias("chain_name")
    florida_shops = florida_licenses.filter(
        first_category(FLORIDA).isin("salon", "barbershop")
    )
    texas_shops = texas_licenses.filter("source_file = 'establishments'")
    sites = union_states(
        {
            "FL": florida.with_location(florida_shops).select(
                chain, "address_clean", zip5("zip_clean").alias("own_zip")
            ),
            "TX": texas.with_own_address(texas_shops).select(
                chain, "address_clean", "own_zip"
            ),
        }
    ).distinct()
    records = union_by_name(
        [florida_licenses.select(chain), texas_licenses.select(chain)]
    )
    return aggregate(
        union_by_name([sites, records]),
        ["chain_name"],
        "count(address_clean, own_zip) FILTER (WHERE source_state = 'FL') AS fl_sites",
        "count(address_clean, own_zip) FILTER (WHERE source_state = 'TX') AS tx_sites",
        "count_if(source_state IS NULL) AS records",
    ).filter(f"chain_name != '' AND fl_sites + tx_sites >= {min_sites}")


def frequent_business_names(licenses: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for business names found in at least `min_share` of the named records.

    A heavy-hitters sketch selects at most `2.5 / min_share` candidates. Only those are counted, so
    the long tail of names is never shuffled.
    """
    names = licenses.select(
        null_if_marker("business_name").alias("business_name")
    ).dropna()
    candidates = frequent_items(names, min_share / 2).selectExpr(
        "item AS business_name", "total"
    )
    matched = names.join(F.broadcast(candidates), "business_name")
    name_counts = aggregate(matched, ["business_name", "total"], "count(*) AS records")
    return name_counts.filter(f"records / total >= {min_share}D").drop("total")


def estimate_distinct_licensees(
    licenses: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Estimate the number of distinct licensee names per feed, per `source_state` and overall."""
    keyed = licenses.withColumn(
        "licensee", licensee_key(null_if_marker("licensee_name"))
    )
    levels = ["source_state", "source_file"]
    rollup = keyed.rollup(*levels).agg(
        F.count("*").alias("records"),
        F.approx_count_distinct(null_if_empty("licensee"), relative_error).alias(
            "licensees"
        ),
    )
    # A rollup over empty input has no grand total row, so union a zero row to guarantee one.
    zero_row = licenses.sparkSession.sql("SELECT 0L AS records, 0L AS licensees")
    return aggregate(
        union_by_name([rollup, zero_row]), levels, *sum_exprs(zero_row.columns)
    )


def location_size_quantiles(locations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quantiles of licenses per location, with a relative rank error of `1 / accuracy`."""
    keys = ["source_state", "address_type"]
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    stats = aggregate(
        locations,
        keys,
        "count(*) AS locations",
        f"percentile_approx(total_licenses, array({probabilities}), {accuracy}) AS quantiles",
        "max(total_licenses) AS max_total",
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    return stats.selectExpr(*keys, "locations", *quantile_exprs, "max_total")
