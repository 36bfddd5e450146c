"""Coverage and data quality audits for geocoded points.

Throughout this module, `cache_df` holds cache rows whose keys have already been repaired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import zip5
from license_atlas.functions.geometry import distance_m, in_state_bbox
from license_atlas.functions.times import utc_date
from license_atlas.geocoding.cache import deduplicate_points, exclude_known_keys
from license_atlas.geocoding.providers import BATCH, SINGLE
from license_atlas.geocoding.requests import filter_mappable
from license_atlas.operators.groups import aggregate, sum_exprs
from license_atlas.operators.joins import lookup_join, lookup_join_all
from license_atlas.operators.locations import STATE_KEY, repair_keys
from license_atlas.operators.ordering import exact_medians
from license_atlas.profiles import STATES
from license_atlas.schemas import KEY, POINT
from license_atlas.sources.scratch import stage

_ZIP_KEY = ["state", "zip5"]


def _screen_locations(locations: DataFrame) -> DataFrame:
    """Filter to supported states, repair keys and add the mapping job's skip reason, if any."""
    skip_reason = """CASE WHEN address_clean IS NULL THEN 'no_address'
                      WHEN state != source_state THEN 'other_state' END AS skipped"""
    supported_locations = locations.filter(F.col("source_state").isin(*STATES))
    return repair_keys(supported_locations.selectExpr("*", skip_reason))


def _with_unmapped_reason(locations: DataFrame) -> DataFrame:
    uncached_case = F.when(F.col("lat").isNull(), "uncached")
    reason = F.coalesce(
        "skipped", uncached_case.when(~in_state_bbox("source_state"), "outside_box")
    )
    return locations.withColumn("reason", reason)


def find_unmapped_locations(locations: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Return locations that cannot be mapped in their state from the cache, with the `reason`."""
    joined_df = lookup_join(
        _screen_locations(locations),
        deduplicate_points(cache_df),
        KEY,
        spread_by="location_id",
    )
    outside_coords = [
        f"if(reason = 'outside_box', {name}, NULL) AS {name}" for name in POINT
    ]
    return (
        _with_unmapped_reason(joined_df)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "location_id", "source_state", "reason", "total_licenses", *outside_coords
        )
    )


def compute_coverage(locations: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Count the locations per state that can be mapped from the cache, and the rest by reason."""
    key_counts = aggregate(
        _screen_locations(locations), [*STATE_KEY, "skipped"], "count(*) AS gold_rows"
    )
    return aggregate(
        _with_unmapped_reason(
            key_counts.join(deduplicate_points(cache_df), KEY, "left")
        ),
        ["source_state"],
        *sum_exprs(["gold_rows"]),
        "sum(if(skipped IS NOT NULL, gold_rows, 0)) AS unread_rows",
        "sum(if(reason = 'uncached', gold_rows, 0)) AS uncached_rows",
        "count_if(reason = 'uncached') AS keys_to_geocode",
        "sum(if(reason = 'outside_box', gold_rows, 0)) AS outside_rows",
        "sum(if(reason IS NULL, gold_rows, 0)) AS exported_rows",
    )


def _get_points_and_zip_centers(
    cache_df: DataFrame, min_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Return each key's point, and the median point of each ZIP5 with at least `min_keys` keys."""
    points = stage(deduplicate_points(cache_df).withColumn("zip5", zip5("zip_clean")))
    medians = exact_medians(points, _ZIP_KEY, POINT).filter(
        F.col("group_size") >= min_keys
    )
    return points, stage(
        medians.selectExpr(*_ZIP_KEY, "lat AS center_lat", "lon AS center_lon")
    )


def find_outliers(
    cache_df: DataFrame, min_distance_m: float = 25_000, min_keys: int = 5
) -> DataFrame:
    """Find cached points far from their ZIP center. State bounding boxes are too coarse for this."""
    points, centers = _get_points_and_zip_centers(cache_df, min_keys)
    return (
        lookup_join(points, centers, _ZIP_KEY, spread_by="address_clean", how="inner")
        .withColumn("distance_m", distance_m("lat", "lon", "center_lat", "center_lon"))
        .filter(F.col("distance_m") > min_distance_m)
        .selectExpr(*KEY, *POINT, "center_lat", "center_lon", "distance_m")
    )


def with_zip_fallback(
    locations: DataFrame, cache_df: DataFrame, min_keys: int = 3
) -> DataFrame:
    """Geocode locations from the cache, falling back to the ZIP center, and report `accuracy`."""
    points, centers = _get_points_and_zip_centers(cache_df, min_keys)
    mappable_locations = filter_mappable(locations).withColumn(
        "zip5", zip5("zip_clean")
    )
    lookups = [(points.drop("zip5"), KEY), (centers, _ZIP_KEY)]
    return lookup_join_all(
        mappable_locations, lookups, spread_by="location_id"
    ).selectExpr(
        "location_id",
        """CASE WHEN lat IS NOT NULL THEN 'address'
                WHEN center_lat IS NOT NULL THEN 'zip'
                ELSE 'none' END AS accuracy""",
        "coalesce(lat, center_lat) AS lat",
        "coalesce(lon, center_lon) AS lon",
    )


def compare_providers(hits: DataFrame) -> DataFrame:
    """Return both points and the distance between them for keys geocoded by both providers."""
    providers = [BATCH.name, SINGLE.name]
    min_exprs = [
        f"min(struct(lat, lon)) FILTER (WHERE provider = '{p}') AS {p}"
        for p in providers
    ]
    coord_cols = {f"{p}_{axis}": F.col(p)[axis] for p in providers for axis in POINT}
    matched_df = (
        aggregate(hits, KEY, *min_exprs)
        .dropna(subset=providers)
        .withColumns(coord_cols)
    )
    return matched_df.select(
        *KEY, *coord_cols, distance_m(*coord_cols).alias("distance_m")
    )


def count_redundant_requests(outcomes: DataFrame) -> DataFrame:
    """Count requests per UTC day and provider for keys with a hit or miss on an earlier day.

    `late_hits` counts successful retries of previously missed keys, showing the value of retrying.
    """
    dated_outcomes = repair_keys(outcomes).withColumn("sent_day", utc_date("sent_at"))
    daily_stats = aggregate(
        dated_outcomes,
        [*KEY, "sent_day", "provider"],
        "count(*) AS requests",
        "count_if(outcome = 'hit') AS hits",
        "bool_or(outcome = 'miss') AS missed",
    )

    def first_day_expr(condition: str) -> str:
        # Each key is already aggregated to one row per day and provider, whatever its request count.
        return (
            f"min(if({condition}, sent_day, NULL)) OVER (PARTITION BY {', '.join(KEY)})"
        )

    with_prior_outcome = daily_stats.selectExpr(
        "*",
        f"""CASE WHEN {first_day_expr("hits > 0")} < sent_day THEN 'found'
                 WHEN {first_day_expr("missed")} < sent_day THEN 'missed' END AS earlier""",
    )
    return aggregate(
        with_prior_outcome,
        ["sent_day", "provider"],
        *sum_exprs(["requests"]),
        "sum(if(earlier = 'found', requests, 0)) AS found_before",
        "sum(if(earlier = 'missed', requests, 0)) AS missed_before",
        "sum(if(earlier = 'missed', hits, 0)) AS late_hits",
    )


def find_keys_to_retry(outcomes: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Return requested keys that are neither cached nor geocoded, with their attempt statistics."""
    missed_day = F.when(F.col("outcome") == "miss", utc_date("sent_at"))
    attempts = aggregate(
        repair_keys(outcomes).withColumn("missed_day", missed_day),
        KEY,
        "count(DISTINCT call_id) AS calls",
        # The set of distinct dates stays small regardless of how often a key was requested.
        "bigint(size(collect_set(missed_day))) AS missed_days",
        "max(struct(sent_at, request_id, outcome)) AS latest",
        "bool_or(outcome = 'hit') AS found",
    )
    return exclude_known_keys(attempts.filter("NOT found"), cache_df).selectExpr(
        *KEY,
        "calls",
        "missed_days",
        "latest.sent_at AS last_sent_at",
        "latest.outcome AS last_outcome",
    )
