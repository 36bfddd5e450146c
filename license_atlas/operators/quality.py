"""Data quality checks for licenses that are dropped, split or duplicated in feeds and exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import address_type, extract_directionals, zip5
from license_atlas.functions.geometry import in_state_bbox
from license_atlas.functions.licenses import first_category, total_licenses
from license_atlas.functions.names import licensee_key
from license_atlas.functions.text import strip_and_upper, strip, null_if_marker
from license_atlas.operators import florida, locations, texas
from license_atlas.operators.groups import (
    aggregate,
    first_per_key,
    last_per_key,
    top_per_key,
)
from license_atlas.operators.joins import (
    lookup_join,
    lookup_join_all,
    materialize_for_size_estimate,
)
from license_atlas.operators.records import replace_null_markers, with_address
from license_atlas.profiles import STATES, TEXAS, StateProfile
from license_atlas.schemas import KEY


def profile_columns(licenses: DataFrame, profile: StateProfile) -> DataFrame:
    """Compute null, null-marker, padded and distinct counts and max length per feed and column."""
    unpivoted = licenses.unpivot(
        "source_file", list(profile.layout.columns), "column_name", "cell"
    )
    value_counts = aggregate(
        unpivoted, ["source_file", "column_name", "cell"], "count(*) AS cells"
    )
    return aggregate(
        value_counts.withColumns(
            {"value": null_if_marker("cell"), "stripped": strip("cell")}
        ),
        ["source_file", "column_name"],
        "sum(cells) AS row_count",
        "sum(if(cell IS NULL, cells, 0)) AS null_count",
        "sum(if(cell IS NOT NULL AND value IS NULL, cells, 0)) AS marker_count",
        "sum(if(value != stripped, cells, 0)) AS padded_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
    )


def find_unclassified_codes(licenses: DataFrame, profile: StateProfile) -> DataFrame:
    """Find license types and subtypes that match no category, with their share of all records."""
    code_columns = {
        name: (
            null_if_marker(name)
            if name in licenses.columns
            else F.lit(None).cast("string")
        )
        for name in ("license_type", "license_subtype")
    }
    code_counts = aggregate(
        licenses.withColumns(code_columns),
        list(code_columns),
        "count(*) AS licenses",
        "min(row_ord) AS first_ord",
    )
    share = F.col("licenses") / licenses.selectExpr("count(*)").scalar()
    return code_counts.filter(first_category(profile).isNull()).select(
        *code_columns, "licenses", share.alias("share"), "first_ord"
    )


def find_duplicate_license_numbers(
    licenses: DataFrame, profile: StateProfile
) -> DataFrame:
    """Find license numbers that appear on multiple records.

    `versions` is 1 for exact duplicates and greater than 1 for conflicting records.
    """
    versions = aggregate(
        replace_null_markers(licenses).filter("license_number IS NOT NULL"),
        profile.layout.columns,
        "count(*) AS records",
        "min(row_ord) AS first_ord",
    )
    return aggregate(
        versions,
        ["license_number"],
        "sum(records) AS records",
        "count(*) AS versions",
        "min(first_ord) AS first_ord",
    ).filter("records > 1")


def find_direction_collisions(licenses: DataFrame) -> DataFrame:
    """Find Florida locations that merge addresses such as 100 N Oak St and 100 S Oak St."""
    with_directionals = florida.filter_eligible_licenses(licenses).withColumn(
        "dropped", extract_directionals("respaced")
    )
    # At most two of the eight directionals are dropped per address, so `collect_list` stays small.
    directional_counts = aggregate(
        with_directionals, [*KEY, "dropped"], "count(*) AS records"
    )
    return aggregate(
        directional_counts,
        KEY,
        "array_join(sort_array(collect_list(dropped)), ',') AS directions",
        "sum(records) AS records",
        "sum(if(dropped IS NULL, records, 0)) AS undirected_records",
    ).filter("contains(directions, ',')")


def evaluate_backfill_accuracy(licenses: DataFrame, outlets: DataFrame) -> DataFrame:
    """Evaluate both Texas backfills, using records that have their own address as ground truth.

    Returns one row per `address_source` and feed, with the number of matched records and how many
    get the correct street and ZIP. Matches between a shop and its own record, or an exact duplicate
    of it, are excluded.
    """
    record_hash = F.sha2(F.to_json(F.struct(*TEXAS.layout.columns)), 256)
    cleaned = texas.with_own_address(licenses).withColumn("record", record_hash)
    ground_truth = cleaned.filter("reject_reason IS NULL").select(
        "row_ord",
        "record",
        "source_file",
        "business_name",
        licensee_key("licensee_name").alias("match_key"),
        F.col("address_clean").alias("own_address"),
        "own_zip",
    )
    donors = texas.select_address_donors(cleaned, per=["record"]).withColumnRenamed(
        "record", "donor"
    )
    shop_lookup = first_per_key(donors, ["business_name"], ["donor_ord"])
    outlet_lookup = with_address(
        texas.build_outlet_lookup(outlets), "outlet_address", F.lit(None)
    ).select(
        "match_key",
        F.col("address_clean").alias("outlet_address"),
        "outlet_ord",
        "outlet_zip",
    )
    joined = lookup_join_all(
        ground_truth,
        [(shop_lookup, ["business_name"]), (outlet_lookup, ["match_key"])],
        "row_ord",
    )
    comparisons = joined.selectExpr(
        "source_file",
        """stack(2,
               'shop', donor != record, address_clean = own_address, shop_zip = own_zip,
               'registry', outlet_ord IS NOT NULL, outlet_address = own_address,
                   left(outlet_zip, 5) = own_zip
           ) AS (address_source, tested, same_street, same_zip)""",
    )
    return aggregate(
        comparisons.filter("tested"),
        ["address_source", "source_file"],
        "count(*) AS tested_rows",
        "count_if(same_street) AS same_street",
        "count_if(same_zip) AS same_zip",
    )


def find_misplaced_backfills(licenses: DataFrame, outlets: DataFrame) -> DataFrame:
    """Find Texas gold locations whose backfilled street comes from a ZIP other than the record's.

    The street rarely exists in the record's ZIP, so the location repeatedly fails to geocode.
    """
    cleaned = texas.stage_addresses(licenses)
    lookups = texas.build_shop_lookup(cleaned), texas.build_outlet_lookup(outlets)
    location_counts = locations.count_by_location(
        texas.resolve_addresses(cleaned, *lookups).filter("placed"), TEXAS
    )
    backfilled = texas.join_backfill_sources(cleaned, *lookups).selectExpr(
        "coalesce(address_clean, outlet_address) AS address_clean",
        "own_city AS city_clean",
        "own_zip AS zip_clean",
        "left(if(donor_ord IS NULL, outlet_zip, shop_zip), 5) AS street_zip",
    )
    zip_mismatches = backfilled.filter("zip_clean != street_zip")
    return aggregate(zip_mismatches, backfilled.columns, "count(*) AS records").join(
        locations.to_gold(location_counts, TEXAS),
        ["address_clean", "city_clean", "zip_clean"],
        "left_semi",
    )


def suggest_city_corrections(
    licenses: DataFrame, state: str, min_count: int = 3
) -> DataFrame:
    """Suggest the ZIP's majority city for each record whose city differs from it."""
    records = (
        replace_null_markers(licenses.filter(F.col("state") == state))
        .filter(F.col("zip").rlike(r"^\d{5}"))
        .select("row_ord", zip5("zip").alias("zip5"), F.col("city").alias("old_city"))
    )
    normalized = records.withColumn("new_city", strip_and_upper("old_city")).filter(
        "new_city != ''"
    )
    city_counts = aggregate(normalized, ["zip5", "new_city"], "count(*) AS votes")
    majority_cities = (
        last_per_key(city_counts, ["zip5"], ["votes"], "sum(votes) AS all_votes")
        .filter(f"votes >= {min_count} AND 2 * votes > all_votes")
        .selectExpr("zip5", "new_city", "votes / all_votes AS share")
    )
    return (
        lookup_join(
            records,
            materialize_for_size_estimate(majority_cities),
            ["zip5"],
            spread_by="row_ord",
            how="inner",
        )
        .filter("old_city IS DISTINCT FROM new_city")
        .select("row_ord", "zip5", "old_city", "new_city", "share")
    )


def with_violations(points: DataFrame) -> DataFrame:
    """Return the state export rows with a `violations` array of failed validation rules."""
    exported = points.filter(F.col("state").isin(*STATES)).withColumn(
        "place", F.struct(*KEY)
    )
    key_counts = aggregate(
        exported, ["place"], "min(point_id) AS first_id", "count(*) AS copies"
    )
    expected_total = F.coalesce(
        *[
            F.when(F.col("state") == code, total_licenses(p))
            for code, p in STATES.items()
        ]
    )
    rules = {
        "missing_key": F.expr(
            " OR ".join(f"coalesce({name}, '') = ''" for name in KEY)
        ),
        "repeated_key": F.expr("point_id > first_id"),
        "outside_box": ~in_state_bbox("state"),
        "wrong_total": F.col("total_licenses") != expected_total,
        "wrong_type": F.col("address_type")
        != address_type("address_clean", "total_licenses"),
    }
    violations = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
    duplicate_keys = materialize_for_size_estimate(key_counts.filter("copies > 1"))
    joined = lookup_join(exported, duplicate_keys, ["place"], spread_by="point_id")
    return joined.select(*points.columns, violations.alias("violations"))


def stratified_sample(
    locations: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `size` locations per state and address type, each with its sampling `weight`.

    Rows are selected by a seeded hash of the id, so the sample is independent of partitioning and
    row order.
    """
    stratum_keys = ["source_state", "address_type"]
    sample_order = [F.xxhash64(F.lit(seed), "location_id"), F.col("location_id")]
    sampled = top_per_key(locations, stratum_keys, sample_order, size)
    weights = aggregate(
        locations, stratum_keys, f"count(*) / least(count(*), {size}) AS weight"
    )
    return sampled.join(weights, stratum_keys).select(
        "location_id", *stratum_keys, "address_clean", "weight"
    )
