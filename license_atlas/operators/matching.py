"""Looser record matching than the gold jobs use, for address backfill and owner resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import first_five_digits, contains_po_box
from license_atlas.functions.names import (
    token_sorted_name,
    licensee_key,
    normalize_name,
)
from license_atlas.functions.text import strip_and_upper, null_if_empty
from license_atlas.operators import texas
from license_atlas.operators.components import (
    links_by_shared_key,
    with_component_totals,
)
from license_atlas.operators.groups import aggregate, first_per_key
from license_atlas.operators.joins import lookup_join, lookup_join_all
from license_atlas.operators.locations import union_states
from license_atlas.operators.records import replace_null_markers, with_address
from license_atlas.operators.similarity import PATTERN, explode_wildcard_patterns
from license_atlas.sources.scratch import stage


def match_nearest_branches(licenses: DataFrame) -> DataFrame:
    """Match Texas records without an address to a branch with the same business name.

    Prefers a branch in the same ZIP, then one in the same city, then any branch.
    """
    cleaned = texas.with_own_address(licenses)
    branches = stage(
        texas.select_address_donors(cleaned).withColumns(
            {"zip": F.col("shop_zip"), "city": null_if_empty(F.upper("shop_city"))}
        )
    )
    missing_address = texas.filter_missing_address(cleaned).selectExpr(
        "row_ord", "business_name", "own_zip AS zip", "upper(own_city) AS city"
    )
    lookups = []
    for level, area_keys in {"zip": ["zip"], "city": ["city"], "name": []}.items():
        join_keys = ["business_name", *area_keys]
        first_donor_expr = (
            f"min(struct(donor_ord, address_clean, '{level}' AS level)) AS by_{level}"
        )
        lookups.append((aggregate(branches, join_keys, first_donor_expr), join_keys))
    matched = lookup_join_all(missing_address, lookups, spread_by="row_ord").filter(
        "by_name IS NOT NULL"
    )
    return matched.withColumn(
        "best", F.coalesce("by_zip", "by_city", "by_name")
    ).selectExpr(
        "row_ord",
        "best.level AS match_level",
        "best.donor_ord",
        "best.address_clean",
        "best.donor_ord != by_name.donor_ord AS differs_from_first",
    )


def match_misspelled_shops(licenses: DataFrame, min_length: int = 5) -> DataFrame:
    """Fuzzy-match Texas records with no exact shop match to a shop name within one edit."""

    def with_normalized_name(df: DataFrame) -> DataFrame:
        return df.withColumn("name", strip_and_upper("business_name")).filter(
            f"length(name) >= {min_length}"
        )

    cleaned = texas.with_own_address(licenses)
    shops = stage(with_normalized_name(texas.build_shop_lookup(cleaned)))
    missing_address = with_normalized_name(
        texas.filter_missing_address(cleaned).select("row_ord", "business_name")
    )
    exact_names = shops.select("business_name")
    unmatched = stage(
        lookup_join(
            missing_address, exact_names, ["business_name"], "row_ord", how="left_anti"
        )
    )

    # Match each distinct name once, and keep only the first shop per wildcard pattern.
    names = aggregate(unmatched, ["name"], "min(row_ord) AS name_id")
    first_donor_expr = "min(donor_ord) AS donor_ord"
    exact_matches = names.join(aggregate(shops, ["name"], first_donor_expr), "name")
    shop_patterns = explode_wildcard_patterns(shops.select("name", "donor_ord"), "name")
    # Size estimates ignore the pattern explode, so force a sort-merge join to prevent a broadcast.
    pattern_lookup = aggregate(shop_patterns, PATTERN, first_donor_expr).hint("merge")
    pattern_matches = explode_wildcard_patterns(names, "name").join(
        pattern_lookup, PATTERN
    )
    fuzzy_matches = aggregate(pattern_matches, ["name_id"], first_donor_expr)
    candidates = exact_matches.selectExpr(
        "name", "0 AS edits", "donor_ord"
    ).unionByName(
        names.join(fuzzy_matches, "name_id").selectExpr(
            "name", "1 AS edits", "donor_ord"
        )
    )
    shop_details = shops.selectExpr(
        "donor_ord", "business_name AS shop_name", "address_clean"
    )
    best_matches = first_per_key(candidates, ["name"], ["edits", "donor_ord"]).join(
        shop_details, "donor_ord"
    )
    return lookup_join(
        unmatched, best_matches, ["name"], spread_by="row_ord", how="inner"
    ).select("row_ord", "donor_ord", "shop_name", "address_clean", "edits")


def match_outlets_ignoring_word_order(
    licenses: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Match Texas records without an address to the first non-PO-box outlet by token-sorted name.

    `taxpayers` counts the distinct taxpayers with that name, which exposes ambiguous matches.
    """
    address_columns = ["outlet_address", "outlet_city", "outlet_zip"]
    street_outlets = (
        replace_null_markers(outlets)
        .filter(~contains_po_box("outlet_address"))
        .withColumn("words", null_if_empty(token_sorted_name("taxpayer_name")))
    )
    outlet_lookup = aggregate(
        street_outlets,
        ["words"],
        f"min(struct(row_ord AS outlet_ord, {', '.join(address_columns)})) AS outlet",
        "count(DISTINCT taxpayer_number) AS taxpayers",
    )
    missing_address = texas.filter_missing_address(
        texas.with_own_address(licenses)
    ).select("row_ord", token_sorted_name("licensee_name").alias("words"))
    matched = lookup_join(
        missing_address, outlet_lookup, ["words"], spread_by="row_ord", how="inner"
    )
    return matched.select("row_ord", "outlet.*", "taxpayers")


def find_cross_state_licensees(
    florida_licenses: DataFrame, texas_licenses: DataFrame
) -> DataFrame:
    """Find licensees that appear in both states with the same name and mailing address."""

    def select_match_keys(
        licenses: DataFrame, line1: str, line2: str, zip_column: str
    ) -> DataFrame:
        return with_address(replace_null_markers(licenses), line1, line2).select(
            normalize_name("licensee_name").alias("name_key"),
            "address_clean",
            first_five_digits(zip_column).alias("zip5"),
        )

    combined = union_states(
        {
            "FL": select_match_keys(
                florida_licenses, "address_line1", "address_line2", "zip"
            ),
            "TX": select_match_keys(
                texas_licenses, "mailing_line1", "mailing_line2", "mailing_locality"
            ),
        }
    )
    has_complete_key = "name_key != '' AND address_clean != '' AND zip5 IS NOT NULL"
    return aggregate(
        combined,
        ["name_key", "address_clean", "zip5"],
        f"count_if({has_complete_key} AND source_state = 'FL') AS fl_records",
        f"count_if({has_complete_key} AND source_state = 'TX') AS tx_records",
    ).filter("fl_records > 0 AND tx_records > 0")


def find_owner_networks(licenses: DataFrame) -> DataFrame:
    """Group Texas establishments into connected components by shared owner or mailing address."""
    establishments = replace_null_markers(
        licenses.filter("source_file = 'establishments'")
    )
    owner_key = F.concat(F.lit("owner "), null_if_empty(licensee_key("licensee_name")))
    mailing_key = F.when(
        F.col("address_clean").rlike(r"^\d"),
        F.concat(
            F.lit("mailbox "), first_five_digits("mailing_locality"), "address_clean"
        ),
    )
    link_keys = stage(
        with_address(establishments, "mailing_line1", "mailing_line2")
        .select("row_ord", F.explode(F.array(owner_key, mailing_key)).alias("tie"))
        .filter("tie IS NOT NULL")
    )
    return with_component_totals(
        establishments.select("row_ord"),
        "row_ord",
        links_by_shared_key(link_keys, "row_ord", ["tie"]),
        "min(row_ord) AS network_id",
        "count(*) AS network_size",
    ).drop("component")
