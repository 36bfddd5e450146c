"""Fuzzy matching of licenses, shops, taxpayers and names."""

from pyspark.sql import DataFrame, SparkSession

from license_atlas.operators import matching
from license_atlas.operators.groups import union_by_name
from license_atlas.operators.market import business_name_key
from license_atlas.operators.similarity import find_similar_pairs
from license_atlas.sources.inputs import Inputs


def local_shop_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill chain employees' addresses, preferring a branch in the same ZIP or city."""
    return matching.match_nearest_branches(Inputs(spark, data_dir)["tx_licenses"])


def fuzzy_shop_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill addresses from shops whose normalized business name is within edit distance 1."""
    return matching.match_misspelled_shops(Inputs(spark, data_dir)["tx_licenses"])


def registry_match_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match Texas licensees without an address to tax outlets by name, ignoring word order."""
    inputs = Inputs(spark, data_dir)
    return matching.match_outlets_ignoring_word_order(
        inputs["tx_licenses"], inputs["tax_outlets"]
    )


def licensees_in_both_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licensees listed at one address in both states, which national totals double-count."""
    inputs = Inputs(spark, data_dir)
    return matching.find_cross_state_licensees(
        inputs["fl_licenses"], inputs["tx_licenses"]
    )


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group Texas establishments into connected components by shared owner or mailing address."""
    return matching.find_owner_networks(Inputs(spark, data_dir)["tx_licenses"])


def similar_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate business names across both states."""
    extracts = Inputs(spark, data_dir).licenses_by_state().values()
    return find_similar_pairs(
        union_by_name(df.select(business_name_key().alias("name")) for df in extracts)
    )
