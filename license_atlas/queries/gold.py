"""Per-state gold table jobs, plus queries for inspecting their intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from license_atlas.actions import run_per_state
from license_atlas.functions.licenses import category_flags, first_category
from license_atlas.operators import florida, locations, texas
from license_atlas.operators.groups import union_by_name
from license_atlas.operators.records import replace_null_markers
from license_atlas.plans.gold import build_florida, build_texas, merge_locations
from license_atlas.plans.warehouse import Warehouse
from license_atlas.profiles import FLORIDA, STATES, TEXAS
from license_atlas.queries import resolve_output_dir
from license_atlas.schemas import GOLD, KEY, schema_of
from license_atlas.sources.database import Database
from license_atlas.sources.inputs import Inputs


def gold_locations_fl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count Florida's active licenses per street address, and write the raw and gold tables."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    return build_florida(Inputs(spark, data_dir)["fl_licenses"], warehouse).rows


def gold_locations_tx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill Texas addresses, count licenses per address, and write the raw and gold tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    return build_texas(
        inputs["tx_licenses"], inputs.optional("tax_outlets"), warehouse
    ).rows


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each Florida address to house number, street and unit.

    PO boxes and addresses that are too short become null.
    """
    standardized = florida.with_location(Inputs(spark, data_dir)["fl_licenses"])
    return standardized.select("row_ord", "address_clean")


def fl_license_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Florida license's category and its outcome: included in gold, or why excluded."""
    outcomes = florida.with_outcome(Inputs(spark, data_dir)["fl_licenses"])
    category = first_category(FLORIDA).alias("category")
    return outcomes.select("row_ord", "raw_address", "outcome", category)


def audit_funnel_fl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Florida's input records, the records dropped by each rule, and the final locations."""
    return florida.build_funnel_report(
        florida.aggregate_with_funnel_counts(Inputs(spark, data_dir)["fl_licenses"])
    )


def tx_own_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Texas license's own address, city and ZIP, preferring business over mailing."""
    own_addresses = texas.with_own_address(Inputs(spark, data_dir)["tx_licenses"])
    return own_addresses.select(
        "row_ord", "raw_address", "address_clean", "own_city", "own_zip"
    )


def tx_license_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each Texas license's categories from its type text and subtype code."""
    return Inputs(spark, data_dir)["tx_licenses"].select(
        "row_ord", *category_flags(TEXAS)
    )


def shop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each Texas business name to the address of its first shop or school."""
    return texas.build_shop_lookup(
        texas.with_own_address(Inputs(spark, data_dir)["tx_licenses"])
    )


def backfill_from_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing Texas addresses from the first shop with a matching business name."""
    own_addresses = texas.stage_addresses(Inputs(spark, data_dir)["tx_licenses"])
    backfilled = texas.join_backfill_sources(
        own_addresses, texas.build_shop_lookup(own_addresses)
    )
    return backfilled.select(
        "row_ord", "donor_ord", "address_clean", "shop_city", "shop_zip"
    )


def backfill_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing Texas addresses with no shop match from the licensee's first tax outlet."""
    inputs = Inputs(spark, data_dir)
    own_addresses = texas.stage_addresses(inputs["tx_licenses"])
    outlets = texas.build_outlet_lookup(inputs.optional("tax_outlets"))
    backfilled = texas.join_backfill_sources(
        own_addresses, texas.build_shop_lookup(own_addresses), outlets
    )
    return backfilled.filter("donor_ord IS NULL").selectExpr(
        "row_ord",
        "match_key",
        "outlet_ord",
        "outlet_address AS address_clean",
        "outlet_city",
        "outlet_zip",
    )


def tx_resolved_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Texas license's final address and its source after both backfills."""
    inputs = Inputs(spark, data_dir)
    resolved = texas.resolve_license_addresses(
        inputs["tx_licenses"], inputs.optional("tax_outlets")
    )
    return resolved.select(*texas.RESOLVED_COLUMNS)


def audit_funnel_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing Texas addresses before and after each backfill, later drops, and locations."""
    inputs = Inputs(spark, data_dir)
    outlets = inputs.optional("tax_outlets")
    return texas.funnel(texas.tally(inputs["tx_licenses"], outlets), outlets)


def merge_gold_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge current locations into the stored table, and return those opened, closed or changed."""
    inputs = Inputs(spark, data_dir)
    current_gold = {
        "FL": florida.gold(inputs["fl_licenses"]),
        "TX": texas.gold(inputs["tx_licenses"], inputs.optional("tax_outlets")),
    }
    changes = merge_locations(
        locations.union_states(current_gold),
        inputs["stored_locations"].filter("address_clean IS NOT NULL"),
        Warehouse(spark, resolve_output_dir(spark, out_dir)),
    )
    return changes.select(*locations.STATE_KEY, "change_kind", "old_total", "new_total")


def consolidate_split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate stored locations whose keys differ only by case, padding or ZIP+4."""
    return locations.consolidate_locations(Inputs(spark, data_dir)["stored_locations"])


def gold_database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each state's gold table in the SQL database, and read back its mappable rows."""
    database = Database.from_settings(spark)
    stored = Inputs(spark, data_dir)["stored_locations"]
    for state in STATES:
        schema = schema_of("location_id", *GOLD[state].names)
        database.replace_gold(
            state, stored.filter(stored.source_state == state), schema
        )
    read_back = union_by_name(run_per_state(spark, STATES, database.read_gold).values())
    return read_back.select("location_id", *KEY, *locations.MEASURES, "address_type")


def raw_snapshots_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each state's raw database table with its full extract, and read both back."""
    database = Database.from_settings(spark)
    for state, licenses in Inputs(spark, data_dir).licenses_by_state().items():
        database.replace_raw(state, replace_null_markers(licenses))
    return locations.union_states(run_per_state(spark, STATES, database.read_raw))
