"""Texas transforms: count every license and backfill missing addresses from shops or tax outlets.

`row_ord` alone determines which shop or outlet is first. Where a function takes `per`, addresses
are backfilled only between rows with the same values in those columns, such as the download date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import (
    extract_locality_city,
    extract_locality_zip,
    contains_po_box,
)
from license_atlas.functions.names import licensee_key
from license_atlas.functions.text import strip_and_upper
from license_atlas.operators import locations
from license_atlas.operators.groups import (
    aggregate,
    first_per_key,
    union_by_name,
    sum_exprs,
)
from license_atlas.operators.joins import lookup_join_all
from license_atlas.operators.records import (
    Standardizer,
    standardize_by_grammar,
    replace_null_markers,
    with_address,
)
from license_atlas.profiles import TEXAS
from license_atlas.sources.scratch import stage

# The feeds whose records are places rather than people.
DONOR_FEEDS = ("establishments", "barber_schools", "cosmo_schools")

RESOLVED_COLUMNS = [
    "row_ord",
    "address_source",
    "address_clean",
    "city_clean",
    "zip_clean",
]

# Maps each audit counter to its predicate on the resolved licenses.
_FUNNEL_COUNTERS = {
    "missing_before": "address_source != 'own'",
    "shop_matches": "address_source = 'shop'",
    "missing_after_shops": "address_source IN ('registry', 'none')",
    "registry_matches": "address_source = 'registry'",
    "address_loss": "address_source = 'none'",
    "locality_loss": "address_source != 'none' AND NOT placed",
}


def with_own_address(
    licenses: DataFrame, standardize: Standardizer = standardize_by_grammar
) -> DataFrame:
    """Add each record's own address, `own_city` and `own_zip`.

    Each business address field falls back to the mailing address field only when null. A business
    PO box does not trigger the fallback.
    """
    line1, line2, locality = (
        F.coalesce(f"business_{field}", f"mailing_{field}")
        for field in ("line1", "line2", "locality")
    )
    standardized = with_address(
        replace_null_markers(licenses), line1, line2, standardize
    )
    return standardized.withColumns(
        {
            "own_city": extract_locality_city(locality),
            "own_zip": extract_locality_zip(locality),
        }
    )


def stage_addresses(
    licenses: DataFrame,
    standardize: Standardizer = standardize_by_grammar,
    per: Sequence[str] = (),
) -> DataFrame:
    """Stage the `with_own_address` columns used for backfill, to read and parse the extract once.

    The output is partitioned by `reject_reason`, so each step reads only the records it needs:
    those with an address or those without.
    """
    license_cols = [
        "source_file",
        "licensee_name",
        "business_name",
        "license_type",
        "license_subtype",
    ]
    address_cols = ["address_clean", "own_city", "own_zip", "reject_reason"]
    records = with_own_address(licenses, standardize).selectExpr(
        *per, "row_ord", *license_cols, *address_cols
    )
    return stage(records, partition_by=["reject_reason"])


def filter_missing_address(records: DataFrame) -> DataFrame:
    return records.filter("reject_reason IS NOT NULL").drop("address_clean")


def select_address_donors(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Select the shops and schools with a business name and a valid address to backfill from."""
    return records.filter(
        f"source_file IN {DONOR_FEEDS} AND business_name IS NOT NULL AND reject_reason IS NULL"
    ).selectExpr(
        *per,
        "business_name",
        "row_ord AS donor_ord",
        "address_clean",
        "own_city AS shop_city",
        "own_zip AS shop_zip",
    )


def build_shop_lookup(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the first address donor for each business name, with the donor count in `donors`."""
    donors = select_address_donors(records, per)
    first_donors = first_per_key(
        donors, [*per, "business_name"], ["donor_ord"], "count(*) AS donors"
    )
    return first_donors.select(*donors.columns, "donors")


def build_outlet_lookup(outlets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the first outlet for each taxpayer name, if it has a street address.

    If the first outlet is a PO box, later ones are not used, as they may be anywhere in the state.
    """
    keyed_outlets = replace_null_markers(outlets).select(
        *per,
        strip_and_upper("taxpayer_name").alias("match_key"),
        F.col("row_ord").alias("outlet_ord"),
        "outlet_address",
        "outlet_city",
        "outlet_zip",
    )
    first_outlets = first_per_key(keyed_outlets, [*per, "match_key"], ["outlet_ord"])
    return first_outlets.filter(~contains_po_box("outlet_address"))


def join_backfill_sources(
    records: DataFrame,
    shops: DataFrame,
    outlets: DataFrame | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Join the records without an address to the shop lookup and, if given, the outlet lookup.

    Shops are matched on business name and outlets on licensee name.
    """
    missing_address = filter_missing_address(records).withColumn(
        "match_key", licensee_key("licensee_name")
    )
    lookups = [(shops.drop("donors"), [*per, "business_name"])]
    if outlets is not None:
        lookups.append((outlets, [*per, "match_key"]))
    return lookup_join_all(missing_address, lookups, spread_by="row_ord")


def resolve_addresses(
    records: DataFrame, shops: DataFrame, outlets: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add each record's location key, `address_source`, and whether the key is complete (`placed`).

    The source is `own`, `shop`, `registry` or `none`. A backfilled record keeps its own city and
    ZIP where present. Only the records without an address pass through the joins.
    """
    license_cols = ["licensee_name", "business_name", "license_type", "license_subtype"]
    common_exprs = [*per, "row_ord", *license_cols, f"'{TEXAS.code}' AS state"]
    own_address_records = records.filter("reject_reason IS NULL").selectExpr(
        *common_exprs,
        "'own' AS address_source",
        "address_clean",
        "own_city AS city_clean",
        "own_zip AS zip_clean",
    )
    backfilled_records = join_backfill_sources(records, shops, outlets, per).selectExpr(
        *common_exprs,
        """CASE WHEN donor_ord IS NOT NULL THEN 'shop'
                WHEN outlet_ord IS NOT NULL THEN 'registry'
                ELSE 'none' END AS address_source""",
        "coalesce(address_clean, outlet_address) AS address_clean",
        "coalesce(own_city, if(donor_ord IS NULL, outlet_city, shop_city)) AS city_clean",
        "coalesce(own_zip, if(donor_ord IS NULL, outlet_zip, shop_zip)) AS zip_clean",
    )
    has_location = (
        "address_source != 'none' AND city_clean IS NOT NULL AND zip_clean IS NOT NULL"
    )
    return own_address_records.unionByName(backfilled_records).withColumn(
        "placed", F.expr(has_location)
    )


def resolve_license_addresses(
    licenses: DataFrame,
    outlets: DataFrame,
    standardize: Standardizer = standardize_by_grammar,
    per: Sequence[str] = (),
) -> DataFrame:
    """Run `resolve_addresses` on a raw extract and raw registry, taking shops from the extract."""
    records = stage_addresses(licenses, standardize, per)
    return resolve_addresses(
        records, build_shop_lookup(records, per), build_outlet_lookup(outlets, per), per
    )


def gold(
    licenses: DataFrame,
    outlets: DataFrame,
    standardize: Standardizer = standardize_by_grammar,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build the gold table, separately for each value of the `per` columns if given."""
    located = resolve_license_addresses(licenses, outlets, standardize, per).filter(
        "placed"
    )
    return locations.to_gold(
        locations.count_by_location(located, TEXAS, per=per), TEXAS, per
    )


def tally(
    licenses: DataFrame,
    outlets: DataFrame,
    standardize: Standardizer = standardize_by_grammar,
) -> DataFrame:
    """Aggregate licenses by location, including the audit counters that `funnel` sums."""
    counters = [
        f"count_if({condition}) AS {name}"
        for name, condition in _FUNNEL_COUNTERS.items()
    ]
    return locations.count_with_unplaced(
        resolve_license_addresses(licenses, outlets, standardize), TEXAS, *counters
    )


def funnel(location_counts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Build the single-row audit funnel report.

    Counts missing addresses before and after each backfill, rows dropped at each later step, and
    the remaining locations.
    """
    registry_count = aggregate(outlets, [], "count(*) AS registry_rows")
    in_gold = "address_clean IS NOT NULL AND total_licenses > 0"
    zero_total = "address_clean IS NOT NULL AND total_licenses = 0"
    return aggregate(
        union_by_name([location_counts, registry_count]),
        [],
        "coalesce(sum(records), 0) AS raw_rows",
        *sum_exprs(["registry_rows", *_FUNNEL_COUNTERS]),
        f"sum(if({zero_total}, records, 0)) AS zero_total_loss",
        f"sum(if({in_gold}, records, 0)) AS kept_rows",
        f"count_if({in_gold}) AS locations",
    )
