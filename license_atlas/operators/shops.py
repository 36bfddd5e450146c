"""Shop listings for licensed locations, and detection of unlicensed outlets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import first_five_digits
from license_atlas.functions.licenses import in_category
from license_atlas.functions.text import strip_and_upper, null_if_empty
from license_atlas.operators import florida, texas
from license_atlas.operators.groups import aggregate, union_by_name
from license_atlas.operators.locations import REPAIRED_KEY_EXPRS
from license_atlas.operators.records import replace_null_markers, with_address
from license_atlas.profiles import BEAUTY_TRADES, FLORIDA, TEXAS, StateProfile
from license_atlas.schemas import KEY, POINT
from license_atlas.sources.scratch import stage


def build_shop_listings(
    florida_licenses: DataFrame,
    texas_licenses: DataFrame,
    outlets: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Return one row per in-state gold location with a salon or barbershop.

    `business_name` is the most frequent name among the shop records, with ties broken by earliest
    record. `holder_name` is the licensee on the earliest record with that name. `businesses` and
    `staff` count distinct names. `points` must have one row per repaired key.
    """
    florida_records = florida.filter_eligible_licenses(florida_licenses).filter(
        f"state = '{FLORIDA.code}'"
    )
    texas_records = texas.resolve_license_addresses(texas_licenses, outlets).filter(
        "placed"
    )
    records = stage(
        union_by_name(
            [
                _classify_license_roles(florida_records, FLORIDA),
                _classify_license_roles(texas_records, TEXAS),
            ]
        )
    )

    # Pre-aggregate by name so that a skewed location's records are never all sent to one task.
    name_counts = aggregate(
        records.filter("is_shop"),
        [*KEY, "business_name"],
        "count(*) AS records",
        "min(struct(row_ord, licensee_name)) AS first",
    )
    shops = aggregate(
        name_counts,
        KEY,
        """min(struct(business_name IS NULL, -records, first.row_ord,
                      business_name, first.licensee_name AS holder_name)) AS chosen""",
        "count(business_name) AS businesses",
    )
    totals = aggregate(
        records,
        KEY,
        "sum(licenses) AS total_licenses",
        "count(DISTINCT if(is_staff, licensee_name, NULL)) AS staff",
    )
    repaired_key = F.struct(
        *[F.expr(expr).alias(name) for name, expr in REPAIRED_KEY_EXPRS.items()]
    )
    return (
        shops.join(totals, KEY)
        .withColumn("key", repaired_key)
        .join(points.select(F.struct(*KEY).alias("key"), *POINT), "key", "left")
        .select(
            *KEY,
            "total_licenses",
            "chosen.business_name",
            "chosen.holder_name",
            "businesses",
            "staff",
            *POINT,
        )
    )


def _classify_license_roles(licenses: DataFrame, profile: StateProfile) -> DataFrame:
    def count_category_matches(names: list[str]) -> Column:
        categories = [
            category for category in profile.categories if category.name in names
        ]
        return sum(
            F.when(in_category(category, profile), 1).otherwise(0)
            for category in categories
        )

    return licenses.select(
        *KEY,
        "row_ord",
        *[
            null_if_empty(strip_and_upper(name)).alias(name)
            for name in ("business_name", "licensee_name")
        ],
        (count_category_matches(["salon", "barbershop"]) > 0).alias("is_shop"),
        (count_category_matches(["barber", "cosmetologist"]) > 0).alias("is_staff"),
        count_category_matches(
            [c.name for c in profile.categories if c.in_total]
        ).alias("licenses"),
    )


def find_unlicensed_outlets(outlets: DataFrame, licenses: DataFrame) -> DataFrame:
    """Find beauty outlet addresses that no licensed Texas shop or school lists as its own.

    Each row has the address's first outlet, distinct `taxpayers` count and `practitioners` count.
    """
    address_keys = ["address_clean", "zip5"]
    beauty_outlets = replace_null_markers(outlets).filter(
        F.col("industry_code").isin(*BEAUTY_TRADES)
    )
    cleaned_outlets = with_address(
        beauty_outlets, "outlet_address", F.lit(None)
    ).withColumn("zip5", first_five_digits("outlet_zip"))
    outlet_locations = aggregate(
        cleaned_outlets.filter("address_clean RLIKE '^[0-9]' AND zip5 IS NOT NULL"),
        address_keys,
        "min(struct(row_ord AS outlet_ord, taxpayer_name, outlet_city)) AS first",
        "count(DISTINCT taxpayer_number) AS taxpayers",
    )
    licenses_with_address = texas.with_own_address(licenses).filter(
        "reject_reason IS NULL"
    )
    licensed_locations = aggregate(
        licenses_with_address.withColumnRenamed("own_zip", "zip5"),
        address_keys,
        f"bool_or(source_file IN {texas.DONOR_FEEDS}) AS has_shop",
        "count_if(source_file = 'practitioners') AS practitioners",
    )
    return (
        outlet_locations.join(licensed_locations, address_keys, "left")
        .filter("has_shop IS NOT TRUE")
        .selectExpr(
            *address_keys,
            "first.*",
            "taxpayers",
            "coalesce(practitioners, 0) AS practitioners",
        )
    )
