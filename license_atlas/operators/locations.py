"""Location-level aggregation of license counts by street address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import address_type, zip5
from license_atlas.functions.licenses import in_category, total_licenses
from license_atlas.functions.text import strip_and_upper
from license_atlas.operators.groups import aggregate, union_by_name, sum_exprs
from license_atlas.profiles import StateProfile
from license_atlas.schemas import COUNTS, GOLD, KEY

MEASURES = ["total_licenses", *COUNTS]
STATE_KEY = ["source_state", *KEY]
REPAIRED_KEY_EXPRS = {
    n: f"if(endswith({n}, '.0'), left({n}, length({n}) - 2), {n})" for n in KEY
}


def count_by_location(
    licenses: DataFrame, profile: StateProfile, *agg_exprs: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per location key with the state's category counts and `total_licenses`."""
    count_exprs = [
        F.count_if(in_category(category, profile)).alias(category.count_column)
        for category in profile.categories
    ]
    location_counts = licenses.groupBy(*per, *KEY).agg(
        *count_exprs, *map(F.expr, agg_exprs)
    )
    return location_counts.withColumn("total_licenses", total_licenses(profile))


def count_with_unplaced(
    licenses: DataFrame, profile: StateProfile, *agg_exprs: str
) -> DataFrame:
    """Like `count_by_location`, but group all licenses that are not `placed` under one null key.

    This yields both the location counts and the audit's rejection counts in a single scan.
    """
    key_exprs = {name: F.expr(f"if(placed, {name}, NULL)") for name in KEY}
    return count_by_location(
        licenses.withColumns(key_exprs), profile, "count(*) AS records", *agg_exprs
    )


def to_gold(
    location_counts: DataFrame, profile: StateProfile, per: Sequence[str] = ()
) -> DataFrame:
    """Convert location counts to rows of the state's gold table."""
    if not profile.keeps_zero_totals:
        location_counts = location_counts.filter("total_licenses > 0")
    return with_address_type(location_counts).selectExpr(
        *per, *GOLD[profile.code].names
    )


def with_address_type(locations: DataFrame) -> DataFrame:
    return locations.withColumn(
        "address_type", address_type("address_clean", "total_licenses")
    )


def union_states(dfs_by_state: dict[str, DataFrame]) -> DataFrame:
    """Union per-state DataFrames, tagging each row with its `source_state`."""
    return union_by_name(
        df.selectExpr(f"'{code}' AS source_state", "*")
        for code, df in dfs_by_state.items()
    )


def repair_keys(df: DataFrame) -> DataFrame:
    """Strip one trailing `.0`, an artifact of upstream type inference, from each key column."""
    return df.withColumns(
        {name: F.expr(expr) for name, expr in REPAIRED_KEY_EXPRS.items()}
    )


def consolidate_locations(locations: DataFrame) -> DataFrame:
    """Merge locations that differ only in case, padding or ZIP+4, and recompute `address_type`."""
    key_exprs = {
        name: strip_and_upper(name) for name in ("address_clean", "city_clean", "state")
    }
    zip5_expr = zip5(F.regexp_replace("zip_clean", r"\.0\z", ""))
    normalized = locations.filter("address_clean IS NOT NULL").withColumns(
        {**key_exprs, "zip5": zip5_expr}
    )
    keys = ["source_state", *key_exprs, "zip5"]
    return with_address_type(
        aggregate(normalized, keys, "count(*) AS merged_rows", *sum_exprs(MEASURES))
    )


def sum_by_repaired_key(locations: DataFrame) -> DataFrame:
    """Sum the measures by `source_state` and repaired location key."""
    return with_address_type(
        aggregate(repair_keys(locations), STATE_KEY, *sum_exprs(MEASURES))
    )


def diff_locations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return `opened`, `closed` and `changed` locations with their new counts and both totals.

    Each input must have one row per `source_state` and location key.
    """
    measures = f"struct({', '.join(MEASURES)})"
    before = old.selectExpr(*STATE_KEY, f"{measures} AS old")
    after = new.selectExpr(*STATE_KEY, f"{measures} AS new", "address_type")
    return (
        before.join(after, STATE_KEY, "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *STATE_KEY,
            """CASE WHEN old IS NULL THEN 'opened'
                    WHEN new IS NULL THEN 'closed'
                    ELSE 'changed' END AS change_kind""",
            "old.total_licenses AS old_total",
            "new.total_licenses AS new_total",
            "new.*",
            "address_type",
        )
    )
