"""Process daily Florida license updates, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.addresses import zip5
from license_atlas.functions.licenses import update_status
from license_atlas.operators.groups import first_per_key, last_per_key, union_by_name
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.ordering import with_group_position
from license_atlas.operators.records import replace_null_markers, with_address
from license_atlas.schemas import UPDATE_FIELDS

LICENSE_KEY = ["license_number"]

# The latest update by these columns takes precedence, regardless of arrival time.
VERSION_COLUMNS = ["extracted_at", "update_id"]


def numbered(records: DataFrame) -> DataFrame:
    """Replace null markers and keep the records that have a license number."""
    return replace_null_markers(records).filter("license_number IS NOT NULL")


def get_latest_updates(updates: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return the latest update per license number, with any aggregates over all its updates."""
    return last_per_key(updates, LICENSE_KEY, VERSION_COLUMNS, *agg_exprs)


def filter_newer_updates(
    latest_updates: DataFrame, applied_updates: DataFrame
) -> DataFrame:
    """Keep the updates that are newer than every applied update for the same license."""
    version = F.struct(*VERSION_COLUMNS)
    applied_versions = applied_updates.groupBy(*LICENSE_KEY).agg(
        F.max(version).alias("known")
    )
    is_newer = F.col("known").isNull() | (version > F.col("known"))
    return (
        latest_updates.join(applied_versions, LICENSE_KEY, "left")
        .filter(is_newer)
        .drop("known")
    )


def get_upsert_records(latest_updates: DataFrame) -> DataFrame:
    return latest_updates.filter("change_kind != 'delete'").selectExpr(
        "'update' AS origin", "update_id AS origin_id", *UPDATE_FIELDS
    )


def apply_updates(extract: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply each update as an upsert or delete of all its license's records in the extract."""
    unchanged = lookup_join(
        extract,
        latest_updates.select(*LICENSE_KEY),
        LICENSE_KEY,
        "row_ord",
        how="left_anti",
    )
    extract_records = unchanged.selectExpr(
        "'extract' AS origin", "row_ord AS origin_id", *UPDATE_FIELDS
    )
    return extract_records.unionByName(get_upsert_records(latest_updates))


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build each license's SCD Type 2 status history, with no gaps or overlaps between periods."""
    statuses = numbered(updates).select(
        *LICENSE_KEY, *VERSION_COLUMNS, update_status().alias("status")
    )
    latest_per_extract = last_per_key(
        statuses, [*LICENSE_KEY, "extracted_at"], ["update_id"]
    )
    period_starts = (
        with_group_position(
            latest_per_extract, LICENSE_KEY, ["extracted_at"], carry=["status"]
        )
        .filter("previous.status IS DISTINCT FROM status")
        .selectExpr(
            *LICENSE_KEY,
            "extracted_at AS valid_from",
            "status",
            "group_size - position AS remaining",
        )
    )
    # Ordering by remaining updates is reverse chronological, so `previous` is the next period.
    return with_group_position(
        period_starts, LICENSE_KEY, ["remaining"], carry=["valid_from", "remaining"]
    ).selectExpr(
        *LICENSE_KEY,
        "valid_from",
        "previous.valid_from AS valid_to",
        "status",
        "remaining - coalesce(previous.remaining, 0) AS updates",
    )


def detect_address_changes(licenses: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that change a license's standardized address or five-digit ZIP."""
    input_cols = [*LICENSE_KEY, "address_line1", "address_line2", "zip"]
    upserts = (
        numbered(updates)
        .filter("change_kind != 'delete'")
        .select(*input_cols, *VERSION_COLUMNS)
    )
    originals = first_per_key(
        numbered(licenses).select(*input_cols, "row_ord"), LICENSE_KEY, ["row_ord"]
    )
    updated_originals = originals.join(
        upserts.select(*LICENSE_KEY).distinct(), LICENSE_KEY, "left_semi"
    )

    # Original records have a null version, which sorts before all updates.
    addresses = (
        with_address(union_by_name([updated_originals, upserts.distinct()]))
        .filter("reject_reason IS NULL AND zip IS NOT NULL")
        .select(
            *LICENSE_KEY, *VERSION_COLUMNS, "address_clean", zip5("zip").alias("zip5")
        )
    )
    return (
        with_group_position(
            addresses, LICENSE_KEY, VERSION_COLUMNS, carry=["address_clean", "zip5"]
        )
        .filter("previous != struct(address_clean, zip5)")
        .selectExpr(
            "update_id",
            "license_number",
            "extracted_at AS moved_at",
            "previous.address_clean AS old_address",
            "previous.zip5 AS old_zip",
            "address_clean AS new_address",
            "zip5 AS new_zip",
        )
    )
