"""Schemas of the input tables and published output tables.

All feed fields are strings, so ZIP codes are never parsed as numbers and keep their leading zeros.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from license_atlas.profiles import FLORIDA, REGISTRY, STATES, TEXAS

KEY = ["address_clean", "city_clean", "state", "zip_clean"]
POINT = ["lat", "lon"]
COUNTS = list(
    dict.fromkeys(name for profile in STATES.values() for name in profile.counts)
)

UPDATE_FIELDS = [
    "license_number",
    "license_type",
    "licensee_name",
    "address_line1",
    "address_line2",
    "city",
    "state",
    "zip",
    "primary_status",
    "secondary_status",
]

# A column name has the same type in every table. Unlisted columns default to StringType.
_TYPED_COLUMNS: dict[DataType, list[str]] = {
    LongType(): [
        *COUNTS,
        "batch_no",
        "call_id",
        "file_id",
        "item_no",
        "label_id",
        "license_count",
        "license_ord",
        "line_id",
        "line_no",
        "location_id",
        "outlet_ord",
        "pair_id",
        "parse_id",
        "point_id",
        "records",
        "reply_id",
        "request_id",
        "row_ord",
        "total_licenses",
        "update_id",
        "updates",
    ],
    IntegerType(): ["http_status"],
    DoubleType(): POINT,
    DateType(): ["fetch_day"],
    TimestampType(): ["extracted_at", "fetched_at", "received_at", "sent_at"],
    BooleanType(): ["held_out", "is_match"],
    BinaryType(): ["line_bytes"],
    ArrayType(StringType()): ["tags"],
    ArrayType(StructType().add("word", StringType()).add("label", StringType())): [
        "tokens"
    ],
}
_TYPES = {
    name: data_type for data_type, names in _TYPED_COLUMNS.items() for name in names
}


def schema_of(*columns: str) -> StructType:
    """Build a schema from the given column names."""
    return StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in columns]
    )


_LOCATION = [*KEY, "total_licenses", *COUNTS, "address_type"]

INPUT_TABLES = {
    "fl_licenses": schema_of("row_ord", "source_file", *FLORIDA.layout.columns),
    "tx_licenses": schema_of("row_ord", "source_file", *TEXAS.layout.columns),
    "tax_outlets": schema_of(
        "row_ord", "taxpayer_number", *REGISTRY.columns, "industry_code"
    ),
    "feed_lines": schema_of(
        "line_id", "file_id", "feed", "fetched_at", "line_no", "line_bytes"
    ),
    "fl_updates": schema_of(
        "update_id", "extracted_at", "received_at", "change_kind", *UPDATE_FIELDS
    ),
    "stored_locations": schema_of("location_id", "source_state", *_LOCATION),
    "state_exports": schema_of("point_id", *_LOCATION, *POINT),
    "geo_cache": schema_of(*KEY, *POINT),
    "geocode_requests": schema_of(
        "request_id", "call_id", "provider", "item_no", "sent_at", *KEY
    ),
    "geocode_replies": schema_of(
        "reply_id", "call_id", "provider", "received_at", "http_status", "body"
    ),
    "address_labels": schema_of(
        "label_id", "held_out", "address", "tags", "license_count", "premises"
    ),
    "match_labels": schema_of(
        "pair_id", "held_out", "license_ord", "outlet_ord", "is_match"
    ),
    "address_parses": schema_of("parse_id", "address", "tokens"),
}

GOLD = {
    "FL": schema_of(*KEY, *FLORIDA.counts, "total_licenses", "address_type"),
    "TX": schema_of(
        "address_clean",
        "city_clean",
        "zip_clean",
        *TEXAS.counts,
        "state",
        "total_licenses",
        "address_type",
    ),
}

STATE_EXPORT = {
    code: schema_of(*KEY, "total_licenses", *profile.counts, "address_type", *POINT)
    for code, profile in STATES.items()
}

NATIONAL_EXPORT = schema_of(
    *dict.fromkeys(name for schema in STATE_EXPORT.values() for name in schema.names)
)
