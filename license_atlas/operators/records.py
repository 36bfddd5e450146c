"""Null-marker handling and address standardization shared by all license feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions import addresses
from license_atlas.functions.text import ColumnOrName, null_if_marker

# The final step of `with_address`. Adds `address_clean`, null if and only if `scrubbed` is null.
Standardizer = Callable[[DataFrame], DataFrame]


def replace_null_markers(records: DataFrame) -> DataFrame:
    """Replace null markers with nulls in all string columns except the metadata columns."""
    metadata_columns = ("source_file", "change_kind")
    string_columns = [
        name
        for name, dtype in records.dtypes
        if dtype == "string" and name not in metadata_columns
    ]
    return records.withColumns({name: null_if_marker(name) for name in string_columns})


def standardize_by_grammar(rows: DataFrame) -> DataFrame:
    """Parse a numbered street address, falling back to `scrubbed`. The default standardizer."""
    return rows.withColumn(
        "respaced", addresses.normalize_spacing("scrubbed")
    ).withColumn(
        "address_clean",
        F.coalesce(addresses.extract_street_address("respaced"), "scrubbed"),
    )


def with_address(
    records: DataFrame,
    line1: ColumnOrName = "address_line1",
    line2: ColumnOrName = "address_line2",
    standardize: Standardizer = standardize_by_grammar,
) -> DataFrame:
    """Add `raw_address`, `reject_reason`, `scrubbed` and `address_clean`.

    To select valid addresses, filter on `reject_reason`. Filtering on `address_clean` is
    equivalent, but predicate pushdown moves the filter below this projection, so every address is
    standardized twice.
    """
    is_valid = F.col("reject_reason").isNull()
    return standardize(
        records.withColumn("raw_address", addresses.join_address_lines(line1, line2))
        .withColumn("reject_reason", addresses.reject_reason("raw_address"))
        .withColumn(
            "scrubbed", F.when(is_valid, addresses.clean_address_text("raw_address"))
        )
    )
