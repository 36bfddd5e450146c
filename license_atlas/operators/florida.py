"""Florida transformations: count active licenses only, using the address on each record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.licenses import is_active
from license_atlas.operators import locations
from license_atlas.operators.groups import aggregate, sum_exprs
from license_atlas.operators.records import (
    Standardizer,
    standardize_by_grammar,
    replace_null_markers,
    with_address,
)
from license_atlas.profiles import FLORIDA

_HAS_LOCALITY = "city_clean IS NOT NULL AND state IS NOT NULL AND zip_clean IS NOT NULL"

# Maps each audit counter to the outcome predicate it counts.
_FUNNEL_COUNTERS = {
    "status_loss": "outcome = 'Inactive'",
    "address_loss": "outcome IN ('Too Short', 'PO Box Filter')",
    "null_key_loss": "outcome = 'Null Key'",
    "kept_rows": "outcome = 'Kept'",
}


def with_location(
    licenses: DataFrame, standardize: Standardizer = standardize_by_grammar
) -> DataFrame:
    """Add the location key to raw records. City, state and ZIP are not normalized."""
    addressed = with_address(replace_null_markers(licenses), standardize=standardize)
    return addressed.withColumnsRenamed({"city": "city_clean", "zip": "zip_clean"})


def with_outcome(
    licenses: DataFrame, standardize: Standardizer = standardize_by_grammar
) -> DataFrame:
    """Add the location key and `outcome`, which is `Kept` or the first rejection reason."""
    key_outcome = F.when(F.expr(_HAS_LOCALITY), "Kept").otherwise("Null Key")
    outcome = F.when(is_active(), F.coalesce("reject_reason", key_outcome)).otherwise(
        "Inactive"
    )
    return with_location(licenses, standardize).withColumn("outcome", outcome)


def filter_eligible_licenses(
    licenses: DataFrame, standardize: Standardizer = standardize_by_grammar
) -> DataFrame:
    """Return the records eligible for the gold table, with their location key."""
    active_licenses = with_location(licenses.filter(is_active()), standardize)
    return active_licenses.filter(f"reject_reason IS NULL AND {_HAS_LOCALITY}")


def gold(
    licenses: DataFrame,
    standardize: Standardizer = standardize_by_grammar,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build the gold table in a single shuffle, also grouping by any `per` columns."""
    location_counts = locations.count_by_location(
        filter_eligible_licenses(licenses, standardize), FLORIDA, per=per
    )
    return locations.to_gold(location_counts, FLORIDA, per)


def aggregate_with_funnel_counts(
    licenses: DataFrame, standardize: Standardizer = standardize_by_grammar
) -> DataFrame:
    """Count licenses by location, including the audit counters that `build_funnel_report` sums."""
    flagged = with_outcome(licenses, standardize).withColumn(
        "placed", F.expr("outcome = 'Kept'")
    )
    counters = [
        f"count_if({condition}) AS {name}"
        for name, condition in _FUNNEL_COUNTERS.items()
    ]
    return locations.count_with_unplaced(flagged, FLORIDA, *counters)


def build_funnel_report(location_counts: DataFrame) -> DataFrame:
    """Return a one-row summary of input records, records dropped per rule and output locations."""
    return aggregate(
        location_counts,
        [],
        "coalesce(sum(records), 0) AS raw_rows",
        *sum_exprs(_FUNNEL_COUNTERS),
        "count(address_clean) AS locations",
    )
