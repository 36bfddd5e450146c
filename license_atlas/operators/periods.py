"""SCD Type 2 history of Florida locations, built from the initial extract and its updates.

Gold is never recomputed per timestamp. Each update subtracts a record from its old location and
adds one to its new location, so point-in-time counts are the running sums of those deltas.
"""

from pyspark.sql import DataFrame

from license_atlas.functions.licenses import total_licenses
from license_atlas.operators import florida
from license_atlas.operators.groups import aggregate, last_per_key, union_by_name
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.locations import count_by_location, with_address_type
from license_atlas.operators.ordering import with_group_position
from license_atlas.operators.updates import LICENSE_KEY, numbered
from license_atlas.profiles import FLORIDA
from license_atlas.schemas import KEY, UPDATE_FIELDS
from license_atlas.sources.scratch import stage

_MEASURE_COLUMNS = [*FLORIDA.counts, "records"]


def location_history(licenses: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per location and maximal period in which it is in gold with unchanged counts.

    `valid_from` is null for the initial extract's state, and `valid_to` is null for the current
    state. `version` numbers each location's periods from 1. Changes that net to zero at the same
    timestamp do not start a new period.
    """
    running_totals = with_group_position(
        _compute_net_changes(licenses, updates),
        KEY,
        ["instant"],
        running=_MEASURE_COLUMNS,
    )
    counts_changed = " OR ".join(f"{name} != 0" for name in FLORIDA.counts)
    presence_changed = "(running_records > 0) != (running_records > records)"
    snapshots = running_totals.filter(
        f"{counts_changed} OR {presence_changed}"
    ).selectExpr(
        *KEY,
        "instant",
        "int(running_records > 0) AS present",
        f"struct({', '.join(f'running_{name} AS {name}' for name in FLORIDA.counts)}) AS counts",
    )
    # Each snapshot closes the previous period, and the last one also emits the current period.
    periods = with_group_position(
        snapshots,
        KEY,
        ["instant"],
        carry=["instant", "present", "counts"],
        running=["present"],
    ).selectExpr(
        *KEY,
        """stack(2,
               previous.present = 1, running_present - present, previous.instant, instant,
               previous.counts,
               present = 1 AND position = group_size - 1, running_present, instant, NULL, counts
           ) AS (held, version, valid_from, valid_to, counts)""",
    )
    valid_periods = periods.filter("held").select(
        *KEY, "version", "valid_from", "valid_to", "counts.*"
    )
    return with_address_type(
        valid_periods.withColumn("total_licenses", total_licenses(FLORIDA))
    )


def _compute_net_changes(licenses: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the net change in license counts and eligible records per location and `instant`."""
    record_fields = ", ".join(UPDATE_FIELDS)
    versions = stage(
        last_per_key(
            numbered(updates), [*LICENSE_KEY, "extracted_at"], ["update_id"]
        ).selectExpr(
            *LICENSE_KEY,
            "extracted_at AS instant",
            f"if(change_kind != 'delete', struct({record_fields}), NULL) AS record",
        )
    )
    update_deltas = with_group_position(
        versions, LICENSE_KEY, ["instant"], carry=["record"]
    ).selectExpr(
        "instant", "stack(2, 1, record, -1, previous.record) AS (sign, record)"
    )
    first_updates = aggregate(versions, LICENSE_KEY, "min(instant) AS replaced_at")
    extract_deltas = (
        lookup_join(licenses, first_updates, LICENSE_KEY, spread_by="row_ord")
        .selectExpr(
            "stack(2, NULL, 1, replaced_at, -1) AS (instant, sign)", *UPDATE_FIELDS
        )
        .filter("sign = 1 OR instant IS NOT NULL")
    )
    deltas = union_by_name(
        [extract_deltas, update_deltas.select("instant", "sign", "record.*")]
    )
    counts_by_sign = count_by_location(
        florida.filter_eligible_licenses(deltas),
        FLORIDA,
        "count(*) AS records",
        per=["instant", "sign"],
    )
    return aggregate(
        counts_by_sign,
        [*KEY, "instant"],
        *[f"sum(sign * {c}) AS {c}" for c in _MEASURE_COLUMNS],
    )
