"""Row-level lineage: trace each license to its map point or to the step that dropped it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.geometry import in_state_bbox
from license_atlas.functions.licenses import is_active, license_count_weight
from license_atlas.functions.text import null_if_empty
from license_atlas.operators import florida, texas
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join
from license_atlas.operators.locations import STATE_KEY, repair_keys, union_states
from license_atlas.profiles import FLORIDA, STATES, TEXAS
from license_atlas.schemas import KEY, POINT
from license_atlas.sources.scratch import stage

_PLACED = "placed"


def trace_licenses(
    florida_licenses: DataFrame,
    texas_licenses: DataFrame,
    outlets: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Return each license's `outcome`, map key, point, and `weight` in `total_licenses`.

    The outcome is the first that applies, in order: `inactive`, `no_address`, `no_locality` (null
    key); `other_state`, `zero_total`, `not_found` (null point); `outside_box`; `mapped`. For each
    key, the weights of the mapped licenses sum to the total in the national export. `points` has
    one row per repaired key.

    Location-level outcomes are computed once per location, and only licenses with a location are
    shuffled.
    """
    licenses = stage(
        _get_license_outcomes(florida_licenses, texas_licenses, outlets),
        partition_by=["outcome"],
    )
    located = licenses.filter(F.col("outcome") == _PLACED).drop("outcome")
    location_outcomes = stage(
        _get_location_outcomes(
            aggregate(located, STATE_KEY, "sum(weight) AS total"), points
        )
    )
    joined = lookup_join(
        located, location_outcomes, STATE_KEY, spread_by="row_ord", how="inner"
    )

    with_export_keys = repair_keys(joined).withColumns(
        {name: null_if_empty(name) for name in KEY}
    )
    dropped = licenses.filter(F.col("outcome") != _PLACED).drop(*KEY)
    traces = with_export_keys.unionByName(dropped, allowMissingColumns=True)
    return traces.select("source_state", "row_ord", "outcome", *KEY, *POINT, "weight")


def _get_license_outcomes(
    florida_licenses: DataFrame, texas_licenses: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Return each license with its gold key and the `outcome` of the row-level checks."""
    by_state = {
        FLORIDA.code: florida.with_location(florida_licenses).withColumn(
            "counts", is_active()
        ),
        TEXAS.code: texas.resolve_license_addresses(texas_licenses, outlets).withColumn(
            "counts", F.lit(True)
        ),
    }
    outcome = f"""CASE WHEN counts IS NOT TRUE THEN 'inactive'
        WHEN address_clean IS NULL THEN 'no_address'
        WHEN city_clean IS NULL OR state IS NULL OR zip_clean IS NULL THEN 'no_locality'
        ELSE '{_PLACED}' END AS outcome"""

    def select_trace_columns(state: str) -> DataFrame:
        weight = license_count_weight(STATES[state]).alias("weight")
        return by_state[state].select("row_ord", *KEY, weight, F.expr(outcome))

    return union_states({state: select_trace_columns(state) for state in by_state})


def _get_location_outcomes(locations: DataFrame, points: DataFrame) -> DataFrame:
    """Return each gold key with the `outcome` and point shared by all its licenses."""
    state = F.col("source_state")
    drops_zero_totals = state.isin(
        [code for code in STATES if not STATES[code].keeps_zero_totals]
    )
    outcome = (
        F.when(F.col("as_written.state") != state, "other_state")
        .when(drops_zero_totals & (F.col("total") == 0), "zero_total")
        .when(F.col("lat").isNull(), "not_found")
        .when(in_state_bbox(state), "mapped")
        .otherwise("outside_box")
    )
    has_point = F.col("outcome").isin("mapped", "outside_box")
    return (
        repair_keys(locations.withColumn("as_written", F.struct(*STATE_KEY)))
        .join(points, KEY, "left")
        .withColumn("outcome", outcome)
        .select(
            "as_written.*",
            "outcome",
            *[F.when(has_point, F.col(name)).alias(name) for name in POINT],
        )
    )
