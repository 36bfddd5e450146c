"""Per-state jobs that build a raw snapshot, gold table and audit report from a license extract."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from license_atlas.actions import run_concurrently
from license_atlas.errors import NoInputError
from license_atlas.operators import florida, locations, texas
from license_atlas.operators.records import Standardizer, standardize_by_grammar
from license_atlas.plans.results import JobResult, finish
from license_atlas.plans.warehouse import Warehouse
from license_atlas.profiles import FLORIDA, TEXAS, StateProfile
from license_atlas.schemas import KEY, schema_of
from license_atlas.sources.scratch import release, stage_result
from license_atlas.sources.tables import KeyedTable, Table, publish


def build_florida(
    licenses: DataFrame,
    warehouse: Warehouse,
    standardize: Standardizer = standardize_by_grammar,
) -> JobResult:
    """Overwrite the Florida raw snapshot and gold table, and report the audit funnel."""
    location_counts = _snapshot_and_aggregate(
        licenses,
        lambda raw: florida.aggregate_with_funnel_counts(raw, standardize),
        FLORIDA,
        warehouse,
    )
    return _publish_gold(
        location_counts,
        florida.build_funnel_report(location_counts),
        FLORIDA,
        warehouse,
    )


def build_texas(
    licenses: DataFrame,
    outlets: DataFrame,
    warehouse: Warehouse,
    standardize: Standardizer = standardize_by_grammar,
) -> JobResult:
    """Overwrite the Texas raw snapshot and gold table. The outlet registry may be empty.

    The snapshot keeps every column, including `other_columns`, which the gold table does not use.
    """

    def aggregate_licenses(raw: DataFrame) -> DataFrame:
        return texas.tally(raw.drop("other_columns"), outlets, standardize)

    location_counts = _snapshot_and_aggregate(
        licenses, aggregate_licenses, TEXAS, warehouse
    )
    return _publish_gold(
        location_counts, texas.funnel(location_counts, outlets), TEXAS, warehouse
    )


def _snapshot_and_aggregate(
    licenses: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    profile: StateProfile,
    warehouse: Warehouse,
) -> DataFrame:
    if licenses.isEmpty():
        raise NoInputError(f"the {profile.code} extract has no rows")
    _, location_counts = run_concurrently(
        warehouse.spark,
        lambda: publish(licenses, warehouse.raw_path(profile.code)),
        lambda: stage_result(lambda: aggregate_fn(licenses)),
    )
    return location_counts


def _publish_gold(
    location_counts: DataFrame,
    funnel_report: DataFrame,
    profile: StateProfile,
    warehouse: Warehouse,
) -> JobResult:
    gold = locations.to_gold(
        location_counts.filter("address_clean IS NOT NULL"), profile
    )
    table = warehouse.gold(profile.code)
    published, funnel_counts = run_concurrently(
        warehouse.spark, lambda: table.replace(gold.orderBy(*KEY)), funnel_report.first
    )
    release(location_counts)
    return finish(f"{profile.code} gold", published, funnel_counts.asDict())


def location_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of all states' locations by repaired key, as written by `merge_locations`."""
    schema = schema_of(*locations.STATE_KEY, *locations.MEASURES, "address_type")
    return KeyedTable(
        warehouse.spark, f"{warehouse.root}/locations", schema, locations.STATE_KEY
    )


def merge_locations(
    current_snapshot: DataFrame, initial_snapshot: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Sync the stored locations to `current_snapshot` and return those opened, closed or changed.

    A new table is initialized from `initial_snapshot`. Each changeset is persisted before it is
    applied, and a run applies any pending changeset first, so no change goes unreported.
    """
    table = location_table(warehouse)
    table.start(locations.sum_by_repaired_key(initial_snapshot))
    desired_locations = locations.sum_by_repaired_key(current_snapshot)
    schema = locations.diff_locations(table.read(), desired_locations).schema
    changelog = Table(warehouse.spark, f"{warehouse.root}/location_changes", schema)

    recovered_changes = _apply_latest_changeset(changelog, table)
    changelog.append(locations.diff_locations(table.read(), desired_locations))
    return recovered_changes.union(_apply_latest_changeset(changelog, table))


def _apply_latest_changeset(changelog: Table, table: KeyedTable) -> DataFrame:
    """Apply the latest changeset if it is still pending, and return the changes applied."""
    latest_commits = changelog.commits()[-1:]
    if not latest_commits or table.tagged(tag := f"list{latest_commits[0].number}"):
        return changelog.read([])
    changes = changelog.read(latest_commits)
    table.merge(changes.filter("change_kind != 'closed'"), tag, replaced=changes)
    return changes
