"""The end-to-end daily refresh pipeline."""

import threading
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from license_atlas.actions import run_per_state, run_concurrently
from license_atlas.geocoding.geocoders import Geocoder
from license_atlas.operators.records import Standardizer, standardize_by_grammar
from license_atlas.plans.gold import build_florida, build_texas
from license_atlas.plans.mapping import export_state, merge_exports
from license_atlas.plans.results import JobResult, finish
from license_atlas.plans.warehouse import Warehouse
from license_atlas.profiles import STATES


def export_state_to_warehouse(
    gold: DataFrame,
    state: str,
    geocoder: Geocoder,
    warehouse: Warehouse,
    lock: AbstractContextManager | None = None,
) -> JobResult:
    """Run `export_state` with the warehouse's cache, geocode run and export locations."""
    run = warehouse.geocode_run(state)
    export = warehouse.state_export(state)
    return export_state(
        gold, STATES[state], geocoder, warehouse.cache(), run, export, lock
    )


def refresh(
    florida_licenses: DataFrame,
    texas_licenses: DataFrame,
    outlets: DataFrame,
    geocoder: Geocoder,
    warehouse: Warehouse,
    standardize: Standardizer = standardize_by_grammar,
) -> JobResult:
    """Rebuild both gold tables, extend the cache, and overwrite the state and national exports.

    Stages run sequentially, with states processed concurrently within each stage. Every stage
    either overwrites its output or appends only uncached keys, so an interrupted run is safe to
    retry. Returns the national export and each stage's report.
    """
    florida_gold, texas_gold = run_concurrently(
        warehouse.spark,
        lambda: build_florida(florida_licenses, warehouse, standardize),
        lambda: build_texas(texas_licenses, outlets, warehouse, standardize),
    )
    gold = {"FL": florida_gold, "TX": texas_gold}
    lock = threading.Lock()
    state_exports = run_per_state(
        warehouse.spark,
        gold,
        lambda state: export_state_to_warehouse(
            gold[state].rows, state, geocoder, warehouse, lock
        ),
    )
    national_export = merge_exports(
        {state: warehouse.state_export(state) for state in gold},
        warehouse.national_export(),
    )
    report = {
        "gold": {state: result.report for state, result in gold.items()},
        "maps": {state: result.report for state, result in state_exports.items()},
        "national": national_export.report,
    }
    return finish("daily refresh", national_export.rows, report)
