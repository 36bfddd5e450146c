"""Queries over daily changes to Florida licenses."""

from pyspark.sql import DataFrame, SparkSession

from license_atlas.operators import updates
from license_atlas.operators.periods import location_history
from license_atlas.plans.incremental import IncrementalGold, LicenseStore
from license_atlas.queries import resolve_output_dir
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.tables import publish


def apply_license_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge updates into the stored license table, handling out-of-order arrivals."""
    inputs = Inputs(spark, data_dir)
    store = LicenseStore(spark, f"{resolve_output_dir(spark, out_dir)}/licenses")
    store.start(inputs["fl_licenses"])
    store.merge(inputs["fl_updates"])
    return store.records()


def incremental_gold_fl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_deliveries: int = 2,
) -> DataFrame:
    """Incrementally refresh the stored Florida gold table from unprocessed updates."""
    inputs = Inputs(spark, data_dir)
    table = IncrementalGold(
        spark, f"{resolve_output_dir(spark, out_dir)}/incremental_gold"
    )
    table.start(inputs["fl_licenses"])
    table.catch_up(inputs["fl_updates"], max_deliveries)
    return table.gold()


def license_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 status history (active, inactive or removed) of each updated license."""
    history = updates.build_status_history(Inputs(spark, data_dir)["fl_updates"])
    return publish(history, f"{resolve_output_dir(spark, out_dir)}/status_history")


def location_history_fl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of license counts for each Florida location."""
    inputs = Inputs(spark, data_dir)
    history = location_history(inputs["fl_licenses"], inputs["fl_updates"])
    return publish(history, f"{resolve_output_dir(spark, out_dir)}/location_history")


def license_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licensee address changes, ignoring variants that standardize to the same address."""
    inputs = Inputs(spark, data_dir)
    return updates.detect_address_changes(inputs["fl_licenses"], inputs["fl_updates"])
