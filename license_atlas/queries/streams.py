"""Streaming jobs. Each run processes the files that have landed since the previous run."""

from pyspark.sql import DataFrame, SparkSession

from license_atlas.plans.warehouse import Warehouse
from license_atlas.queries import resolve_output_dir
from license_atlas.sources.inputs import Inputs
from license_atlas.streaming import geocoder_logs, licenses


def stream_gold_fl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the Florida location counts as extract records arrive."""
    path = f"{resolve_output_dir(spark, out_dir)}/streams/gold_fl"
    return licenses.upsert_florida_gold(
        Inputs(spark, data_dir).stream("fl_licenses"), path
    )


def stream_tx_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve incoming Texas practitioners' addresses from static shop and tax registry data."""
    inputs = Inputs(spark, data_dir)
    return licenses.resolve_texas_addresses(
        inputs.stream("tx_licenses").filter("source_file = 'practitioners'"),
        inputs["tx_licenses"],
        inputs.optional("tax_outlets"),
        f"{resolve_output_dir(spark, out_dir)}/streams/tx_backfill",
    )


def stream_license_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each Florida license, handling late and duplicate updates."""
    path = f"{resolve_output_dir(spark, out_dir)}/streams/license_state"
    return licenses.upsert_license_states(
        Inputs(spark, data_dir).stream("fl_updates"), path
    )


def stream_new_geocode_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue each new, uncached Florida address for geocoding exactly once."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    return licenses.queue_new_keys(
        inputs.stream("fl_updates"),
        warehouse.cache().import_files(inputs.files("geo_cache")),
        f"{warehouse.root}/streams/new_geocode_keys",
    )


def stream_cache_hits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert matches from incoming geocoder responses into the geocode cache."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    return geocoder_logs.upsert_hits_into_cache(
        inputs.stream("geocode_replies"),
        inputs["geocode_requests"],
        warehouse.cache().import_files(inputs.files("geo_cache")),
        f"{warehouse.root}/streams/cache_hits",
    )


def stream_geocoder_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor both geocoders in ten-minute windows for throttling, timeouts and other errors."""
    path = f"{resolve_output_dir(spark, out_dir)}/streams/geocoder_health"
    return geocoder_logs.aggregate_geocoder_health(
        Inputs(spark, data_dir).stream("geocode_replies"), path
    )


def stream_call_timeouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate the request and response streams to detect late or missing responses."""
    inputs = Inputs(spark, data_dir)
    return geocoder_logs.detect_call_timeouts(
        inputs.stream("geocode_requests"),
        inputs.stream("geocode_replies"),
        f"{resolve_output_dir(spark, out_dir)}/streams/call_timeouts",
    )
