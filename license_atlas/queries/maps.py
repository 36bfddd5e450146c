"""Queries for geocoding, geocode cache maintenance and map exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from license_atlas.actions import run_per_state
from license_atlas.geocoding import audits, replies, requests
from license_atlas.geocoding.cache import (
    DatabaseCache,
    deduplicate_points,
    exclude_known_keys,
)
from license_atlas.geocoding.calls import GeocodeRun
from license_atlas.geocoding.geocoders import LiveGeocoder, RecordedGeocoder
from license_atlas.geocoding.providers import (
    BATCH,
    BATCH_SIZE,
    SINGLE,
    Client,
    Provider,
)
from license_atlas.operators.groups import first_per_key, union_by_name
from license_atlas.operators.locations import repair_keys
from license_atlas.operators.spellings import impute_points_from_building
from license_atlas.operators.traces import trace_licenses
from license_atlas.plans.mapping import (
    locate_run_after_run,
    locate_state,
    merge_exports,
)
from license_atlas.plans.refresh import export_state_to_warehouse, refresh
from license_atlas.plans.results import finish
from license_atlas.plans.warehouse import Warehouse
from license_atlas.profiles import STATES
from license_atlas.queries import resolve_output_dir
from license_atlas.schemas import COUNTS, KEY, POINT, STATE_EXPORT, schema_of
from license_atlas.sources.database import Database
from license_atlas.sources.exports import publish_geojson
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.scratch import stage
from license_atlas.sources.tables import Table, publish

log = logging.getLogger(__name__)


def _read_geo_cache(inputs: Inputs) -> DataFrame:
    return repair_keys(inputs.optional("geo_cache"))


def _read_call_logs(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs["geocode_requests"], inputs["geocode_replies"]


def _warehouse_with_cache(inputs: Inputs, out_dir: str | None) -> Warehouse:
    warehouse = Warehouse(inputs.spark, resolve_output_dir(inputs.spark, out_dir))
    warehouse.cache().import_files(inputs.files("geo_cache"))
    return warehouse


def _build_map_export(inputs: Inputs, state: str, out_dir: str | None) -> DataFrame:
    gold_df = inputs["stored_locations"].filter(F.col("source_state") == state)
    geocoder = RecordedGeocoder(*_read_call_logs(inputs))
    points_df = export_state_to_warehouse(
        gold_df, state, geocoder, _warehouse_with_cache(inputs, out_dir)
    ).rows
    return points_df.selectExpr("location_id", *STATE_EXPORT[state].names)


def _build_request_plan(inputs: Inputs) -> DataFrame:
    locations_df = requests.filter_mappable(inputs["stored_locations"])
    return requests.plan_requests(locations_df, _read_geo_cache(inputs), has_token=True)


def _geocode_uncached_keys(
    inputs: Inputs, provider: Provider, client: Client, out_dir: str | None
) -> DataFrame:
    """Start or resume a run for uncached keys with no earlier hit. Misses get null coordinates."""
    provider_dir = (
        f"{resolve_output_dir(inputs.spark, out_dir)}/{provider.name}_geocoder"
    )
    hits_table = Table(inputs.spark, f"{provider_dir}/hits", schema_of(*KEY, *POINT))
    run = GeocodeRun.resume_or_begin(inputs.spark, f"{provider_dir}/runs")
    locations_df = requests.filter_mappable(inputs["stored_locations"])
    uncached_df = stage(
        requests.find_uncached_keys(locations_df, _read_geo_cache(inputs))
    )
    requests_df = requests.number_requests(
        exclude_known_keys(uncached_df, hits_table.read()), has_token=False
    )
    run.start(requests_df.withColumn("provider", F.lit(provider.name)))
    hits_table.append(run.finish(provider, client))
    run.close()
    return uncached_df.join(hits_table.read(), KEY, "left")


def map_export_fl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode uncached Florida addresses from the call logs and export the in-state points."""
    return _build_map_export(Inputs(spark, data_dir), "FL", out_dir)


def map_export_tx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Geocode uncached Texas addresses from the call logs and export the in-state points."""
    return _build_map_export(Inputs(spark, data_dir), "TX", out_dir)


def geocode_into_database_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append logged hits for uncached locations to the SQL database cache."""
    cache = DatabaseCache(Database.from_settings(spark))
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    geocoder = RecordedGeocoder(*_read_call_logs(inputs))
    reports = {}
    for state in STATES:
        gold_df = inputs["stored_locations"].filter(F.col("source_state") == state)
        run = warehouse.geocode_run(state)
        reports[state] = locate_state(gold_df, state, geocoder, cache, run).report
    return finish("database cache", cache.stored(), reports).rows


def national_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a CSV export of each state's points and merge them into the national export."""
    points_df = Inputs(spark, data_dir)["state_exports"]
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    exports = {state: warehouse.state_export(state) for state in STATES}
    run_per_state(
        spark,
        STATES,
        lambda state_code: exports[state_code].replace(
            points_df.filter(points_df.state == state_code)
        ),
    )
    return merge_exports(exports, warehouse.national_export()).rows


def map_layer_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all exported points as a GeoJSON layer for map viewers, and return it as stored."""
    points_df = Inputs(spark, data_dir)["state_exports"].fillna(0, COUNTS)
    return publish_geojson(
        points_df, f"{resolve_output_dir(spark, out_dir)}/exports/layer"
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from license tables to national export, geocoding from the call logs."""
    inputs = Inputs(spark, data_dir)
    return refresh(
        inputs["fl_licenses"],
        inputs["tx_licenses"],
        inputs.optional("tax_outlets"),
        RecordedGeocoder(*_read_call_logs(inputs)),
        _warehouse_with_cache(inputs, out_dir),
    ).rows


def license_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license's point on the national map, or the pipeline step that dropped it."""
    inputs = Inputs(spark, data_dir)
    hits_df = repair_keys(replies.extract_logged_hits(*_read_call_logs(inputs)))
    sources = enumerate([_read_geo_cache(inputs), hits_df])
    ranked_df = union_by_name(
        df.selectExpr(*KEY, f"{rank} AS rank", *POINT) for rank, df in sources
    )
    points_df = first_per_key(ranked_df, KEY, ["rank", *POINT]).drop("rank")
    extracts = (
        inputs["fl_licenses"],
        inputs["tx_licenses"],
        inputs.optional("tax_outlets"),
    )
    return trace_licenses(*extracts, points_df)


def plan_geocode_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Number and batch the uncached keys, assign providers, and write the request plan."""
    run = GeocodeRun(spark, f"{resolve_output_dir(spark, out_dir)}/planned_run")
    return run.start(_build_request_plan(Inputs(spark, data_dir)))


def geocode_in_batches(
    spark: SparkSession, data_dir: str, batch_client: Client, out_dir: str | None = None
) -> DataFrame:
    """Batch geocode all uncached keys and return the matches with their coordinates."""
    return _geocode_uncached_keys(
        Inputs(spark, data_dir), BATCH, batch_client, out_dir
    ).dropna(subset=POINT)


def geocode_per_address(
    spark: SparkSession,
    data_dir: str,
    single_client: Client,
    out_dir: str | None = None,
) -> DataFrame:
    """Geocode each uncached key individually. Misses and failures get null coordinates."""
    return _geocode_uncached_keys(
        Inputs(spark, data_dir), SINGLE, single_client, out_dir
    )


def geocode_across_runs(
    spark: SparkSession,
    data_dir: str,
    geocoders: Sequence[LiveGeocoder],
    out_dir: str | None = None,
) -> DataFrame:
    """Run each geocoder against a shared cache and report each run's requests and results."""
    inputs = Inputs(spark, data_dir)
    warehouse = _warehouse_with_cache(inputs, out_dir)
    locations_df = inputs["stored_locations"]
    runs_dir = f"{warehouse.root}/geocode_series"
    return locate_run_after_run(
        locations_df, geocoders, warehouse.cache(), runs_dir
    ).rows


def encode_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the addresses of each logged batch call as a CSV request payload."""
    requests_df = Inputs(spark, data_dir)["geocode_requests"].filter(
        F.col("provider") == BATCH.name
    )
    items_df = requests_df.drop("provider", "sent_at")
    deduped_df = first_per_key(items_df, ["call_id", "item_no"], ["request_id"])
    if (
        oversized_count := deduped_df.groupBy("call_id")
        .count()
        .filter(f"count > {BATCH_SIZE}")
        .count()
    ):
        log.warning(
            "%d calls hold more than the %d addresses of a batch",
            oversized_count,
            BATCH_SIZE,
        )
    return requests.build_batch_payloads(deduped_df, ["call_id"], "count(*) AS items")


def encode_address_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the percent-encoded query text for each logged per-address request."""
    requests_df = Inputs(spark, data_dir)["geocode_requests"].filter(
        F.col("provider") == SINGLE.name
    )
    return requests_df.select(
        "request_id", requests.address_query().alias("query_text")
    )


def parse_batch_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the batch geocoder's CSV responses into one row per matched address."""
    hits_df = replies.parse_batch_hits(Inputs(spark, data_dir)["geocode_replies"])
    return hits_df.select("reply_id", "line_no", "call_id", "item_no", *POINT)


def parse_json_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top candidate's coordinates from each per-address JSON response."""
    hits_df = replies.parse_single_hits(Inputs(spark, data_dir)["geocode_replies"])
    return hits_df.select("reply_id", "call_id", *POINT)


def geocode_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged request to its responses and return its outcome and coordinates."""
    outcomes_df = replies.with_request_outcomes(
        *_read_call_logs(Inputs(spark, data_dir))
    )
    return outcomes_df.selectExpr("request_id", *KEY, "outcome", *POINT)


def extend_geo_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append logged hits for uncached keys to the stored cache and return the new rows."""
    inputs = Inputs(spark, data_dir)
    hits_df = repair_keys(replies.extract_logged_hits(*_read_call_logs(inputs)))
    return _warehouse_with_cache(inputs, out_dir).cache().extend(hits_df)


def compact_geo_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the stored cache with repaired keys, deduplicated to one point per key."""
    return _warehouse_with_cache(Inputs(spark, data_dir), out_dir).cache().compact()


def resume_geocoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the keys to retry in the next run, with their attempt counts."""
    inputs = Inputs(spark, data_dir)
    retry_keys_df = audits.find_keys_to_retry(
        replies.with_request_outcomes(*_read_call_logs(inputs)), _read_geo_cache(inputs)
    )
    return publish(
        retry_keys_df, f"{resolve_output_dir(spark, out_dir)}/keys_to_resend"
    )


def wasted_geocode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests that repeat an earlier hit or miss, and retried misses that succeed."""
    return audits.count_redundant_requests(
        replies.with_request_outcomes(*_read_call_logs(Inputs(spark, data_dir)))
    )


def audit_geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cache coverage per state: counts of mapped locations and of exclusions by reason."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_coverage(inputs["stored_locations"], _read_geo_cache(inputs))


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored locations that cannot be mapped from the cache, with the reason."""
    inputs = Inputs(spark, data_dir)
    return audits.find_unmapped_locations(
        inputs["stored_locations"], _read_geo_cache(inputs)
    )


def geocode_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached points over 25 km from the median point of their ZIP."""
    return audits.find_outliers(_read_geo_cache(Inputs(spark, data_dir)))


def zip_centroid_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute coordinates for uncached locations from their ZIP centroid."""
    inputs = Inputs(spark, data_dir)
    return audits.with_zip_fallback(inputs["stored_locations"], _read_geo_cache(inputs))


def same_building_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from cached addresses in the same building, without API calls."""
    inputs = Inputs(spark, data_dir)
    locations_df = requests.filter_mappable(inputs["stored_locations"])
    return impute_points_from_building(
        locations_df, deduplicate_points(_read_geo_cache(inputs))
    )


def provider_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the two providers' points for addresses matched by both."""
    return audits.compare_providers(
        replies.extract_logged_hits(*_read_call_logs(Inputs(spark, data_dir)))
    )
