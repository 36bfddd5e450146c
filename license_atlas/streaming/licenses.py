"""Streaming jobs for licenses and updates. Each stores its tables and checkpoint under `path`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.licenses import update_status
from license_atlas.geocoding.cache import Cache, exclude_known_keys
from license_atlas.operators import florida, texas, updates
from license_atlas.operators.groups import union_by_name
from license_atlas.operators.locations import repair_keys
from license_atlas.profiles import FLORIDA
from license_atlas.schemas import KEY, schema_of
from license_atlas.sources.scratch import release, stage
from license_atlas.sources.tables import KeyedTable, Table
from license_atlas.streaming.runner import (
    run_micro_batches,
    run_deduplicated_micro_batches,
    upsert_aggregate,
)

_LICENSE_STATE_COLUMNS = [
    "license_number",
    "update_id",
    "extracted_at",
    "status",
    "license_type",
    "city",
    "zip",
]


def upsert_florida_gold(license_stream: DataFrame, path: str) -> DataFrame:
    """Incrementally update Florida's gold table from a stream of extract records."""
    return upsert_aggregate(florida.gold(license_stream), KEY, path)


def resolve_texas_addresses(
    license_stream: DataFrame, static_licenses: DataFrame, outlets: DataFrame, path: str
) -> DataFrame:
    """Append incoming records, filling missing addresses from static shop and outlet lookups."""
    shop_lookup = stage(
        texas.build_shop_lookup(texas.with_own_address(static_licenses))
    )
    outlet_lookup = stage(texas.build_outlet_lookup(outlets))
    table = Table(
        license_stream.sparkSession, f"{path}/table", schema_of(*texas.RESOLVED_COLUMNS)
    )

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        table.append(
            texas.resolve_addresses(
                texas.with_own_address(batch_df), shop_lookup, outlet_lookup
            ),
            tag,
        )

    run_micro_batches(license_stream, path, append_batch)
    release(shop_lookup, outlet_lookup)
    return table.read()


def upsert_license_states(update_stream: DataFrame, path: str) -> DataFrame:
    """Upsert each license's latest update and its count of distinct `updates`."""
    schema = schema_of(*_LICENSE_STATE_COLUMNS, "updates")
    state_table = KeyedTable(
        update_stream.sparkSession, f"{path}/table", schema, updates.LICENSE_KEY
    )

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        license_keys = batch_df.select(*updates.LICENSE_KEY).distinct()
        existing_df = state_table.read(near=batch_df).join(
            license_keys, updates.LICENSE_KEY, "left_semi"
        )
        combined_df = union_by_name(
            [
                existing_df.withColumnRenamed("updates", "n"),
                batch_df.withColumn("n", F.lit(1)),
            ]
        )
        state_table.merge(
            stage(updates.get_latest_updates(combined_df, "sum(n) AS updates")), tag
        )

    status_updates = updates.numbered(update_stream).withColumn(
        "status", update_status()
    )
    run_deduplicated_micro_batches(
        status_updates.select(*_LICENSE_STATE_COLUMNS), path, upsert_batch
    )
    return state_table.read()


def queue_new_keys(update_stream: DataFrame, cache: Cache, path: str) -> DataFrame:
    """Queue each uncached Florida address of an active license for geocoding exactly once."""
    queue = Table(update_stream.sparkSession, f"{path}/table", schema_of(*KEY))

    def append_batch(keys: DataFrame, tag: str) -> None:
        queue.append(exclude_known_keys(keys, cache.rows(FLORIDA.code, near=keys)), tag)

    upserts = update_stream.filter(
        f"change_kind != 'delete' AND state = '{FLORIDA.code}'"
    )
    run_deduplicated_micro_batches(
        repair_keys(florida.filter_eligible_licenses(upserts)).select(*KEY),
        path,
        append_batch,
    )
    return queue.read()
