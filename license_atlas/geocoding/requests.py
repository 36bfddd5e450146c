"""Plan geocoding requests and build their payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from license_atlas.functions.csv_text import quote_field
from license_atlas.geocoding.cache import exclude_known_keys
from license_atlas.geocoding.providers import BATCH, BATCH_SIZE, MAX_SINGLE_KEYS, SINGLE
from license_atlas.operators.joins import prefilter_by_keys
from license_atlas.operators.locations import repair_keys
from license_atlas.schemas import KEY

# Must be a power of two, since the bucket is taken from the low bits of a hash.
_NUM_BUCKETS = 1024

# Replacements that convert Spark's form encoding to URL path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def filter_mappable(locations: DataFrame) -> DataFrame:
    """Return the locations that have an address in their `source_state`, with repaired keys."""
    return repair_keys(
        locations.filter("address_clean IS NOT NULL AND state = source_state")
    )


def find_uncached_keys(locations: DataFrame, cached: DataFrame) -> DataFrame:
    """Return the distinct location keys that are not in `cached`.

    If the locations can be broadcast, they are used to prefilter the cache before any shuffle.
    """
    return exclude_known_keys(
        locations.selectExpr(*KEY).distinct(), prefilter_by_keys(cached, locations, KEY)
    )


def plan_requests(
    locations: DataFrame, cached: DataFrame, has_token: bool
) -> DataFrame:
    """Number each state's uncached keys from 0, split them into batches and assign a provider."""
    return number_requests(find_uncached_keys(locations, cached), has_token)


def number_requests(keys: DataFrame, has_token: bool) -> DataFrame:
    """Deterministically assign item numbers, batches and providers to already distinct keys.

    Keys are numbered within hash buckets, then offset by the cumulative size of preceding buckets.
    """
    bucket_key = ["state", "bucket"]
    state_window = Window.partitionBy("state")
    # Unlike `pmod`, a bitmask is non-nullable. This stops the join from adding a null filter to only
    # one side, so both sides reuse the same computation of `keys`.
    bucketed = keys.withColumn("bucket", F.xxhash64(*KEY).bitwiseAND(_NUM_BUCKETS - 1))
    bucket_offsets = (
        bucketed.groupBy(bucket_key)
        .count()
        .select(
            *bucket_key,
            (
                F.sum("count").over(state_window.orderBy("bucket")) - F.col("count")
            ).alias("start"),
            F.sum("count").over(state_window).alias("keys"),
        )
    )
    position = F.row_number().over(Window.partitionBy(bucket_key).orderBy(*KEY)) - 1
    use_single_provider = F.lit(has_token) & (F.col("keys") <= MAX_SINGLE_KEYS)
    # `bucket_offsets` is safe to broadcast: it has at most `_NUM_BUCKETS` rows per state.
    return (
        bucketed.withColumn("position", position)
        .join(F.broadcast(bucket_offsets), bucket_key)
        .withColumn("item_no", F.col("start") + F.col("position"))
        .withColumn(
            "provider", F.when(use_single_provider, SINGLE.name).otherwise(BATCH.name)
        )
        .selectExpr(
            *KEY, "item_no", f"item_no div {BATCH_SIZE} + 1 AS batch_no", "provider"
        )
    )


def build_batch_payloads(
    requests: DataFrame, call_key: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return one row per call with its `payload`: headerless CSV ordered by `item_no`.

    Each call sends one payload, which the service limits to `BATCH_SIZE` lines.
    """
    line = F.concat(F.concat_ws(",", "item_no", *map(quote_field, KEY)), F.lit("\n"))
    lines = F.sort_array(F.collect_list(F.struct("item_no", line.alias("line"))))[
        "line"
    ]
    payload = F.array_join(lines, "").alias("payload")
    return requests.groupBy(*call_key).agg(*map(F.expr, agg_exprs), payload)


def address_query() -> Column:
    """Format the location key as `address, city, ST zip`, percent-encoded for a URL path."""
    encoded = F.url_encode(
        F.expr("concat(address_clean, ', ', city_clean, ', ', state, ' ', zip_clean)")
    )
    for form_encoding, path_encoding in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_encoding), F.lit(path_encoding))
    return encoded
