"""Streaming jobs for geocoder requests and replies. Each stores its checkpoint under `path`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.geocoding.cache import GeoCache, deduplicate_points
from license_atlas.geocoding.providers import BATCH, SINGLE
from license_atlas.geocoding.replies import extract_logged_hits
from license_atlas.operators.groups import aggregate, first_per_key, union_by_name
from license_atlas.operators.locations import repair_keys
from license_atlas.schemas import KEY, POINT
from license_atlas.sources.scratch import stage
from license_atlas.streaming.runner import run_micro_batches, upsert_aggregate


def upsert_hits_into_cache(
    replies: DataFrame,
    requests: DataFrame,
    cache: GeoCache,
    path: str,
    origin: str = "replies",
) -> DataFrame:
    """Upsert hits from incoming replies into the cache, and return each key's point and `is_new`.

    A key cached by another source keeps its point. A key added by this stream gets another point
    only if it sorts lower, so the result is independent of reply order and replaying a batch is
    idempotent. `origin` identifies the rows this stream writes and must be unique per stream.
    """

    def get_cached_points(lookup_keys: DataFrame | None) -> DataFrame:
        is_new = (F.col("origin") == origin).alias("is_new")
        cached_df = cache.rows(near=lookup_keys).select(*KEY, is_new, *POINT)
        return first_per_key(cached_df, KEY, ["is_new", *POINT])

    def append_batch(batch_df: DataFrame, _: str) -> None:
        hits = stage(
            deduplicate_points(repair_keys(extract_logged_hits(requests, batch_df)))
        )
        cached_points = get_cached_points(hits).selectExpr(
            *KEY, "is_new", "struct(lat, lon) AS known"
        )
        new_hits = hits.join(cached_points, KEY, "left").filter(
            "known IS NULL OR (is_new AND struct(lat, lon) < known)"
        )
        cache.append(new_hits, origin=origin)

    run_micro_batches(replies, path, append_batch)
    return get_cached_points(None).select(*KEY, *POINT, "is_new")


def aggregate_geocoder_health(
    replies: DataFrame, path: str, window_duration: str = "10 minutes"
) -> DataFrame:
    """Count successful, throttled, timed-out and other failed replies per provider and window."""
    windowed_df = replies.select(
        "provider", "http_status", F.window("received_at", window_duration)
    )
    reply_counts = aggregate(
        windowed_df.withColumn("window_start", F.col("window.start")),
        ["provider", "window_start"],
        "count(*) AS replies",
        "count_if(http_status = 200) AS ok",
        "count_if(http_status = 429) AS throttled",
        "count_if(http_status IS NULL) AS timeouts",
        "count_if(http_status NOT IN (200, 429)) AS other_errors",
    )
    return upsert_aggregate(reply_counts, ["provider", "window_start"], path)


def detect_call_timeouts(
    requests: DataFrame, replies: DataFrame, path: str
) -> DataFrame:
    """Classify each call as `on_time`, `late` or `unanswered`.

    Both streams feed one aggregation instead of a stream-stream join, so a call's state is one
    small row regardless of its number of addresses, and either side may arrive first.
    """
    sent_df = requests.selectExpr(
        "call_id", "struct(request_id, provider, sent_at) AS request"
    )
    answered_df = replies.filter("http_status IS NOT NULL").select(
        "call_id", "received_at"
    )
    calls = aggregate(
        union_by_name([sent_df, answered_df]),
        ["call_id"],
        "min(request) AS request",
        "min(received_at) AS answered_at",
    ).select("call_id", "request.provider", "request.sent_at", "answered_at")
    timeout_s = F.when(F.col("provider") == BATCH.name, BATCH.time_limit_s).otherwise(
        SINGLE.time_limit_s
    )
    latency_s = (F.unix_micros("answered_at") - F.unix_micros("sent_at")) / 1e6
    outcome = F.when(latency_s > timeout_s, "late").when(
        latency_s <= timeout_s, "on_time"
    )
    classified_calls = calls.withColumn("outcome", outcome.otherwise("unanswered"))
    return upsert_aggregate(
        classified_calls.filter("sent_at IS NOT NULL"), ["call_id"], path
    )
