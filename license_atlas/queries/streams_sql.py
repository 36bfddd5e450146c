"""DuckDB SQL equivalents of the final output of the `streams` queries."""

from license_atlas.queries.changes_sql import UPDATES, LATEST_UPDATES
from license_atlas.queries.common_sql import KEY, feed, first, with_repaired_keys
from license_atlas.queries.gold_sql import (
    GOLD_LOCATIONS_FL,
    TX_RESOLVED_ADDRESSES,
    classify_florida_sql,
)
from license_atlas.queries.maps_sql import CACHED_POINTS, EXTEND_GEO_CACHE

STREAM_GOLD_FL = GOLD_LOCATIONS_FL

STREAM_TX_BACKFILL = f"{TX_RESOLVED_ADDRESSES} WHERE source_file = 'practitioners'"

STREAM_LICENSE_STATE = f"""
    SELECT license_number, update_id, extracted_at, status, license_type, city, zip, updates
    FROM {LATEST_UPDATES}
    JOIN (SELECT license_number, count(*) AS updates FROM {UPDATES} GROUP BY ALL)
        USING (license_number)"""

_NEW_PLACES = f"""{classify_florida_sql(feed("fl_updates"))}
    WHERE outcome = 'Kept' AND change_kind != 'delete' AND state = 'FL'"""

STREAM_NEW_GEOCODE_KEYS = f"""
    SELECT {KEY} FROM {with_repaired_keys(_NEW_PLACES)} EXCEPT SELECT {KEY} FROM {CACHED_POINTS}"""

STREAM_CACHE_HITS = f"""
    SELECT *, false AS is_new FROM {CACHED_POINTS}
    UNION ALL SELECT *, true FROM ({EXTEND_GEO_CACHE})"""

STREAM_GEOCODER_HEALTH = """
    SELECT provider, time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start,
        count(*) AS replies, count(*) FILTER (http_status = 200) AS ok,
        count(*) FILTER (http_status = 429) AS throttled, count(*) - count(http_status) AS timeouts,
        replies - ok - throttled - timeouts AS other_errors
    FROM geocode_replies GROUP BY provider, window_start"""

STREAM_CALL_TIMEOUTS = f"""
    SELECT call_id, provider, sent_at, answered_at,
        CASE WHEN answered_at IS NULL THEN 'unanswered'
            WHEN answered_at > sent_at + to_seconds(if(provider = 'batch', 300, 10)) THEN 'late'
            ELSE 'on_time' END AS outcome
    FROM {first("geocode_requests", "call_id", "request_id")}
    LEFT JOIN (
        SELECT call_id, min(received_at) AS answered_at FROM geocode_replies
        WHERE http_status IS NOT NULL GROUP BY ALL) USING (call_id)"""
