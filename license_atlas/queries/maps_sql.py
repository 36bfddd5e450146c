"""DuckDB SQL equivalents of the queries in `maps`."""

from license_atlas.queries.common_sql import (
    FL_COUNTS,
    KEY,
    MEASURES,
    TX_COUNTS,
    csv_fields,
    format_per_column,
    first,
    in_state_box,
    distance_meters,
    with_repaired_keys,
    with_postal_address,
)
from license_atlas.queries.gold_sql import (
    GOLD_LOCATIONS_FL,
    GOLD_LOCATIONS_TX,
    CLASSIFIED_FLORIDA,
    RESOLVED_TEXAS,
    TX_CATEGORIES,
)


def _min_point_per_key_sql(relation: str) -> str:
    return f"(SELECT {KEY}, lat, lon FROM {first(relation, KEY, 'lat, lon')})"


def _national_export_sql(points: str) -> str:
    return f"""
        SELECT {format_per_column("nullif({0}, '') AS {0}", KEY)}, total_licenses, {FL_COUNTS},
            nullif(address_type, '') AS address_type, lat, lon, count_booth
        FROM (
            SELECT * REPLACE (
                if(state = 'FL', coalesce(count_owner, 0), 0) AS count_owner,
                if(state = 'TX', coalesce(count_booth, 0), 0) AS count_booth)
            FROM {points} WHERE state IN ('FL', 'TX'))"""


CACHED_POINTS = _min_point_per_key_sql(with_repaired_keys("geo_cache"))

_MAPPABLE = with_repaired_keys(
    "stored_locations WHERE state = source_state AND address_clean IS NOT NULL"
)

UNCACHED_KEYS = (
    f"SELECT {KEY} FROM {_MAPPABLE} EXCEPT SELECT {KEY} FROM {CACHED_POINTS}"
)

_QUOTED_KEY = format_per_column(
    """if(regexp_matches({0}, '[,"\\r\\n]'), '"' || replace({0}, '"', '""') || '"', {0})""",
    KEY,
)

ENCODE_BATCH_REQUESTS = f"""
    SELECT call_id, count(*) AS items,
        string_agg(concat_ws(',', item_no, {_QUOTED_KEY}) || chr(10), '' ORDER BY item_no)
            AS payload
    FROM {first("geocode_requests WHERE provider = 'batch'", "call_id, item_no", "request_id")}
    GROUP BY ALL"""

ENCODE_ADDRESS_QUERIES = f"""
    SELECT request_id,
        replace(url_encode(printf('%s, %s, %s %s', {KEY})), '%2F', '/') AS query_text
    FROM geocode_requests WHERE provider = 'single'"""

PARSE_BATCH_REPLIES = f"""
    WITH bodies AS (
        SELECT reply_id, call_id, regexp_split_to_array(body, '\\r?\\n') AS lines
        FROM geocode_replies WHERE provider = 'batch'),
    numbered AS (
        SELECT reply_id, call_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM bodies)
    SELECT reply_id, line_no::INT AS line_no, call_id, fields[1]::BIGINT AS item_no,
        split_part(fields[6], ',', 2)::DOUBLE AS lat, split_part(fields[6], ',', 1)::DOUBLE AS lon
    FROM (SELECT *, {csv_fields("line")} AS fields FROM numbered)
    WHERE len(fields) BETWEEN 6 AND 8 AND fields[3] = 'Match'
        AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
        AND regexp_full_match(fields[6] || ',', '([+-]?[0-9]+([.][0-9]+)?,){{2}}')"""

PARSE_JSON_REPLIES = """
    SELECT reply_id, call_id, (center ->> 1)::DOUBLE AS lat, (center ->> 0)::DOUBLE AS lon
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, '{}'), '$.features[0].center') AS center
        FROM geocode_replies WHERE provider = 'single' AND http_status = 200)
    WHERE json_type(center, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(center, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND try_cast(center ->> 1 AS DOUBLE) != 0"""

OUTCOMES = f"""(
    WITH hits AS (FROM ({PARSE_BATCH_REPLIES}) UNION ALL BY NAME FROM ({PARSE_JSON_REPLIES}))
    SELECT r.*, lat, lon,
        CASE WHEN lat IS NOT NULL THEN 'hit'
            WHEN r.call_id IN (SELECT call_id FROM geocode_replies WHERE http_status = 200)
                THEN 'miss'
            WHEN r.call_id IN (SELECT call_id FROM geocode_replies) THEN 'failed'
            ELSE 'unanswered' END AS outcome
    FROM geocode_requests r
    LEFT JOIN hits h ON h.call_id = r.call_id AND coalesce(h.item_no, r.item_no) = r.item_no
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY lat, lon) = 1)"""

_HITS = f"{OUTCOMES} WHERE outcome = 'hit'"

GEOCODE_REQUEST_OUTCOMES = (
    f"SELECT request_id, {KEY}, outcome, lat, lon FROM {OUTCOMES}"
)

EXTEND_GEO_CACHE = f"FROM {_min_point_per_key_sql(with_repaired_keys(_HITS))} ANTI JOIN {CACHED_POINTS} USING ({KEY})"


def _mapped_locations_sql(locations: str) -> str:
    return f"""(
        FROM {locations} JOIN (FROM {CACHED_POINTS} UNION ALL {EXTEND_GEO_CACHE}) USING ({KEY})
        WHERE {in_state_box("state")})"""


MAP_EXPORT_FL = f"""
    SELECT location_id, {KEY}, total_licenses, {FL_COUNTS}, address_type, lat, lon
    FROM {_mapped_locations_sql(_MAPPABLE)} WHERE source_state = 'FL'"""

MAP_EXPORT_TX = f"""
    SELECT location_id, {KEY}, total_licenses, {TX_COUNTS}, address_type, lat, lon
    FROM {_mapped_locations_sql(_MAPPABLE)} WHERE source_state = 'TX'"""

NATIONAL_LOCATIONS = _national_export_sql("state_exports")

_CURRENT_GOLD_LOCATIONS = f"""(
    FROM ({GOLD_LOCATIONS_FL}) WHERE state = 'FL' UNION ALL BY NAME FROM ({GOLD_LOCATIONS_TX}))"""

DAILY_REFRESH = _national_export_sql(
    _mapped_locations_sql(with_repaired_keys(_CURRENT_GOLD_LOCATIONS))
)

LICENSE_MAP_POINTS = f"""
    WITH licenses AS (
        SELECT 'FL' AS source_state, row_ord, {KEY}, outcome = 'Inactive' AS inactive,
            coalesce(category NOT IN ('owner', 'school'), false)::BIGINT AS weight
        FROM {CLASSIFIED_FLORIDA}
        UNION ALL
        SELECT 'TX', row_ord, address_clean, city_clean, 'TX', zip_clean, false,
            list_sum([{format_per_column("is_{0}", TX_CATEGORIES)}])::BIGINT
        FROM {RESOLVED_TEXAS}),
    judged AS (
        SELECT *,
            CASE WHEN inactive THEN 'inactive' WHEN address_clean IS NULL THEN 'no_address'
                WHEN city_clean || state || zip_clean IS NULL THEN 'no_locality' END AS unplaced,
            CASE WHEN state != source_state THEN 'other_state'
                WHEN source_state = 'TX' AND sum(weight) OVER (PARTITION BY source_state, {KEY}) = 0
                THEN 'zero_total' END AS unmapped
        FROM licenses)
    SELECT source_state, row_ord,
        coalesce(unplaced, unmapped, CASE WHEN lat IS NULL THEN 'not_found'
            WHEN {in_state_box("source_state")} THEN 'mapped' ELSE 'outside_box' END) AS outcome,
        {format_per_column("if(unplaced IS NULL, nullif({0}, ''), NULL) AS {0}", KEY)},
        {format_per_column("if(coalesce(unplaced, unmapped) IS NULL, {0}, NULL) AS {0}", "lat, lon")}, weight
    FROM {with_repaired_keys("judged")}
    LEFT JOIN (FROM {CACHED_POINTS} UNION ALL {EXTEND_GEO_CACHE}) USING ({KEY})"""

COMPACT_GEO_CACHE = f"""
    FROM {CACHED_POINTS} JOIN (
        SELECT {KEY}, count(*) AS cache_rows, count(DISTINCT [lat, lon]) AS points
        FROM {with_repaired_keys("geo_cache")} GROUP BY ALL) USING ({KEY})"""

RESUME_GEOCODING = f"""
    SELECT {KEY}, count(DISTINCT call_id) AS calls,
        count(DISTINCT timezone('UTC', sent_at)::DATE) FILTER (outcome = 'miss') AS missed_days,
        max(sent_at) AS last_sent_at, last(outcome ORDER BY sent_at, request_id) AS last_outcome
    FROM {with_repaired_keys(OUTCOMES)} ANTI JOIN {CACHED_POINTS} USING ({KEY})
    GROUP BY ALL HAVING count(lat) = 0"""

_SAME_KEY_EARLIER = f"""
    SELECT 1 FROM sent e
    WHERE [{format_per_column("e.{0}", KEY)}] = [{format_per_column("s.{0}", KEY)}] AND e.sent_day < s.sent_day"""

WASTED_GEOCODE_REQUESTS = f"""
    WITH sent AS (SELECT *, timezone('UTC', sent_at)::DATE AS sent_day FROM {with_repaired_keys(OUTCOMES)})
    SELECT sent_day, provider, count(*) AS requests, count(*) FILTER (found) AS found_before,
        count(*) FILTER (missed AND NOT found) AS missed_before,
        count(*) FILTER (missed AND NOT found AND outcome = 'hit') AS late_hits
    FROM (
        SELECT *, EXISTS ({_SAME_KEY_EARLIER} AND e.outcome = 'hit') AS found,
            EXISTS ({_SAME_KEY_EARLIER} AND e.outcome = 'miss') AS missed
        FROM sent s)
    GROUP BY ALL"""

_LOCATIONS_WITH_UNMAPPED_REASON = f"""(
    SELECT *, CASE WHEN address_clean IS NULL THEN 'no_address'
        WHEN stored_state != source_state THEN 'other_state' WHEN lat IS NULL THEN 'uncached'
        WHEN NOT {in_state_box("source_state")} THEN 'outside_box' END AS reason
    FROM {with_repaired_keys("(SELECT *, state AS stored_state FROM stored_locations)")}
    LEFT JOIN {CACHED_POINTS} USING ({KEY})
    WHERE source_state IN ('FL', 'TX'))"""

AUDIT_GEOCODE_COVERAGE = f"""
    SELECT source_state, count(*) AS gold_rows,
        count(*) FILTER (reason IN ('no_address', 'other_state')) AS unread_rows,
        count(*) FILTER (reason = 'uncached') AS uncached_rows,
        count(DISTINCT [{KEY}]) FILTER (reason = 'uncached') AS keys_to_geocode,
        count(*) FILTER (reason = 'outside_box') AS outside_rows,
        count(*) FILTER (reason IS NULL) AS exported_rows
    FROM {_LOCATIONS_WITH_UNMAPPED_REASON} GROUP BY ALL"""

UNMAPPED_LOCATIONS = f"""
    SELECT location_id, source_state, reason, total_licenses,
        {format_per_column("if(reason = 'outside_box', {0}, NULL) AS {0}", "lat, lon")}
    FROM {_LOCATIONS_WITH_UNMAPPED_REASON} WHERE reason IS NOT NULL"""

_ZIP_CENTROIDS = f"""(
    SELECT state AS area_state, zip_clean[1:5] AS zip5, count(*) AS keys,
        median(lat) AS center_lat, median(lon) AS center_lon
    FROM {CACHED_POINTS} GROUP BY ALL) ON state = area_state AND zip_clean[1:5] = zip5"""

GEOCODE_OUTLIERS = f"""
    SELECT {KEY}, lat, lon, center_lat, center_lon, {distance_meters("", "center_")} AS distance_m
    FROM {CACHED_POINTS} JOIN {_ZIP_CENTROIDS} WHERE keys >= 5 AND distance_m > 25000"""

ZIP_CENTROID_FALLBACK = f"""
    SELECT location_id,
        CASE WHEN lat IS NOT NULL THEN 'address' WHEN keys >= 3 THEN 'zip'
            ELSE 'none' END AS accuracy,
        coalesce(lat, center_lat) AS lat, coalesce(lon, center_lon) AS lon
    FROM {_MAPPABLE} LEFT JOIN {CACHED_POINTS} USING ({KEY})
    LEFT JOIN {_ZIP_CENTROIDS} AND keys >= 3"""

PROVIDER_DISAGREEMENT = f"""
    SELECT {KEY}, b.lat AS batch_lat, b.lon AS batch_lon, s.lat AS single_lat, s.lon AS single_lon,
        {distance_meters("b.", "s.")} AS distance_m
    FROM {_min_point_per_key_sql(f"{_HITS} AND provider = 'batch'")} b
    JOIN {_min_point_per_key_sql(f"{_HITS} AND provider = 'single'")} s USING ({KEY})"""

MAP_LAYER_GEOJSON = f"""
    SELECT point_id, {KEY}, {format_per_column("coalesce({0}, 0) AS {0}", MEASURES)}, address_type, lat, lon
    FROM state_exports"""

_UNCACHED_LOCATIONS = f"(FROM {_MAPPABLE} l ANTI JOIN {CACHED_POINTS} c USING ({KEY}))"

SAME_BUILDING_FALLBACK = f"""
    WITH buildings AS (
        SELECT state, zip5, building, count(*) AS cached_keys,
            first(lat ORDER BY lat, lon) AS lat, first(lon ORDER BY lat, lon) AS lon,
            min(lat) AS low_lat, min(lon) AS low_lon, max(lat) AS high_lat, max(lon) AS high_lon
        FROM {with_postal_address(CACHED_POINTS)}
        WHERE state IN ('FL', 'TX') AND {in_state_box("state")}
        GROUP BY ALL)
    SELECT location_id, building, cached_keys, lat, lon
    FROM {with_postal_address(_UNCACHED_LOCATIONS)} JOIN buildings USING (state, zip5, building)
    WHERE {distance_meters("low_", "high_")} <= 250"""

GEOCODE_INTO_DATABASE_CACHE = f"""
    FROM geo_cache
    UNION ALL
    SELECT {format_per_column("regexp_replace({0}, '[.]0$', '.0.0')", KEY)}, lat, lon
    FROM ({EXTEND_GEO_CACHE}) SEMI JOIN {_MAPPABLE} USING ({KEY})"""
