"""DuckDB SQL equivalents of the queries in `market`."""

from license_atlas.queries.common_sql import (
    KEY,
    SUMMED_MEASURES,
    format_per_column,
    feed,
    first,
    normalize_text,
    distance_meters,
    standardized,
    upper,
)
from license_atlas.queries.gold_sql import (
    GOLD_LOCATIONS_FL,
    GOLD_LOCATIONS_TX,
    CLASSIFIED_FLORIDA,
    PARSED_TEXAS,
    RESOLVED_TEXAS,
)
from license_atlas.queries.maps_sql import CACHED_POINTS
from license_atlas.queries.matching_sql import (
    connected_components_sql,
    within_one_edit_sql,
)

_LOCATIONS = """count(*) AS locations,
    count(*) FILTER (address_type = 'Residential') AS residential_locations"""
_MAPPED = (
    "(FROM state_exports WHERE lat BETWEEN 24 AND 37 AND lon BETWEEN -107 AND -79)"
)
_SHOPS = f"(FROM {_MAPPED} WHERE count_salon > 0 OR count_barbershop > 0)"

MARKET_ROLLUP = f"""
    SELECT ['zip', 'city', 'state', 'nation'][bit_count(grouping(state, city, zip5)) + 1]
            AS area_level,
        state, city, zip5, {_LOCATIONS}, {SUMMED_MEASURES}
    FROM (
        SELECT *, coalesce({normalize_text("city_clean")}, '') AS city, coalesce(zip_clean[1:5], '') AS zip5
        FROM state_exports)
    GROUP BY ROLLUP (state, city, zip5)"""

_COMMERCIAL = """state_exports
    WHERE address_type = 'Commercial' AND address_clean || city_clean IS NOT NULL"""

TOP_LOCATIONS_PER_CITY = f"""
    SELECT state, {normalize_text("city_clean")} AS city,
        row_number() OVER (PARTITION BY state, city ORDER BY total_licenses DESC, point_id)::INT
            AS city_rank,
        point_id, address_clean, total_licenses,
        sum(total_licenses) OVER (PARTITION BY state, city)::BIGINT AS city_licenses
    FROM {first(_COMMERCIAL, KEY, "point_id")} QUALIFY city_rank <= 10"""

MAP_TILE_PYRAMID = f"""
    SELECT zoom::INT AS zoom, floor(2 ^ zoom * (lon + 180) / 360)::INT AS tile_x,
        floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS tile_y, {_LOCATIONS},
        sum(total_licenses)::BIGINT AS total_licenses, avg(lat) AS mean_lat, avg(lon) AS mean_lon
    FROM (SELECT *, unnest(range(4, 15)) AS zoom FROM {_MAPPED}) GROUP BY ALL"""

CHAIN_FOOTPRINT = f"""
    SELECT {normalize_text("business_name")} AS chain_name, count(DISTINCT fl_site) AS fl_sites,
        count(DISTINCT tx_site) AS tx_sites, count(*) AS records
    FROM (
        SELECT business_name, CASE WHEN license_type IN ('CE', 'MCS', 'BS')
            THEN address_clean || '|' || zip[1:5] END AS fl_site FROM {CLASSIFIED_FLORIDA}
        UNION ALL BY NAME
        SELECT business_name, CASE WHEN source_file = 'establishments'
            THEN address_clean || '|' || own_zip END AS tx_site FROM {PARSED_TEXAS})
    WHERE chain_name != '' GROUP BY ALL HAVING fl_sites + tx_sites >= 3"""

FREQUENT_BUSINESS_NAMES = f"""
    SELECT business_name, count(*) AS records FROM {feed("tx_licenses")}
    WHERE business_name IS NOT NULL GROUP BY business_name
    QUALIFY 500 * records >= sum(records) OVER ()"""

COMPETITORS_WITHIN_RADIUS = f"""
    SELECT a.point_id, count(*) - 1 AS competitors,
        sum(if(a.point_id = b.point_id, 0, b.total_licenses))::BIGINT AS competitor_licenses
    FROM {_SHOPS} a JOIN {_SHOPS} b ON {distance_meters("a.", "b.")} <= 1000 GROUP BY ALL"""

NEAREST_SHOP_TO_HOMES = f"""
    SELECT point_id, nearest.shop_id, nearest.distance_m FROM (
        SELECT h.point_id, min(struct_pack(
            micrometers := round({distance_meters("h.", "s.")}, 6),
            shop_id := s.point_id, distance_m := {distance_meters("h.", "s.")})) AS nearest
        FROM {_MAPPED} h
        LEFT JOIN {_SHOPS} s ON s.state = h.state AND s.address_type != 'Residential'
        WHERE h.address_type = 'Residential' GROUP BY ALL)"""

SHOP_DISTRICTS = f"""
    WITH near AS MATERIALIZED (
        SELECT a.point_id AS a, b.point_id AS b
        FROM {_SHOPS} a JOIN {_SHOPS} b ON {distance_meters("a.", "b.")} <= 250),
    core AS (SELECT a FROM near GROUP BY a HAVING count(*) >= 5),
    links AS MATERIALIZED (FROM near WHERE a IN (FROM core) AND b IN (FROM core))
    SELECT near.a AS point_id, count(*) >= 5 AS is_core, min(lowest) AS district_id
    FROM near LEFT JOIN {connected_components_sql("links")} d ON d.a = near.b GROUP BY ALL"""

RESOLVE_BUILDINGS = f"""
    WITH places AS (
        SELECT *, {upper("address_clean")} AS address,
            coalesce(nullif(regexp_extract(address, '^[0-9]+'), ''), 'none ' || point_id) AS house
        FROM {_MAPPED}),
    links AS MATERIALIZED (
        SELECT a.point_id AS a, b.point_id AS b FROM places a JOIN places b USING (state, house)
        WHERE {distance_meters("a.", "b.")} <= 30 OR (a.zip_clean[1:5] = b.zip_clean[1:5]
            AND {within_one_edit_sql("a.address", "b.address")}))
    SELECT point_id, lowest AS building_id, count(*) OVER building AS building_rows,
        sum(total_licenses) OVER building::BIGINT AS building_licenses
    FROM places JOIN {connected_components_sql("links")} ON a = point_id
    WINDOW building AS (PARTITION BY lowest)"""

SHOP_GAPS_BY_ZIP = f"""
    WITH zips AS (
        SELECT state, left(zip_clean, 5) AS zip5,
            sum(count_barber + count_cosmetologist)::BIGINT AS practitioners,
            count(*) FILTER (count_salon > 0 OR count_barbershop > 0) AS shops
        FROM {first("state_exports WHERE zip_clean IS NOT NULL", KEY, "point_id")} GROUP BY ALL)
    SELECT *, expected_shops - shops AS shop_gap
    FROM (
        SELECT *, practitioners * sum(shops) OVER in_state
            / nullif(sum(practitioners) OVER in_state, 0) AS expected_shops
        FROM zips WINDOW in_state AS (PARTITION BY state))"""

_LISTED_RECORDS = f"""
    SELECT {KEY}, row_ord, is_shop, is_staff,
        nullif({normalize_text("business_name")}, '') AS business,
        nullif({normalize_text("licensee_name")}, '') AS person
    FROM (
        SELECT *, category IN ('salon', 'barbershop') AS is_shop,
            category IN ('barber', 'cosmetologist') AS is_staff
        FROM {CLASSIFIED_FLORIDA} WHERE outcome = 'Kept' AND state = 'FL'
        UNION ALL BY NAME
        SELECT *, 'TX' AS state, is_salon + is_barbershop > 0 AS is_shop,
            is_barber + is_cosmetologist > 0 AS is_staff
        FROM {RESOLVED_TEXAS})"""

SHOP_LISTINGS = f"""
    WITH records AS (
        SELECT *, count(business) FILTER (is_shop) OVER (PARTITION BY {KEY}, business) AS uses
        FROM ({_LISTED_RECORDS})),
    described AS (
        SELECT {KEY},
            first(business ORDER BY uses DESC, row_ord) FILTER (is_shop) AS business_name,
            first(person ORDER BY uses DESC, row_ord) FILTER (is_shop) AS holder_name,
            count(DISTINCT business) FILTER (is_shop) AS businesses,
            count(DISTINCT person) FILTER (is_staff) AS staff,
            [{format_per_column("regexp_replace({0}, '[.]0$', '')", KEY)}] AS key
        FROM records GROUP BY {KEY})
    SELECT {KEY}, total_licenses, business_name, holder_name, businesses, staff, lat, lon
    FROM (FROM ({GOLD_LOCATIONS_FL}) WHERE state = 'FL' UNION ALL BY NAME ({GOLD_LOCATIONS_TX}))
    JOIN described USING ({KEY})
    LEFT JOIN (SELECT [{KEY}] AS key, lat, lon FROM {CACHED_POINTS}) USING (key)
    WHERE count_salon + count_barbershop > 0"""

REGISTRY_ONLY_SHOPS = f"""
    WITH outlets AS (
        SELECT *, regexp_extract(outlet_zip, '[0-9]{{5}}') AS zip5
        FROM {standardized(feed("tax_outlets"), "outlet_address", "NULL")}
        WHERE industry_code IN ('9101', '9102', '9103')
            AND regexp_matches(address_clean, '^[0-9]') AND zip5 != ''),
    licenses AS (SELECT address_clean, own_zip AS zip5, source_file FROM {PARSED_TEXAS})
    SELECT address_clean, zip5, min(row_ord) AS outlet_ord,
        first(taxpayer_name ORDER BY row_ord) AS taxpayer_name,
        first(outlet_city ORDER BY row_ord) AS outlet_city,
        count(DISTINCT taxpayer_number) AS taxpayers,
        (SELECT count(*) FROM licenses l WHERE source_file = 'practitioners'
            AND l.address_clean = o.address_clean AND l.zip5 = o.zip5) AS practitioners
    FROM outlets o
    ANTI JOIN (
        FROM licenses WHERE source_file IN ('establishments', 'barber_schools', 'cosmo_schools')
    ) USING (address_clean, zip5)
    GROUP BY address_clean, zip5"""
