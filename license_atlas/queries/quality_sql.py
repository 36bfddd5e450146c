"""DuckDB SQL equivalents of the `quality` queries."""

from collections.abc import Callable

from license_atlas.profiles import STATES
from license_atlas.queries.common_sql import (
    ADDRESS_TYPE,
    KEY,
    format_per_column,
    feed,
    normalize_text,
    in_state_box,
    standardized,
    strip,
    null_if_marker,
    with_postal_address,
)
from license_atlas.queries.gold_sql import (
    BACKFILLED_TEXAS,
    GOLD_LOCATIONS_TX,
    CLASSIFIED_FLORIDA,
    PARSED_TEXAS,
    RESOLVED_TEXAS,
    TX_CATEGORIES,
)


def _union_states_sql(build_query: Callable[[str, str], str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{state}' AS source_state, *
            FROM ({build_query(f"{state.lower()}_licenses", ", ".join(profile.layout.columns))})"""
        for state, profile in STATES.items()
    )


PROFILE_FEED_COLUMNS = _union_states_sql(lambda table, columns: f"""
        SELECT source_file, column_name, count(*) AS row_count,
            count(*) - count(cell) AS null_count, count(cell) - count(value) AS marker_count,
            count(*) FILTER (value != {strip("value")}) AS padded_count,
            count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
        FROM (
            SELECT *, {null_if_marker("cell")} AS value
            FROM {table} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({columns})))
        GROUP BY ALL""")

DUPLICATE_LICENSES = _union_states_sql(
    lambda table, columns: f"""
        SELECT license_number, count(*) AS records, count(DISTINCT [{columns}]) AS versions,
            min(row_ord) AS first_ord
        FROM {feed(table)} WHERE license_number IS NOT NULL GROUP BY ALL HAVING records > 1"""
)

UNCLASSIFIED_LICENSE_CODES = f"""
    SELECT 'FL' AS source_state, license_type, NULL AS license_subtype, count(*) AS licenses,
        count(*) / (SELECT count(*) FROM fl_licenses) AS share, min(row_ord) AS first_ord
    FROM {CLASSIFIED_FLORIDA} WHERE category IS NULL GROUP BY license_type
    UNION ALL
    SELECT 'TX', license_type, license_subtype, count(*),
        count(*) / (SELECT count(*) FROM tx_licenses), min(row_ord)
    FROM {PARSED_TEXAS} WHERE greatest({format_per_column("is_{0}", TX_CATEGORIES)}) = 0
    GROUP BY license_type, license_subtype"""

_SHORT_DIRECTIONS = format_per_column(
    "if(length({0}) > 2, {0}[1], {0})", "before_street, after_street"
)

DIRECTION_COLLISIONS = f"""
    SELECT {KEY}, string_agg(DISTINCT direction, ',' ORDER BY direction) AS directions,
        count(*) AS records, count(*) - count(direction) AS undirected_records
    FROM (SELECT *, nullif(concat_ws(' ', {_SHORT_DIRECTIONS}), '') AS direction
        FROM {CLASSIFIED_FLORIDA} WHERE outcome = 'Kept')
    GROUP BY ALL HAVING count(DISTINCT direction) > 1"""

_OUTLET_STREETS = standardized(feed("tax_outlets"), "outlet_address", "NULL")

BACKFILL_ACCURACY = f"""
    WITH known AS (
        SELECT *, [{", ".join(STATES["TX"].layout.columns)}] AS record
        FROM {BACKFILLED_TEXAS} WHERE address_source = 'own')
    SELECT 'shop' AS address_source, source_file, count(*) AS tested_rows,
        count(*) FILTER (shop_address = own_address) AS same_street,
        count(*) FILTER (shop_zip = own_zip) AS same_zip
    FROM known JOIN (SELECT row_ord AS donor_ord, record AS donor FROM known) USING (donor_ord)
    WHERE donor IS DISTINCT FROM record GROUP BY source_file
    UNION ALL
    SELECT 'registry', source_file, count(*), count(*) FILTER (o.address_clean = own_address),
        count(*) FILTER (o.outlet_zip[1:5] = own_zip)
    FROM known JOIN {_OUTLET_STREETS} o ON o.row_ord = outlet_ord GROUP BY source_file"""

MISPLACED_BACKFILLS = f"""
    SELECT address_clean, city_clean, zip_clean,
        if(address_source = 'shop', shop_zip, outlet_zip)[1:5] AS street_zip, count(*) AS records
    FROM {RESOLVED_TEXAS}
    SEMI JOIN ({GOLD_LOCATIONS_TX}) USING (address_clean, city_clean, zip_clean)
    WHERE address_source IN ('shop', 'registry') AND own_zip != street_zip
    GROUP BY ALL"""

REPAIR_CITY_FROM_ZIP = f"""
    WITH taken AS (
        SELECT row_ord, zip[1:5] AS zip5, city AS old_city FROM {feed("fl_licenses")}
        WHERE state = 'FL' AND regexp_matches(zip, '^[0-9]{{5}}')),
    usual AS (
        SELECT zip5, {normalize_text("old_city")} AS new_city,
            count(*) / sum(count(*)) OVER (PARTITION BY zip5) AS share
        FROM taken WHERE new_city != '' GROUP BY zip5, new_city
        QUALIFY share > 0.5 AND count(*) >= 3)
    FROM taken JOIN usual USING (zip5) WHERE old_city IS DISTINCT FROM new_city"""

VALIDATE_STATE_EXPORTS = f"""
    SELECT point_id, violation, state
    FROM (
        SELECT point_id, state,
            '' IN ({format_per_column("coalesce({0}, '')", KEY)}) AS missing_key,
            point_id > min(point_id) OVER (PARTITION BY {KEY}) AS repeated_key,
            NOT {in_state_box("state")} AS outside_box,
            total_licenses != count_barber + count_cosmetologist + count_salon + count_barbershop
                + if(state = 'TX', count_school + coalesce(count_booth, 0), 0) AS wrong_total,
            address_type != {ADDRESS_TYPE} AS wrong_type
        FROM state_exports WHERE state IN ('FL', 'TX'))
    UNPIVOT (broken FOR violation IN (
        missing_key, repeated_key, outside_box, wrong_total, wrong_type))
    WHERE broken"""

SPELLING_SPLITS = f"""
    WITH spelled AS (
        SELECT state, zip5, postal_address, address_clean, sum(total_licenses)::BIGINT AS licenses
        FROM {with_postal_address("stored_locations")} GROUP BY ALL)
    SELECT *,
        first(address_clean) OVER (place ORDER BY licenses DESC, address_clean) AS usual_address,
        count(*) OVER place AS spellings, (sum(licenses) OVER place)::BIGINT AS place_licenses
    FROM spelled
    WINDOW place AS (PARTITION BY state, zip5, postal_address)
    QUALIFY spellings > 1"""
