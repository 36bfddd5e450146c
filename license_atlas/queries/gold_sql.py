"""DuckDB SQL equivalents of the queries in `gold`."""

from license_atlas.queries.common_sql import (
    ADDRESS_TYPE,
    FL_COUNTS,
    IS_ACTIVE,
    KEY,
    MEASURES,
    SUMMED_MEASURES,
    TX_COUNTS,
    WHITE_SPACE,
    format_per_column,
    feed,
    first,
    normalize_text,
    with_repaired_keys,
    standardized,
    strip,
    upper,
)

FL_CATEGORIES = FL_COUNTS.replace("count_", "")
TX_CATEGORIES = TX_COUNTS.replace("count_", "")
IS_BACKFILL_SOURCE = """source_file IN ('establishments', 'barber_schools', 'cosmo_schools')
    AND business_name IS NOT NULL AND address_clean IS NOT NULL"""
MATCH_KEY = normalize_text("replace(licensee_name, ',', '')")


def classify_florida_sql(licenses: str) -> str:
    return f"""(
        SELECT *, city AS city_clean, zip AS zip_clean,
            CASE WHEN NOT {IS_ACTIVE} THEN 'Inactive'
                WHEN length(raw_address) < 3 THEN 'Too Short'
                WHEN address_clean IS NULL THEN 'PO Box Filter'
                WHEN city IS NULL OR state IS NULL OR zip IS NULL THEN 'Null Key'
                ELSE 'Kept' END AS outcome,
            CASE WHEN license_type IN ('BB', 'BR', 'BA') THEN 'barber'
                WHEN license_type IN ('CL', 'FV', 'FB', 'FS') THEN 'cosmetologist'
                WHEN license_type IN ('CE', 'MCS') THEN 'salon'
                WHEN license_type = 'BS' THEN 'barbershop'
                WHEN license_type = 'OR' THEN 'owner'
                WHEN regexp_matches(license_type, 'PROV|PVDR|CRSE|SPRV|HIVC') THEN 'school'
            END AS category
        FROM {standardized(licenses)})"""


def florida_gold_sql(licenses: str, extra_keys: str = "") -> str:
    count_exprs = format_per_column(
        "count(*) FILTER (category = '{0}') AS count_{0}", FL_CATEGORIES
    )
    return f"""
        SELECT *, {ADDRESS_TYPE} AS address_type FROM (
            SELECT {extra_keys} {KEY}, {count_exprs},
                count(*) FILTER (category NOT IN ('owner', 'school')) AS total_licenses
            FROM {classify_florida_sql(licenses)} WHERE outcome = 'Kept' GROUP BY ALL)"""


def _parse_texas_sql(licenses: str) -> str:
    line1, line2, locality = (
        f"coalesce(business_{name}, mailing_{name})"
        for name in ("line1", "line2", "locality")
    )
    pattern = f"'(?s)^(.*?)TX[{WHITE_SPACE}]*([0-9]{{5}})'"
    city = strip(
        f"regexp_replace({strip(f'regexp_extract({locality}, {pattern}, 1)')}, ',$', '')"
    )
    license_type, subtype = (
        f"coalesce({upper(name)}, '')" for name in ("license_type", "license_subtype")
    )
    is_establishment = f"{subtype} IN ('CS', 'MS', 'FS', 'HS', 'FM', 'WS', 'BS', 'DS')"
    return f"""(
        SELECT *, nullif(regexp_extract({locality}, {pattern}, 2), '') AS own_zip,
            if(own_zip IS NULL, NULL, {city}) AS own_city,
            ({license_type} LIKE '%BARBER%' AND {subtype} IN ('BA', 'BT', 'TE', 'BR'))::INT AS is_barber,
            ({license_type} LIKE '%COSMO%' AND {subtype} IN ('OP', 'FA', 'MA', 'HW', 'WG', 'SH', 'OR', 'MR',
                'FI', 'IN', 'MI', 'WI'))::INT AS is_cosmetologist,
            (regexp_matches({license_type}, 'COSMO|SALON|ESTAB') AND {is_establishment})::INT AS is_salon,
            (regexp_matches({license_type}, 'BARBER|SHOP') AND {is_establishment})::INT AS is_barbershop,
            ({subtype} IN ('BC', 'VS', 'JC', 'PS'))::INT AS is_school,
            ({license_type} LIKE '%BOOTH%')::INT AS is_booth
        FROM {standardized(licenses, line1, line2)})"""


def _backfill_texas_sql(licenses: str, outlets: str, extra_keys: str = "") -> str:
    keyed_outlets = f"""(
        SELECT {extra_keys} {normalize_text("taxpayer_name")} AS match_key, row_ord AS outlet_ord,
            outlet_address, outlet_city, outlet_zip FROM {outlets})"""
    return f"""(
        WITH own AS (SELECT *, {MATCH_KEY} AS match_key FROM {_parse_texas_sql(licenses)}),
        donors AS (
            SELECT {extra_keys} business_name, row_ord AS donor_ord, address_clean AS shop_address,
                own_city AS shop_city, own_zip AS shop_zip
            FROM own WHERE {IS_BACKFILL_SOURCE}),
        outlets AS (
            FROM {first(keyed_outlets, f"{extra_keys} match_key", "outlet_ord")}
            WHERE upper(outlet_address) NOT LIKE '%PO BOX%')
        SELECT * RENAME (address_clean AS own_address),
            CASE WHEN address_clean IS NOT NULL THEN 'own' WHEN donor_ord IS NOT NULL THEN 'shop'
                WHEN outlet_ord IS NOT NULL THEN 'registry' ELSE 'none' END AS address_source
        FROM own
        LEFT JOIN {first("donors", f"{extra_keys} business_name", "donor_ord")} USING ({extra_keys} business_name)
        LEFT JOIN outlets USING ({extra_keys} match_key))"""


def _resolve_texas_sql(licenses: str, outlets: str, extra_keys: str = "") -> str:
    locality_exprs = format_per_column(
        """coalesce(own_{0}, CASE address_source WHEN 'shop' THEN shop_{0}
            WHEN 'registry' THEN outlet_{0} END) AS {0}_clean""",
        "city, zip",
    )
    return f"""(
        SELECT *, coalesce(own_address, shop_address, outlet_address) AS address_clean, {locality_exprs}
        FROM {_backfill_texas_sql(licenses, outlets, extra_keys)})"""


def texas_gold_sql(licenses: str, outlets: str, extra_keys: str = "") -> str:
    return f"""
        SELECT *, {ADDRESS_TYPE} AS address_type FROM (
            SELECT *, 'TX' AS state, list_sum([{TX_COUNTS}])::BIGINT AS total_licenses FROM (
                SELECT {extra_keys} address_clean, city_clean, zip_clean,
                    {format_per_column("sum(is_{0})::BIGINT AS count_{0}", TX_CATEGORIES)}
                FROM {_resolve_texas_sql(licenses, outlets, extra_keys)}
                WHERE address_clean || city_clean || zip_clean IS NOT NULL GROUP BY ALL))
        WHERE total_licenses > 0"""


CLASSIFIED_FLORIDA = classify_florida_sql(feed("fl_licenses"))
PARSED_TEXAS = _parse_texas_sql(feed("tx_licenses"))
BACKFILLED_TEXAS = _backfill_texas_sql(feed("tx_licenses"), feed("tax_outlets"))
RESOLVED_TEXAS = _resolve_texas_sql(feed("tx_licenses"), feed("tax_outlets"))

GOLD_LOCATIONS_FL = florida_gold_sql(feed("fl_licenses"))

GOLD_LOCATIONS_TX = texas_gold_sql(feed("tx_licenses"), feed("tax_outlets"))

STANDARDIZE_ADDRESSES = f"SELECT row_ord, address_clean FROM {CLASSIFIED_FLORIDA}"

FL_LICENSE_OUTCOMES = (
    f"SELECT row_ord, raw_address, outcome, category FROM {CLASSIFIED_FLORIDA}"
)

AUDIT_FUNNEL_FL = f"""
    SELECT count(*) AS raw_rows,
        count(*) FILTER (outcome = 'Inactive') AS status_loss,
        count(*) FILTER (outcome IN ('Too Short', 'PO Box Filter')) AS address_loss,
        count(*) FILTER (outcome = 'Null Key') AS null_key_loss,
        count(*) FILTER (outcome = 'Kept') AS kept_rows,
        (SELECT count(*) FROM ({GOLD_LOCATIONS_FL})) AS locations
    FROM {CLASSIFIED_FLORIDA}"""

TX_OWN_ADDRESSES = (
    f"SELECT row_ord, raw_address, address_clean, own_city, own_zip FROM {PARSED_TEXAS}"
)

TX_LICENSE_CATEGORIES = (
    f"SELECT row_ord, {format_per_column('is_{0}', TX_CATEGORIES)} FROM {PARSED_TEXAS}"
)

SHOP_DIRECTORY = f"""
    SELECT business_name, row_ord AS donor_ord, address_clean, own_city AS shop_city,
        own_zip AS shop_zip, count(*) OVER (PARTITION BY business_name) AS donors
    FROM {PARSED_TEXAS} WHERE {IS_BACKFILL_SOURCE}
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY business_name)"""

BACKFILL_FROM_SHOPS = f"""
    SELECT row_ord, donor_ord, shop_address AS address_clean, shop_city, shop_zip
    FROM {BACKFILLED_TEXAS} WHERE address_source != 'own'"""

BACKFILL_FROM_REGISTRY = f"""
    SELECT row_ord, match_key, outlet_ord, outlet_address AS address_clean, outlet_city, outlet_zip
    FROM {BACKFILLED_TEXAS} WHERE address_source IN ('registry', 'none')"""

TX_RESOLVED_ADDRESSES = f"""
    SELECT row_ord, address_source, address_clean, city_clean, zip_clean FROM {RESOLVED_TEXAS}"""

AUDIT_FUNNEL_TX = f"""
    WITH gold AS ({GOLD_LOCATIONS_TX})
    SELECT count(*) AS raw_rows,
        (SELECT count(*) FROM tax_outlets) AS registry_rows,
        count(*) FILTER (address_source != 'own') AS missing_before,
        count(*) FILTER (address_source = 'shop') AS shop_matches,
        missing_before - shop_matches AS missing_after_shops,
        count(*) FILTER (address_source = 'registry') AS registry_matches,
        missing_after_shops - registry_matches AS address_loss,
        count(address_clean) FILTER (city_clean || zip_clean IS NULL) AS locality_loss,
        raw_rows - address_loss - locality_loss - count(total_licenses) AS zero_total_loss,
        count(total_licenses) AS kept_rows,
        (SELECT count(*) FROM gold) AS locations
    FROM {RESOLVED_TEXAS} LEFT JOIN gold USING (address_clean, city_clean, zip_clean)"""

MERGE_GOLD_CHANGES = f"""
    WITH today AS (
        SELECT *, 'FL' AS source_state FROM ({GOLD_LOCATIONS_FL})
        UNION ALL BY NAME SELECT *, 'TX' AS source_state FROM ({GOLD_LOCATIONS_TX})),
    n AS (SELECT source_state, {KEY}, {SUMMED_MEASURES} FROM {with_repaired_keys("today")} GROUP BY ALL),
    o AS (
        SELECT source_state, {KEY}, {SUMMED_MEASURES} FROM {with_repaired_keys("stored_locations")}
        WHERE address_clean IS NOT NULL GROUP BY ALL)
    SELECT source_state, {KEY},
        CASE WHEN o.total_licenses IS NULL THEN 'opened'
            WHEN n.total_licenses IS NULL THEN 'closed' ELSE 'changed' END AS change_kind,
        o.total_licenses AS old_total, n.total_licenses AS new_total
    FROM o FULL JOIN n USING (source_state, {KEY})
    WHERE [{format_per_column("o.{0}", MEASURES)}] IS DISTINCT FROM [{format_per_column("n.{0}", MEASURES)}]"""

CONSOLIDATE_SPLIT_LOCATIONS = f"""
    SELECT *, {ADDRESS_TYPE} AS address_type FROM (
        SELECT source_state, {format_per_column(normalize_text("{0}") + " AS {0}", "address_clean, city_clean, state")},
            regexp_replace(zip_clean, '[.]0$', '')[1:5] AS zip5,
            count(*) AS merged_rows, {SUMMED_MEASURES}
        FROM stored_locations WHERE address_clean IS NOT NULL GROUP BY ALL)"""

GOLD_DATABASE_ROUND_TRIP = f"""
    SELECT * REPLACE (
        if(state = 'FL', count_owner, NULL) AS count_owner,
        if(state = 'TX', count_booth, NULL) AS count_booth)
    FROM (
        SELECT location_id, {KEY}, {MEASURES}, address_type FROM stored_locations
        WHERE state = source_state AND state IN ('FL', 'TX') AND address_clean IS NOT NULL)"""

RAW_SNAPSHOTS_TO_DATABASE = f"""
    SELECT 'FL' AS source_state, * FROM {feed("fl_licenses")}
    UNION ALL BY NAME
    SELECT 'TX' AS source_state, * FROM {feed("tx_licenses")}"""
