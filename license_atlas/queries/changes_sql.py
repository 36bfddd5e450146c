"""DuckDB reference queries for `changes`."""

from license_atlas.queries.common_sql import (
    FL_COUNTS,
    IS_ACTIVE,
    KEY,
    feed,
    first,
    standardized,
)
from license_atlas.queries.gold_sql import florida_gold_sql
from license_atlas.schemas import UPDATE_FIELDS

UPDATES = f"""(
    SELECT DISTINCT *, CASE WHEN change_kind = 'delete' THEN 'removed'
        WHEN {IS_ACTIVE} THEN 'active' ELSE 'inactive' END AS status
    FROM {feed("fl_updates")} WHERE license_number IS NOT NULL)"""

LATEST_UPDATES = first(UPDATES, "license_number", "extracted_at DESC, update_id DESC")

APPLY_LICENSE_UPDATES = f"""
    SELECT 'extract' AS origin, row_ord AS origin_id, {", ".join(UPDATE_FIELDS)}
    FROM {feed("fl_licenses")} ANTI JOIN {UPDATES} USING (license_number)
    UNION ALL
    SELECT 'update', update_id, {", ".join(UPDATE_FIELDS)}
    FROM {LATEST_UPDATES} WHERE change_kind != 'delete'"""

INCREMENTAL_GOLD_FL = florida_gold_sql(f"({APPLY_LICENSE_UPDATES})")

LICENSE_STATUS_HISTORY = f"""
    WITH counted AS (
        SELECT *, row_number() OVER (PARTITION BY license_number ORDER BY extracted_at)
            - row_number() OVER (PARTITION BY license_number, status ORDER BY extracted_at) AS run
        FROM {first(UPDATES, "license_number, extracted_at", "update_id DESC")})
    SELECT license_number, min(extracted_at) AS valid_from,
        lead(valid_from) OVER (PARTITION BY license_number ORDER BY valid_from) AS valid_to,
        status, count(*) AS updates
    FROM counted GROUP BY license_number, status, run"""

_VERSIONS = f"""(
    FROM {first(feed("fl_licenses"), "license_number", "row_ord")}
    UNION ALL BY NAME FROM {UPDATES} WHERE change_kind != 'delete')"""

LICENSE_MOVES = f"""
    SELECT update_id, license_number, extracted_at AS moved_at,
        lag(address_clean) OVER versions AS old_address, lag(zip[1:5]) OVER versions AS old_zip,
        address_clean AS new_address, zip[1:5] AS new_zip
    FROM {standardized(_VERSIONS)} WHERE address_clean || zip IS NOT NULL
    WINDOW versions AS (PARTITION BY license_number ORDER BY extracted_at NULLS FIRST, update_id)
    QUALIFY old_address != new_address OR old_zip != new_zip"""

_LATEST_UPDATES_BY_STEP = first(
    f"{UPDATES} JOIN instants ON extracted_at <= instant",
    "step, license_number",
    "extracted_at DESC, update_id DESC",
)

# A full snapshot of the license table as of each update timestamp. Step 0 precedes all updates.
_LICENSES_BY_STEP = f"""(
    WITH winners AS {_LATEST_UPDATES_BY_STEP}
    FROM (FROM {feed("fl_licenses")}, instants) ANTI JOIN winners USING (step, license_number)
    UNION ALL BY NAME
    FROM winners WHERE change_kind != 'delete')"""

LOCATION_HISTORY_FL = f"""
    WITH instants AS (
        SELECT instant, row_number() OVER along - 1 AS step, lead(instant) OVER along AS next
        FROM (SELECT extracted_at AS instant FROM fl_updates UNION SELECT NULL)
        WINDOW along AS (ORDER BY instant NULLS FIRST)),
    runs AS (
        SELECT *, step - row_number() OVER (PARTITION BY {KEY}, {FL_COUNTS} ORDER BY step) AS run
        FROM ({florida_gold_sql(_LICENSES_BY_STEP, "step,")}) JOIN instants USING (step))
    SELECT {KEY}, row_number() OVER (PARTITION BY {KEY} ORDER BY min(step)) AS version,
        first(instant ORDER BY step) AS valid_from, last(next ORDER BY step) AS valid_to,
        {FL_COUNTS}, total_licenses, address_type
    FROM runs GROUP BY {KEY}, {FL_COUNTS}, total_licenses, address_type, run"""
