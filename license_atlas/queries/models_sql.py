"""DuckDB SQL equivalents of the `models` queries that derive from logged parser output."""

from license_atlas.learning.pretrained import KEPT_LABELS
from license_atlas.queries.common_sql import KEY, first, with_repaired_keys
from license_atlas.queries.gold_sql import (
    GOLD_LOCATIONS_TX,
    CLASSIFIED_FLORIDA,
    PARSED_TEXAS,
    RESOLVED_TEXAS,
)
from license_atlas.queries.maps_sql import CACHED_POINTS

_PARSED = f"""(
    WITH words AS (
        SELECT address, unnest(tokens, recursive := true), generate_subscripts(tokens, 1) AS place
        FROM {first("address_parses", "address", "parse_id")}),
    labeled AS (
        SELECT *, list_position({list(KEPT_LABELS)}, label) AS part,
            label IS DISTINCT FROM lag(label) OVER (PARTITION BY address ORDER BY place) AS begins
        FROM words WHERE label IS NOT NULL)
    SELECT address AS scrubbed,
        string_agg(word, ' ' ORDER BY part, place) FILTER (part > 0) AS parsed
    FROM labeled GROUP BY address HAVING count_if(begins) = count(DISTINCT label))"""

PARSER_AGREEMENT = f"""
    SELECT source_state, scrubbed, address_clean AS rule_address,
        coalesce(parsed, scrubbed) AS parser_address,
        if(parsed IS NULL, 'unparsed', if(parsed = address_clean, 'same', 'different')) AS verdict,
        count(*) AS records
    FROM (
        SELECT 'FL' AS source_state, scrubbed, address_clean FROM {CLASSIFIED_FLORIDA}
        UNION ALL SELECT 'TX', scrubbed, address_clean FROM {PARSED_TEXAS})
    LEFT JOIN {_PARSED} USING (scrubbed)
    WHERE address_clean IS NOT NULL GROUP BY ALL"""

_WITH_OLD_ADDRESS = f"""(
    SELECT {KEY}, regexp_replace(coalesce(parsed, scrubbed, address_clean), '[.]0$', '') AS old
    FROM (
        SELECT {KEY}, scrubbed FROM {CLASSIFIED_FLORIDA} WHERE outcome = 'Kept'
        UNION ALL
        SELECT r.address_clean, city_clean, 'TX', zip_clean, coalesce(r.scrubbed, donor.scrubbed)
        FROM {RESOLVED_TEXAS} r
        SEMI JOIN ({GOLD_LOCATIONS_TX}) USING (address_clean, city_clean, zip_clean)
        LEFT JOIN {PARSED_TEXAS} donor ON donor.row_ord = r.donor_ord)
    LEFT JOIN {_PARSED} USING (scrubbed))"""

REKEY_GEO_CACHE = f"""
    SELECT {KEY}, first(lat ORDER BY lat, lon) AS lat, first(lon ORDER BY lat, lon) AS lon,
        count(DISTINCT old) AS old_keys
    FROM {with_repaired_keys(_WITH_OLD_ADDRESS)}
    ANTI JOIN {CACHED_POINTS} USING ({KEY})
    JOIN (SELECT * RENAME (address_clean AS old) FROM {CACHED_POINTS})
        USING (old, city_clean, state, zip_clean)
    GROUP BY ALL"""
