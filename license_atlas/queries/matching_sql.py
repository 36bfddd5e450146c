"""DuckDB SQL equivalents of the `matching` queries."""

from license_atlas.queries.common_sql import (
    feed,
    normalize_text,
    name_words,
    standardized,
    upper,
)
from license_atlas.queries.gold_sql import (
    BACKFILLED_TEXAS,
    IS_BACKFILL_SOURCE,
    MATCH_KEY,
    PARSED_TEXAS,
    SHOP_DIRECTORY,
)


def within_one_edit_sql(a: str, b: str) -> str:
    """Build a predicate for edit distance <= 1 in code points; `levenshtein` counts bytes."""
    return f"""CASE WHEN levenshtein({a}, {b}) <= 4 THEN list_bool_or([
        {a}[:i] = {b}[:i]
            AND ({a}[i + 2:] IN ({b}[i + 2:], {b}[i + 1:]) OR {a}[i + 1:] = {b}[i + 2:])
        FOR i IN range(length({a}) + 1)]) END"""


def connected_components_sql(edges: str) -> str:
    """Label each node `a` with the `lowest` node in its component. Edges must be symmetric."""
    return f"""(
        WITH RECURSIVE reached(a, lowest) AS (
            SELECT a, a FROM {edges} GROUP BY a HAVING a <= min(b)
            UNION SELECT b, lowest FROM reached JOIN {edges} USING (a) WHERE lowest < b)
        SELECT a, min(lowest) AS lowest FROM reached GROUP BY a)"""


_MAILING_ADDRESSES = standardized(feed("tx_licenses"), "mailing_line1", "mailing_line2")

LOCAL_SHOP_BACKFILL = f"""
    WITH own AS {PARSED_TEXAS}
    SELECT s.row_ord,
        CASE WHEN s.own_zip = d.own_zip THEN 'zip'
            WHEN {upper("s.own_city")} = {upper("d.own_city")} AND s.own_city != '' THEN 'city'
            ELSE 'name' END AS match_level,
        d.row_ord AS donor_ord, d.address_clean,
        d.row_ord > min(d.row_ord) OVER (PARTITION BY s.row_ord) AS differs_from_first
    FROM own s JOIN (FROM own WHERE {IS_BACKFILL_SOURCE}) d USING (business_name)
    WHERE s.address_clean IS NULL
    QUALIFY row_number() OVER (PARTITION BY s.row_ord
        ORDER BY list_position(['zip', 'city', 'name'], match_level), d.row_ord) = 1"""

FUZZY_SHOP_BACKFILL = f"""
    WITH s AS (
        SELECT row_ord, {normalize_text("business_name")} AS name FROM {BACKFILLED_TEXAS}
        WHERE address_source IN ('registry', 'none') AND length(name) >= 5),
    d AS (SELECT *, {normalize_text("business_name")} AS name FROM ({SHOP_DIRECTORY}) WHERE length(name) >= 5)
    SELECT row_ord, donor_ord, business_name AS shop_name, address_clean,
        (s.name != d.name)::INT AS edits
    FROM s JOIN d ON {within_one_edit_sql("s.name", "d.name")}
    QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY edits, donor_ord) = 1"""

REGISTRY_MATCH_ANY_ORDER = f"""
    SELECT l.row_ord, o.row_ord AS outlet_ord, outlet_address, outlet_city, outlet_zip,
        count(DISTINCT taxpayer_number) OVER (PARTITION BY l.row_ord) AS taxpayers
    FROM {PARSED_TEXAS} l JOIN {feed("tax_outlets")} o
        ON list_sort({name_words("licensee_name")}) = list_sort({name_words("taxpayer_name")})
    WHERE address_clean IS NULL AND {name_words("licensee_name")} != []
        AND upper(outlet_address) NOT LIKE '%PO BOX%'
    QUALIFY o.row_ord = min(o.row_ord) OVER (PARTITION BY l.row_ord)"""


def _licensee_identities_sql(
    relation: str, zip_source_col: str, count_alias: str
) -> str:
    return f"""(
        SELECT array_to_string({name_words("licensee_name")}, ' ') AS name_key, address_clean,
            regexp_extract({zip_source_col}, '[0-9]{{5}}') AS zip5, count(*) AS {count_alias}
        FROM {relation} WHERE '' NOT IN (name_key, address_clean, zip5) GROUP BY ALL)"""


LICENSEES_IN_BOTH_STATES = f"""
    FROM {_licensee_identities_sql(standardized(feed("fl_licenses")), "zip", "fl_records")}
    JOIN {_licensee_identities_sql(_MAILING_ADDRESSES, "mailing_locality", "tx_records")}
        USING (name_key, address_clean, zip5)"""

OWNER_NETWORKS = f"""
    WITH shops AS (
        SELECT row_ord, nullif({MATCH_KEY}, '') AS owner,
            CASE WHEN regexp_matches(address_clean, '^[0-9]') THEN address_clean
                || nullif(regexp_extract(mailing_locality, '[0-9]{{5}}'), '') END AS mailbox
        FROM {_MAILING_ADDRESSES} WHERE source_file = 'establishments'),
    links AS MATERIALIZED (
        SELECT a.row_ord AS a, b.row_ord AS b FROM shops a JOIN shops b
            ON a.row_ord = b.row_ord OR a.owner = b.owner OR a.mailbox = b.mailbox)
    SELECT a AS row_ord, lowest AS network_id, count(*) OVER (PARTITION BY lowest) AS network_size
    FROM {connected_components_sql("links")}"""

SIMILAR_BUSINESS_NAMES = f"""
    WITH names AS (
        SELECT {normalize_text("business_name")} AS name FROM {feed("fl_licenses")}
        UNION SELECT {normalize_text("business_name")} FROM {feed("tx_licenses")}),
    sets AS (
        SELECT name, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS grams
        FROM names),
    members AS (SELECT name, len(grams) AS size, unnest(grams) AS gram FROM sets)
    SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.gram = b.gram AND a.name < b.name
    GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8"""
