"""DuckDB SQL fragments shared by the `_sql` modules.

They implement the rules as simply as possible, using token lists and full-table joins, and share
no logic with the Spark code under test.
"""

from license_atlas.functions.addresses import SUFFIX_ABBREVIATIONS
from license_atlas.functions.text import NULL_MARKERS, WHITE_SPACE
from license_atlas.schemas import INPUT_TABLES

KEY = "address_clean, city_clean, state, zip_clean"
FL_COUNTS = "count_barber, count_cosmetologist, count_salon, count_barbershop, count_owner, count_school"
TX_COUNTS = "count_barber, count_cosmetologist, count_salon, count_barbershop, count_school, count_booth"
MEASURES = f"total_licenses, {FL_COUNTS}, count_booth"
IS_ACTIVE = "coalesce(primary_status IN ('C', 'P') AND secondary_status = 'A', false)"

_DIRECTIONS = (
    "('N', 'S', 'E', 'W', 'NE', 'NW', 'SE', 'SW', 'NORTH', 'SOUTH', 'EAST', 'WEST')"
)
_UNIT_TYPES = "('APT', 'UNIT', 'STE', 'SUITE', 'LOT', 'TRLR', 'RM', '#')"


def format_per_column(template: str, columns: str) -> str:
    """Format `template` for each comma-separated column, substituting its name for `{0}`."""
    return ", ".join(template.format(name) for name in columns.split(", "))


SUMMED_MEASURES = format_per_column("coalesce(sum({0}), 0)::BIGINT AS {0}", MEASURES)


def strip(expr: str) -> str:
    return f"trim({expr}, '{WHITE_SPACE}')"


def upper(expr: str) -> str:
    return f"upper(replace({expr}, 'ß', 'SS'))"


def normalize_text(expr: str) -> str:
    return upper(strip(expr))


def name_words(expr: str) -> str:
    return f"regexp_extract_all({upper(expr)}, '[^,{WHITE_SPACE}]+')"


def null_if_marker(expr: str) -> str:
    return f"if({expr} IN {NULL_MARKERS}, NULL, {expr})"


def feed(table: str) -> str:
    """Build a subquery that replaces a feed table's null markers with NULL."""
    string_columns = [
        field.name
        for field in INPUT_TABLES[table]
        if field.dataType.typeName() == "string"
    ]
    replacements = ", ".join(
        f"{null_if_marker(name)} AS {name}" for name in string_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def with_repaired_keys(relation: str) -> str:
    key_exprs = format_per_column("regexp_replace({0}, '[.]0$', '') AS {0}", KEY)
    return f"(SELECT * REPLACE ({key_exprs}) FROM {relation})"


def first(relation: str, keys: str, order_by: str) -> str:
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def standardized(
    relation: str, line1: str = "address_line1", line2: str = "address_line2"
) -> str:
    """Add `raw_address`, `scrubbed`, `address_clean` and columns for the removed directionals."""
    raw_address_expr = strip(f"coalesce({line1}, '') || ' ' || coalesce({line2}, '')")
    return f"""(
        WITH joined AS (SELECT *, {raw_address_expr} AS raw_address FROM {relation}),
        screened AS (
            SELECT *, CASE WHEN length(raw_address) >= 3 AND upper(raw_address) NOT LIKE 'PO BOX%'
                THEN regexp_replace({upper("raw_address")}, '[^A-Z0-9 #-]', '', 'g') END AS scrubbed
            FROM joined),
        worded AS (SELECT *, regexp_extract_all(scrubbed, '#|[^ #]+') AS words FROM screened),
        measured AS (
            SELECT *, len(words) - if(words[-2] IN {_UNIT_TYPES}, 2, 0) AS street_end FROM worded),
        trailed AS (
            SELECT *, CASE WHEN street_end > 2 AND words[street_end] IN {_DIRECTIONS}
                THEN words[street_end] END AS after_street
            FROM measured),
        led AS (
            SELECT *, street_end - (after_street IS NOT NULL)::INT AS kept_end,
                CASE WHEN kept_end >= 4 AND words[2] IN {_DIRECTIONS}
                    THEN words[2] END AS before_street
            FROM trailed)
        SELECT *, CASE WHEN street_end >= 2 AND regexp_matches(words[1], '^[0-9]')
            THEN array_to_string(words[1:1] || words[if(before_street IS NULL, 2, 3):kept_end]
                || words[street_end + 1:], ' ')
            ELSE scrubbed END AS address_clean
        FROM led)"""


def with_postal_address(relation: str) -> str:
    """Filter to rows with a house number and add `zip5`, `building` and `postal_address`."""
    scrubbed = f"regexp_replace({upper('address_clean')}, '[^A-Z0-9 #-]', '', 'g')"
    suffix_cases = " ".join(
        f"WHEN '{suffix}' THEN '{abbr}'"
        for suffix, abbr in SUFFIX_ABBREVIATIONS.items()
    )
    return f"""(
        WITH worded AS (
            SELECT *, left(zip_clean, 5) AS zip5,
                list_transform(regexp_extract_all({scrubbed}, '#|[^ #]+'),
                    lambda w: CASE w {suffix_cases} ELSE w END) AS words
            FROM {relation} WHERE regexp_matches(address_clean, '^[0-9]')),
        measured AS (
            SELECT *, CASE WHEN words[-2] = '#' AND words[-3] IN {_UNIT_TYPES} THEN 3
                WHEN words[-2] IN {_UNIT_TYPES} THEN 2 ELSE 0 END AS unit_words
            FROM worded)
        SELECT *, array_to_string(words[1:len(words) - unit_words], ' ') AS building,
            building || if(unit_words > 0, ' # ' || words[-1], '') AS postal_address
        FROM measured)"""


ADDRESS_TYPE = """if(total_licenses <= 1 AND regexp_matches(address_clean, 'APT|UNIT|TRLR|LOT'),
    'Residential', 'Commercial')"""


def in_state_box(state: str) -> str:
    return f"""if({state} = 'FL',
        lat BETWEEN 24.3 AND 31.1 AND lon BETWEEN -87.7 AND -79.8,
        lat BETWEEN 25.8 AND 36.5 AND lon BETWEEN -106.6 AND -93.5)"""


def distance_meters(a: str, b: str) -> str:
    """Build a haversine distance expression. `a` and `b` prefix each point's `lat` and `lon`."""
    return f"""2 * 6371000 * asin(sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2)
        + cos(radians({a}lat)) * cos(radians({b}lat))
        * pow(sin(radians({b}lon - {a}lon) / 2), 2)))"""


def csv_fields(line: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields, or yields NULL on invalid quoting."""
    field_pattern = '("([^"]|"")*"|[^",]*),'
    return f"""CASE WHEN regexp_full_match({line} || ',', '({field_pattern})+')
        THEN list_transform(regexp_extract_all({line} || ',', '{field_pattern}', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) END"""
