"""DuckDB reference queries for `feeds`."""

from license_atlas.profiles import FLORIDA, LAYOUTS, REGISTRY, TEXAS, FeedLayout
from license_atlas.queries.common_sql import (
    FL_COUNTS,
    KEY,
    csv_fields,
    format_per_column,
    first,
    null_if_marker,
)
from license_atlas.queries.gold_sql import florida_gold_sql, texas_gold_sql

_FETCH_DAY_EXPR = "timezone('UTC', fetched_at)::DATE AS fetch_day"
_DECODE_EXPRS = {
    "UTF-8": "try(decode(line_bytes))",
    "ISO-8859-1": """coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(line_bytes), '..'), lambda b: chr(('0x' || b)::INT)), ''), '')""",
}


def split_lines(layout: FeedLayout) -> str:
    return f"""(
        SELECT *, {csv_fields("text")} AS fields FROM (
            SELECT *, {_FETCH_DAY_EXPR}, feed AS source_file, {_DECODE_EXPRS[layout.encoding]} AS text
            FROM feed_lines WHERE feed IN {list(layout.feeds)}))"""


def _headers_sql(layout: FeedLayout) -> str:
    first_lines = first(
        f"{split_lines(layout)} WHERE line_no = 1", "file_id", "line_id"
    )
    return f"""(
        SELECT file_id, feed, if(text != '', coalesce(fields, []), []) AS names
        FROM {first_lines})"""


def _parsed_lines_sql(layout: FeedLayout) -> str:
    expected_names = list(layout.header_names or layout.columns)
    lines = f"(SELECT *, {expected_names} AS names FROM {split_lines(layout)})"
    if layout.header_names:
        lines = f"""{split_lines(layout)} LEFT JOIN {_headers_sql(layout)} USING (file_id)
            WHERE line_no != 1"""
    header_check_fn = "list_has_all" if layout.needs_every_column else "list_has_any"
    column_exprs = ", ".join(
        f"{null_if_marker(f'fields[list_position(names, {name!r})]')} AS {column}"
        for name, column in zip(expected_names, layout.columns, strict=True)
    )
    return f"""(
        SELECT line_id, file_id, line_no, source_file, fetched_at, fetch_day, {column_exprs},
            names, fields,
            [list_position({list(layout.feeds)}, source_file), file_id, line_no, line_id]
                AS row_ord,
            CASE WHEN NOT coalesce({header_check_fn}(names, {expected_names}), false) THEN 'unreadable_file'
                WHEN text IS NULL THEN 'bad_encoding' WHEN text = '' THEN 'empty'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) > len(names) THEN 'too_many_fields' END AS problem
        FROM {lines})"""


def _valid_records_sql(layout: FeedLayout) -> str:
    return f"(FROM {_parsed_lines_sql(layout)} WHERE problem IS NULL)"


_FL_FIELDS = ", ".join(FLORIDA.layout.columns)
_ALL_PARSED = " UNION ALL BY NAME ".join(
    f"FROM {_parsed_lines_sql(layout)}" for layout in LAYOUTS
)

INGEST_FL_FILES = f"""
    SELECT line_id, source_file, fetched_at, {_FL_FIELDS} FROM {_valid_records_sql(FLORIDA.layout)}"""

INGEST_TX_FILES = f"""
    SELECT line_id, source_file, fetched_at, {", ".join(TEXAS.layout.columns)}
    FROM {_valid_records_sql(TEXAS.layout)}"""

INGEST_REGISTRY_FILES = f"""
    SELECT line_id, fetched_at, {", ".join(REGISTRY.columns)} FROM {_valid_records_sql(REGISTRY)}"""

REJECTED_FEED_LINES = f"""
    SELECT line_id, file_id, line_no, source_file, fetched_at, problem
    FROM ({_ALL_PARSED}) WHERE problem IS NOT NULL"""

GOLD_FROM_LANDED_FILES = f"""
    SELECT fetch_day, source_state, {KEY},
        {format_per_column("coalesce({0}, 0) AS {0}", FL_COUNTS + ", count_booth")}, total_licenses, address_type
    FROM (
        SELECT *, 'FL' AS source_state FROM ({florida_gold_sql(_valid_records_sql(FLORIDA.layout), "fetch_day,")})
        UNION ALL BY NAME
        SELECT *, 'TX' AS source_state
        FROM ({texas_gold_sql(_valid_records_sql(TEXAS.layout), _valid_records_sql(REGISTRY), "fetch_day,")}))"""

FEED_LOAD_REPORT = f"""
    WITH lines AS (
        SELECT *, {_FETCH_DAY_EXPR},
            line_id IN (SELECT line_id FROM ({_ALL_PARSED}) WHERE problem IS NULL) AS loads
        FROM feed_lines),
    expected AS (
        SELECT DISTINCT fetch_day,
            unnest({[feed for layout in LAYOUTS for feed in layout.feeds]}) AS feed
        FROM lines),
    counted AS (
        SELECT fetch_day, feed, count(DISTINCT file_id) AS file_count,
            count(line_id) AS line_count, count(*) FILTER (loads) AS loaded_rows
        FROM expected LEFT JOIN lines USING (fetch_day, feed) GROUP BY ALL)
    SELECT *, lag(loaded_rows) OVER (PARTITION BY feed ORDER BY fetch_day) AS previous_rows,
        CASE WHEN line_count = 0 THEN 'absent' WHEN loaded_rows = 0 THEN 'unreadable'
            WHEN loaded_rows < previous_rows / 2 THEN 'shrunk' ELSE 'ok' END AS status
    FROM counted"""

FEED_HEADER_DRIFT = f"""
    SELECT DISTINCT file_id, header_name, feed,
        if(header_name IN names, 'unexpected', 'missing') AS finding,
        (SELECT count(*) - 1 FROM feed_lines l WHERE l.file_id = h.file_id) AS data_lines
    FROM (
        SELECT *, {list(TEXAS.layout.header_names)} AS expected,
            unnest(names || expected) AS header_name
        FROM {_headers_sql(TEXAS.layout)}) h
    WHERE (header_name IN names) != (header_name IN expected)"""

DIFF_DAILY_EXTRACTS = f"""
    WITH contents AS (
        SELECT source_file, fetch_day AS day, license_number,
            list_sort(list(DISTINCT [{_FL_FIELDS}])) AS content
        FROM {_valid_records_sql(FLORIDA.layout)} WHERE license_number IS NOT NULL GROUP BY ALL),
    days AS (
        SELECT source_file, day AS fetch_day,
            lag(day) OVER (PARTITION BY source_file ORDER BY day) AS previous_day
        FROM (SELECT DISTINCT source_file, day FROM contents) QUALIFY previous_day IS NOT NULL),
    n AS (FROM contents JOIN days USING (source_file) WHERE day = fetch_day),
    o AS (FROM contents JOIN days USING (source_file) WHERE day = previous_day)
    SELECT source_file, fetch_day, license_number, previous_day,
        CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
    FROM n FULL JOIN o USING (source_file, fetch_day, previous_day, license_number)
    WHERE n.content IS DISTINCT FROM o.content"""

_EXPECTED_HEADERS = list(TEXAS.layout.header_names)
_RENAME_KEY = "file_id, renamed_from"

# The header name at `position` in `names`, with a numeric suffix if it is a duplicate.
DEDUPLICATED_HEADER_NAME = """(
    [names[position]] || [names[position] || '.' || n FOR n IN range(1, len(names) + 1)
                          IF NOT list_contains(names, names[position] || '.' || n)]
    )[len(list_filter(names[:position], lambda name: name = names[position]))]"""

UNKNOWN_TEXAS_COLUMNS = f"""
    WITH placed AS (
        SELECT file_id, names, unnest(fields) AS value, generate_subscripts(fields, 1) AS position
        FROM {_valid_records_sql(TEXAS.layout)}),
    cells AS (
        SELECT file_id, {DEDUPLICATED_HEADER_NAME} AS column_name, value FROM placed
        WHERE {null_if_marker("value")} IS NOT NULL),
    columns AS (
        SELECT file_id, column_name, count(*) AS cells, count(DISTINCT value) AS different_values
        FROM cells WHERE column_name NOT IN {_EXPECTED_HEADERS} GROUP BY ALL),
    pairs AS (
        SELECT *, (
            SELECT count(DISTINCT value) FROM cells c
            WHERE c.file_id = u.file_id AND c.column_name = u.column_name
                AND value IN (SELECT value FROM cells WHERE column_name = renamed_from)
        ) AS familiar_values
        FROM (SELECT *, unnest({_EXPECTED_HEADERS}) AS renamed_from FROM columns) u
        ANTI JOIN (SELECT file_id, column_name AS renamed_from FROM cells)
            USING (file_id, renamed_from)),
    claims AS (
        SELECT *,
            CASE WHEN regexp_extract_all(upper(column_name), '[A-Z0-9]')
                    = regexp_extract_all(renamed_from, '[A-Z0-9]') THEN 'name'
                WHEN 2 * familiar_values >= different_values THEN 'values' END AS evidence,
            (evidence, -familiar_values, renamed_from, column_name) AS rank
        FROM pairs WHERE evidence IS NOT NULL)
    SELECT columns.*, renamed_from, evidence, familiar_values
    FROM columns
    LEFT JOIN {first(first("claims", "file_id, column_name", "rank"), _RENAME_KEY, "rank")}
        USING (file_id, column_name)"""
