"""Parse geocoder responses. A malformed line or body does not affect other records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.functions.csv_text import FIELD
from license_atlas.geocoding.providers import BATCH, SINGLE
from license_atlas.operators.groups import aggregate
from license_atlas.operators.joins import lookup_join_all

_NUMBER = r"[+-]?+\d++(?:\.\d++)?+"

# A matched line: item number, input, status, match type, address, "lon,lat", up to two more fields.
# Capture groups: 2 item number, 4 longitude, 5 latitude.
_MATCHED_LINE = (
    rf'\A("?+)(\d{{1,18}}+)\1,{FIELD},("?+)Match\3,{FIELD},{FIELD},'
    rf'"({_NUMBER}),({_NUMBER})"(?:,{FIELD}){{0,2}}+\z'
)


def parse_batch_hits(responses: DataFrame) -> DataFrame:
    """Parse each matched batch response line into a row with `line_no`, `item_no`, `lat` and `lon`."""
    passthrough_cols = [name for name in responses.columns if name != "body"]
    lines = responses.filter(F.col("provider") == BATCH.name).select(
        *passthrough_cols,
        F.posexplode(F.split("body", r"\r?\n")).alias("line_index", "line"),
    )
    return (
        lines.filter(F.col("line").rlike(_MATCHED_LINE))
        .withColumn(
            "parts", F.split(F.regexp_replace("line", _MATCHED_LINE, "$2 $4 $5"), " ")
        )
        .selectExpr(
            *passthrough_cols,
            "line_index + 1 AS line_no",
            "bigint(parts[0]) AS item_no",
            "double(parts[2]) AS lat",
            "double(parts[1]) AS lon",
        )
    )


def with_single_point(responses: DataFrame) -> DataFrame:
    """Add `point`: the first candidate in a valid single-address response, otherwise null."""

    def build_coordinate_sql(index: int) -> str:
        # `to_json` keeps the quotes around strings, so only JSON numbers cast successfully.
        value = f"try_variant_get(parsed, '$[0].features[0].center[{index}]')"
        return f"try_cast(to_json({value}) AS DOUBLE)"

    # The parser stops after the first JSON value. Append a hash as a sentinel and read it back to
    # verify that the body has no trailing content.
    parse_sql = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    is_fully_parsed = "try_variant_get(parsed, '$[1]', 'bigint') = xxhash64(body)"
    is_successful = f"provider = '{SINGLE.name}' AND http_status = 200"
    # Using `explode` ensures the body is parsed once, however downstream filters use the point.
    return (
        responses.selectExpr(
            "*", f"explode(array(if({is_successful}, {parse_sql}, NULL))) AS parsed"
        )
        .selectExpr(
            "*",
            f"{build_coordinate_sql(1)} AS lat",
            f"{build_coordinate_sql(0)} AS lon",
        )
        .selectExpr(
            *responses.columns,
            f"if({is_fully_parsed} AND lat != 0 AND lon IS NOT NULL, struct(lat, lon), NULL) AS point",
        )
    )


def parse_single_hits(responses: DataFrame) -> DataFrame:
    """Return one row per matched single-address response, with its `lat` and `lon`."""
    hits = with_single_point(responses).filter("point IS NOT NULL")
    return hits.selectExpr("*", "point.*").drop("point", "body")


def with_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each logged request's `outcome` and the `lat` and `lon` of its minimum matched point.

    In order of precedence, the outcome is `hit` for a match, `miss` if the call returned HTTP 200,
    `failed` for any other response, or `unanswered` if there is no response.
    """
    calls = aggregate(
        with_single_point(responses),
        ["call_id"],
        "if(bool_or(http_status = 200), 'miss', 'failed') AS without_hit",
        "min(point) AS call_point",
    )
    return _with_min_point(requests, calls, responses).selectExpr(
        *requests.columns,
        "if(point IS NULL, coalesce(without_hit, 'unanswered'), 'hit') AS outcome",
        "point.*",
    )


def extract_logged_hits(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the logged requests that matched. Each response goes through at most one parser."""
    single_responses = responses.filter(
        f"provider = '{SINGLE.name}' AND http_status = 200"
    )
    calls = aggregate(
        with_single_point(single_responses), ["call_id"], "min(point) AS call_point"
    )
    hits = _with_min_point(requests, calls, responses).filter("point IS NOT NULL")
    return hits.selectExpr(*requests.columns, "point.*")


def _with_min_point(
    requests: DataFrame, calls: DataFrame, responses: DataFrame
) -> DataFrame:
    item_key = ["call_id", "item_no"]
    items = aggregate(
        parse_batch_hits(responses), item_key, "min(struct(lat, lon)) AS item_point"
    )
    joined = lookup_join_all(
        requests, [(calls, ["call_id"]), (items, item_key)], spread_by="request_id"
    )
    return joined.withColumn("point", F.least("call_point", "item_point"))
