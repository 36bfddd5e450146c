"""Backfill historical gold tables directly from each day's downloads."""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from license_atlas.actions import run_concurrently
from license_atlas.functions.times import utc_midnight
from license_atlas.operators import feeds, florida, texas
from license_atlas.operators.locations import STATE_KEY, union_states
from license_atlas.plans.results import JobResult, finish
from license_atlas.profiles import LAYOUTS, FeedLayout
from license_atlas.schemas import COUNTS, schema_of
from license_atlas.sources.scratch import stage
from license_atlas.sources.tables import PartitionedTable

_DAY_KEY = ["fetch_day"]
_GOLD_SCHEMA = schema_of(
    *_DAY_KEY, *STATE_KEY, *COUNTS, "total_licenses", "address_type"
)


def rebuild_days(
    lines: DataFrame, path: str, days: Collection[datetime.date] | None = None
) -> JobResult:
    """Build both states' gold partitions for the given days, or all missing days, in one pass.

    Other partitions are unchanged. Returns the full table and a report of absent feeds and bad
    line counts for each day built.
    """
    table = PartitionedTable(
        lines.sparkSession, path, _GOLD_SCHEMA, [*_DAY_KEY, "source_state"]
    )
    dated_lines = feeds.with_fetch_day(lines)
    if days is None:
        existing_days = set(map(datetime.date.fromisoformat, table.partitions()))
        days = {
            day for (day,) in dated_lines.select(*_DAY_KEY).distinct().collect()
        } - existing_days
    report = {str(day): {"absent_feeds": [], "bad_lines": 0} for day in sorted(days)}
    if report:
        selected_lines = _filter_by_days(dated_lines, sorted(days))
        parsed_feeds = run_concurrently(
            table.spark,
            *[partial(_parse, selected_lines, layout) for layout in LAYOUTS]
        )
        _, loads = run_concurrently(
            table.spark,
            lambda: table.replace_partitions(_build_gold_by_day(parsed_feeds), days),
            lambda: feeds.load_report(selected_lines, parsed_feeds).collect(),
        )
        for load in sorted(loads):
            entry = report[str(load.fetch_day)]
            entry["bad_lines"] += load.bad_lines
            entry["absent_feeds"] += [load.feed] if load.status == "absent" else []
    return finish("gold by day", table.read(), report)


def _filter_by_days(dated_lines: DataFrame, days: list[datetime.date]) -> DataFrame:
    # The range predicate enables file skipping; the `isin` filter then selects the exact days.
    start, end = (
        utc_midnight(F.lit(day)) for day in (days[0], days[-1] + datetime.timedelta(1))
    )
    return dated_lines.filter(
        F.col("fetched_at").between(start, end) & F.col("fetch_day").isin(days)
    )


def _parse(lines: DataFrame, layout: FeedLayout) -> DataFrame:
    return stage(feeds.parse_lines(lines, layout).drop("line_bytes"))


def _build_gold_by_day(parsed_feeds: list[DataFrame]) -> DataFrame:
    florida_licenses, texas_licenses, outlets = (
        feeds.with_fetch_day(feeds.with_input_order(feeds.loaded(lines), layout))
        for lines, layout in zip(parsed_feeds, LAYOUTS, strict=True)
    )
    by_state = {
        "FL": florida.gold(florida_licenses, per=_DAY_KEY),
        "TX": texas.gold(texas_licenses, outlets, per=_DAY_KEY),
    }
    return union_states(by_state).fillna(0, COUNTS)
