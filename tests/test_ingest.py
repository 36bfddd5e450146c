"""Tests for ingesting downloads. Input lines are synthetic, and some are deliberately malformed."""

import csv
import datetime
import io
import random

import pytest
from pyspark.sql import functions as F
from license_atlas.functions.csv_text import (
    is_well_quoted,
    split_fields,
    unescape_quotes,
)
from license_atlas.plans.history import rebuild_days
from tests.support import (
    march_timestamp,
    make_feed_lines,
    make_df,
    collect_sorted_rows,
    settings,
    fail_at_write,
    table,
)


def florida_line(city=b"MIAMI", status=b"C"):
    return b'05,CL,"PE\xd1A, ""AL""",N/A,,1 Oak St,,,%b,FL,01134,1,7,%b,A' % (
        city,
        status,
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\rñ', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 6))
        ]
        for _ in range(2000)
    ] + [['"' * 100_000, "x" * 100_000], [""] * 50_000]

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = make_df(
        spark,
        "record array<string>, line string",
        [(r, to_csv_line(r)) for r in records],
    )
    fields = F.transform(split_fields("line"), unescape_quotes)
    assert lines.filter(
        is_well_quoted("line") & (fields == F.col("record"))
    ).count() == len(records)


def test_backfill_skips_existing_days_and_overwrites_requested_days(spark, out):
    def make_downloads(days, **fields):
        content = [florida_line(**fields), b'"']
        lines = [
            row
            for day in days
            for row in make_feed_lines(day, "Barbers", day, *content)
        ]
        return table(spark, "feed_lines", *lines)

    def get_city_by_day(result):
        return {
            day.day: city
            for day, city in collect_sorted_rows(result.rows, "fetch_day", "city_clean")
        }

    rebuild_days(make_downloads([1, 2], city=b"FIRST"), out)
    with fail_at_write(1):
        rebuild_days(make_downloads([1, 2, 3], city=b"LOST"), out)

    resumed = rebuild_days(make_downloads([1, 2, 3], city=b"NEXT"), out)
    assert get_city_by_day(resumed) == {1: "FIRST", 2: "FIRST", 3: "NEXT"}
    assert list(resumed.report) == ["2025-03-03"]
    assert resumed.report["2025-03-03"]["bad_lines"] == 1
    assert len(resumed.report["2025-03-03"]["absent_feeds"]) == 7

    overwritten = rebuild_days(
        make_downloads([1, 2, 3], city=b"AGAIN"), out, [march_timestamp(2).date()]
    )
    assert get_city_by_day(overwritten) == {1: "FIRST", 2: "AGAIN", 3: "NEXT"}
    emptied = rebuild_days(
        make_downloads([1], status=b"S"), out, [march_timestamp(1).date()]
    )
    assert get_city_by_day(emptied) == {2: "AGAIN", 3: "NEXT"}
