"""Tests for geocode planning, API calls and caching. Services, coordinates and token are fake."""

import csv
import dataclasses
import email
import io
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from license_atlas.geocoding.cache import GeoCache
from license_atlas.geocoding.calls import GeocodeRun
from license_atlas.geocoding.clients import AddressSearchClient, BatchUploadClient
from license_atlas.geocoding.providers import BATCH, SINGLE
from license_atlas.geocoding.requests import (
    address_query,
    number_requests,
    plan_requests,
)
from license_atlas.operators.groups import union_by_name
from license_atlas.queries import maps, maps_sql
from license_atlas.schemas import KEY
from tests.support import (
    assert_matches_sql,
    data_dir,
    get_plan_metrics,
    collect_sorted_rows,
    fail_at_write,
    table,
    write_tables,
)

TOKEN = "made-up-token"


def make_locations_df(spark, count, state="FL"):
    rows = [{"address_clean": f"{n} OAK ST", "state": state} for n in range(count)]
    return table(spark, "stored_locations", *rows)


def plan_with_empty_cache(spark, locations, has_token=True):
    return plan_requests(locations, table(spark, "geo_cache"), has_token)


def logging_client(log_path: Path, pause=0.0):
    """Return a fake geocoder client that logs each call to a file.

    Batch requests match every address. Single requests match only even house numbers, and
    house number 2 resolves to a point outside Florida.
    """

    def client(payload, time_limit_s):
        start_time = time.time()
        time.sleep(pause)
        with open(log_path, "a") as file:
            file.write(json.dumps([start_time, time.time(), payload]) + "\n")
        if "\n" in payload:
            items = [fields[0] for fields in csv.reader(payload.splitlines())]
            return 200, "\n".join(f'{item},,Match,,,"-80.5,26.5"' for item in items)
        house_number = int(payload.partition("%")[0])
        center = [-80.5, 40.5 if house_number == 2 else 26.5]
        return 200, json.dumps(
            {"features": [] if house_number % 2 else [{"center": center}]}
        )

    return client


def read_logged_calls(log_path: Path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def test_keys_are_numbered_batched_and_routed_per_state(spark, as_if_large):
    locations = union_by_name(
        [
            make_locations_df(spark, 3000),
            make_locations_df(spark, 3001, "GA"),
            make_locations_df(spark, 10_001, "TX"),
        ]
    )
    requests = plan_with_empty_cache(spark, locations.union(locations))
    summary = requests.groupBy("state", "provider", "batch_no").agg(
        F.min("item_no"), F.max("item_no"), F.count_distinct("item_no"), F.count("*")
    )
    assert collect_sorted_rows(summary) == [
        ("FL", "single", 1, 0, 2999, 3000, 3000),
        ("GA", "batch", 1, 0, 3000, 3001, 3001),
        ("TX", "batch", 1, 0, 4999, 5000, 5000),
        ("TX", "batch", 2, 5000, 9999, 5000, 5000),
        ("TX", "batch", 3, 10_000, 10_000, 1, 1),
    ]
    assert collect_sorted_rows(
        plan_with_empty_cache(spark, make_locations_df(spark, 1), has_token=False),
        "provider",
    ) == [("batch",)]


def test_queries_are_encoded_as_url_paths(spark):
    address = "".join(map(chr, range(1, 300))) + "💈%2F"
    requests = table(spark, "geocode_requests", {"address_clean": address})
    expected = urllib.parse.quote(f"{address}, MIAMI, FL 33101")
    assert requests.select(address_query()).first()[0] == expected


def make_small_batch_run(spark, out, num_batches):
    run = GeocodeRun(spark, out)
    requests = plan_with_empty_cache(
        spark, make_locations_df(spark, 2 * num_batches), has_token=False
    )
    run.start(requests.withColumn("batch_no", F.expr("item_no div 2 + 1")))
    return run


def test_calls_respect_provider_concurrency_limit(spark, out, tmp_path):
    log_path = tmp_path / "calls"
    hits = make_small_batch_run(spark, out, 24).finish(
        BATCH, logging_client(log_path, pause=0.2)
    )
    assert hits.count() == hits.count() == 48
    calls = read_logged_calls(log_path)
    assert len(calls) == 24
    peak_concurrency = max(
        sum(start <= ts < end for start, end, _ in calls) for ts, _, _ in calls
    )
    assert peak_concurrency <= BATCH.calls_at_once


def test_errors_and_timeouts_are_nonfatal_and_not_retried_in_same_run(
    spark, out, tmp_path, caplog
):
    healthy_client = logging_client(tmp_path / "first")

    def flaky_client(payload, time_limit_s):
        if payload.startswith("0,"):
            raise ConnectionError(f"cannot reach ?access_token={TOKEN}")
        time.sleep(60 if payload.startswith("2,") else 0)
        return healthy_client(payload, time_limit_s)

    run = make_small_batch_run(spark, out, 5)
    assert (
        run.finish(dataclasses.replace(BATCH, time_limit_s=1), flaky_client).count()
        == 6
    )
    failures = run.replies().filter("http_status IS NULL")
    assert collect_sorted_rows(failures, "call_id", "error") == [
        (1, "ConnectionError"),
        (2, "TimeoutError"),
    ]
    assert "1 calls failed with TimeoutError" in caplog.text
    assert TOKEN not in caplog.text + str(run.replies().collect())

    assert (
        make_small_batch_run(spark, out, 5).finish(BATCH, healthy_client).count() == 6
    )
    assert len(read_logged_calls(tmp_path / "first")) == 3


def maintenance_client():
    return lambda payload, time_limit_s: (200, "<html>Down for maintenance</html>")


@pytest.mark.parametrize("query", [maps.geocode_in_batches, maps.geocode_per_address])
def test_new_run_retries_misses_and_failures_but_not_hits(spark, out, tmp_path, query):
    locations = [{"address_clean": f"{n} OAK ST"} for n in (4, 6)]
    input_dir = write_tables(tmp_path / "tables", stored_locations=locations)
    healthy_client = logging_client(tmp_path / "calls")
    for client in (
        maintenance_client(),
        lambda payload, time_limit_s: (429, "Slow down"),
    ):
        assert query(spark, input_dir, client, out).dropna().count() == 0
    for _ in range(2):
        assert query(spark, input_dir, healthy_client, out).dropna().count() == 2
    assert (
        "".join(payload for *_, payload in read_logged_calls(tmp_path / "calls")).count(
            "OAK"
        )
        == 2
    )


def test_request_numbering_scans_input_once(spark, tmp_path):
    rows = [{"address_clean": "2 OAK ST"}, {"city_clean": None}, {}, {}]
    input_dir = write_tables(tmp_path, stored_locations=rows)
    keys = (
        spark.read.parquet(f"{input_dir}/stored_locations.parquet")
        .select(*KEY)
        .distinct()
    )
    numbered = number_requests(keys, has_token=True)
    assert sorted(row.item_no for row in numbered.collect()) == [0, 1, 2]
    assert get_plan_metrics(numbered, "Scan", "numOutputRows") == [len(rows)]


def crashing_client(crash_prefix: str, client):
    """Wrap `client` to simulate a worker crash on any payload starting with `crash_prefix`."""

    def wrapper(payload, time_limit_s):
        if payload.startswith(crash_prefix):
            raise SystemExit("lost worker")
        return client(payload, time_limit_s)

    return wrapper


def test_resume_after_crash_does_not_resend_completed_batches(spark, out, tmp_path):
    serial_provider = dataclasses.replace(BATCH, calls_at_once=1)
    client = logging_client(tmp_path / "calls")
    with pytest.raises(Exception, match="lost worker"):
        make_small_batch_run(spark, out, 7).finish(
            serial_provider, crashing_client("12,", client)
        )
    assert len(read_logged_calls(tmp_path / "calls")) == 6
    assert make_small_batch_run(spark, out, 7).finish(BATCH, client).count() == 14
    assert len(read_logged_calls(tmp_path / "calls")) == 7


def test_resume_after_crash_resends_only_unflushed_single_calls(spark, out, tmp_path):
    serial_provider = dataclasses.replace(SINGLE, calls_at_once=1)
    run = GeocodeRun(spark, out)
    client = logging_client(tmp_path / "calls")
    requests = run.start(plan_with_empty_cache(spark, make_locations_df(spark, 100)))
    (crash_query,) = requests.filter("item_no = 52").select(address_query()).first()
    with pytest.raises(Exception, match="lost worker"):
        run.finish(serial_provider, crashing_client(crash_query, client))
    assert run.finish(SINGLE, client).count() == 50
    assert (
        len(read_logged_calls(tmp_path / "calls")) == 100 + 52 % SINGLE.calls_per_file
    )


def test_next_daily_run_requests_new_keys_and_uses_new_cache_entries(
    spark, out, tmp_path
):
    cached_later, new, geocoded = ({"address_clean": f"{n} OAK ST"} for n in (4, 6, 8))
    daily_inputs = [
        {"stored_locations": [cached_later, geocoded], "geo_cache": []},
        {
            "stored_locations": [cached_later, new, geocoded],
            "geo_cache": [cached_later],
        },
    ]
    empty_logs = {"geocode_requests": [], "geocode_replies": []}
    client = logging_client(tmp_path / "calls")
    for day, tables in enumerate(daily_inputs):
        input_dir = write_tables(tmp_path / f"day{day}", **tables, **empty_logs)
        results = [
            maps.plan_geocode_requests(spark, input_dir, out),
            maps.geocode_in_batches(spark, input_dir, client, out),
            maps.geocode_per_address(spark, input_dir, client, out).dropna(),
        ]
        exported = maps.map_export_fl(spark, input_dir, out)
    for result in results:
        assert collect_sorted_rows(result, "address_clean") == [
            ("6 OAK ST",),
            ("8 OAK ST",),
        ]
    assert collect_sorted_rows(exported, "address_clean") == [("4 OAK ST",)]
    assert (
        sum("8" in payload for *_, payload in read_logged_calls(tmp_path / "calls"))
        == 2
    )


def test_both_geocoder_queries_send_every_uncached_key(spark, awkward_dir, as_if_large):
    def batch_client(payload, time_limit_s):
        items = [fields[0] for fields in csv.reader(io.StringIO(payload))]
        return 200, "\n".join(
            f'{item},,Match,,,"-80.5,26.5"' for item in reversed(items)
        )

    def single_client(query, time_limit_s):
        return 200, '{"features": [{"center": [-80.5, 26.5]}]}'

    sql = f"SELECT *, 26.5::DOUBLE AS lat, -80.5::DOUBLE AS lon FROM ({maps_sql.UNCACHED_KEYS})"
    clients = {
        maps.geocode_in_batches: batch_client,
        maps.geocode_per_address: single_client,
    }
    for query, client in clients.items():
        assert_matches_sql(query(spark, awkward_dir, client), sql, awkward_dir)


def test_cache_deduplicates_keys_and_survives_failed_writes(spark, out):
    cache = GeoCache(spark, out)
    hits = table(spark, "geo_cache", {"lat": 27.0}, {"lat": 26.0}, {"zip_clean": "1.0"})
    with fail_at_write(1):
        cache.extend(hits)
    assert cache.extend(hits).count() == 2
    assert cache.extend(hits.withColumn("lat", F.lit(1.0))).count() == 0
    with fail_at_write(1):
        cache.compact()
    assert cache.rows().count() == 2
    cache.compact()
    assert collect_sorted_rows(cache.rows(), "zip_clean", "lat") == [
        ("1.0", 26.0),
        ("33101", 26.0),
    ]


def test_mapped_licenses_reconcile_with_national_totals(spark, awkward_dir):
    for input_dir in (data_dir("sf0.01"), awkward_dir):
        mapped = maps.license_map_points(spark, input_dir).filter("outcome = 'mapped'")
        totals = mapped.groupBy(*KEY).agg(F.sum("weight").alias("total"))
        select_clause = f"SELECT {', '.join(KEY)}, sum(total_licenses)::BIGINT AS total"
        assert_matches_sql(
            totals,
            f"{select_clause} FROM ({maps_sql.DAILY_REFRESH}) GROUP BY ALL",
            input_dir,
        )


@pytest.fixture
def sent(monkeypatch):
    """Capture outgoing requests and reject each with an HTTP 429 whose body echoes the URL."""
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        body = io.BytesIO(f"Slow down: {request.full_url}".encode())
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", None, body
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return requests


def test_search_client_sends_token_without_leaking_it(sent):
    client = AddressSearchClient("https://geocoder.example/places/", TOKEN)
    status, body = client("1%20OAK", 10)
    assert sent[0].selector.startswith(f"/places/1%20OAK.json?access_token={TOKEN}")
    assert status == 429 and TOKEN not in body + repr(client)


def test_batch_client_uploads_payload_as_multipart_file(sent):
    BatchUploadClient("https://geocoder.example/batch")(
        "0,1 PEÑA DR,MIAMI,FL,33101\n", 300
    )
    header = f"Content-Type: {sent[0].get_header('Content-type')}\r\n\r\n".encode()
    _, file_part = email.message_from_bytes(header + sent[0].data).get_payload()
    assert file_part.get_payload(decode=True).decode() == "0,1 PEÑA DR,MIAMI,FL,33101\n"
