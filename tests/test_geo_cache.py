"""Tests for cache pruning, shuffle avoidance and idempotent imports. Coordinates are synthetic."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from license_atlas.geocoding.cache import (
    GeoCache,
    exclude_known_keys,
    with_cached_points,
)
from license_atlas.geocoding.requests import find_uncached_keys
from license_atlas.schemas import KEY
from license_atlas.sources.buckets import BUCKETS_SETTING, choose_bucket_count
from license_atlas.sources.inputs import Inputs
from license_atlas.sources.scratch import stage
from tests.support import (
    make_arrow_table,
    get_plan_metrics,
    collect_sorted_rows,
    settings,
    fail_at_write,
    table,
)

CACHED_PER_STATE = 20_000


def make_cache_df(ids, state="'FL'"):
    return ids.selectExpr(
        "concat(id, ' OAK ST') AS address_clean",
        "'MIAMI' AS city_clean",
        f"{state} AS state",
        "'33101' AS zip_clean",
        "double(id) AS lat",
        "0D AS lon",
    )


@pytest.fixture(scope="module")
def cache(spark, tmp_path_factory):
    geo_cache = GeoCache(spark, str(tmp_path_factory.mktemp("cache") / "it's a cache"))
    with settings(spark, {BUCKETS_SETTING: "16"}):
        geo_cache.append(
            make_cache_df(spark.range(CACHED_PER_STATE), "explode(array('FL', 'TX'))")
        )
    geo_cache.append(make_cache_df(spark.range(10)).withColumn("lat", F.lit(5.0)))
    return geo_cache


def test_small_lookup_uses_dynamic_partition_pruning(spark, cache):
    keys = stage(
        make_cache_df(
            spark.range(3, CACHED_PER_STATE + 9, CACHED_PER_STATE // 2)
        ).select(*KEY)
    )
    geocoded = with_cached_points(keys, cache, "FL")
    assert sorted(row.lat or -1 for row in geocoded.collect()) == [-1, 3, 10_003]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = (
            with_cached_points(keys, cache, "FL")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert re.search(
        r"PartitionFilters: .*map_state#\d+ = FL.*dynamicpruning\w+\(bucket", plan
    )
    assert 1 <= sum(get_plan_metrics(geocoded, "Scan", "numPartitions")) <= 3


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_joins_of_any_size_do_not_shuffle_cache(spark, cache, as_if_large, hot_rows):
    ids = spark.range(0, 2 * CACHED_PER_STATE, 20).union(
        spark.range(hot_rows).select(F.lit(7))
    )
    locations = stage(make_cache_df(ids).select(*KEY))
    geocoded = with_cached_points(locations, cache, "FL")
    latitudes = sorted(row.lat for row in geocoded.collect() if row.lat is not None)
    assert latitudes == sorted([*range(0, CACHED_PER_STATE, 20), *[5] * hot_rows])
    assert sum(get_plan_metrics(geocoded, "Exchange", "shuffleRecordsWritten")) < 2500

    keys = stage(locations.distinct())
    misses = exclude_known_keys(keys, cache.rows("FL", near=keys))
    assert len(misses.collect()) == 1000
    assert sum(get_plan_metrics(misses, "Exchange", "shuffleRecordsWritten")) < 2500


def test_unbucketed_cache_is_filtered_before_shuffle(spark):
    locations = stage(make_cache_df(spark.range(-5, 5)))
    misses = find_uncached_keys(
        locations, stage(make_cache_df(spark.range(CACHED_PER_STATE)))
    )
    assert len(misses.collect()) == 5
    assert sum(get_plan_metrics(misses, "Exchange", "shuffleRecordsWritten")) <= 15


def test_cache_reopens_from_path_without_catalog_entry(spark, out):
    existing_tables = {entry.name for entry in spark.catalog.listTables()}
    with settings(spark, {BUCKETS_SETTING: "3"}):
        GeoCache(spark, out).append(make_cache_df(spark.range(50)))
    (table_name,) = {
        entry.name for entry in spark.catalog.listTables()
    } - existing_tables
    spark.sql(f"DROP TABLE {table_name}")

    reopened = GeoCache(spark, out)
    assert reopened.extend(make_cache_df(spark.range(40, 60))).count() == 10
    with settings(spark, {BUCKETS_SETTING: "5"}):
        assert reopened.compact().count() == 60
    assert len(list(Path(out).glob("000002-*/map_state=FL/bucket=*"))) == 5
    assert reopened.extend(make_cache_df(spark.range(61))).count() == 1


def test_bucket_count_scales_with_source_size(spark, monkeypatch):
    source = stage(make_cache_df(spark.range(CACHED_PER_STATE)))
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        choose_bucket_count(source)
        == choose_bucket_count(spark.range(1))
        == parallelism
    )
    monkeypatch.setattr("license_atlas.sources.buckets._BUCKET_BYTES", 100)
    assert choose_bucket_count(source.distinct()) > 1000


def test_file_is_reimported_only_when_modified(spark, tmp_path, out):
    source_dir = tmp_path / "my tables" / "geo_cache.parquet"
    source_dir.mkdir(parents=True)

    def write_cache_file(name, *rows):
        pq.write_table(make_arrow_table("geo_cache", rows), source_dir / name)

    def import_and_collect():
        files = Inputs(spark, str(source_dir.parent)).files("geo_cache")
        cached = GeoCache(spark, out).import_files(files).rows()
        return collect_sorted_rows(cached, "zip_clean", "lat", "copies")

    write_cache_file("a[1].parquet", {"zip_clean": "1.0"}, {"zip_clean": "1"})
    with fail_at_write(3):
        import_and_collect()
    assert import_and_collect() == [("1", 26.0, 2)]

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it would fail.
    first_file = source_dir / "a[1].parquet"
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_cache_file("b.parquet", {"zip_clean": "2"})
    assert import_and_collect() == [("1", 26.0, 2), ("2", 26.0, 1)]

    write_cache_file("a[1].parquet", {"zip_clean": "1", "lat": 1.0}, {"zip_clean": "3"})
    assert import_and_collect() == [("1", 26.0, 2), ("2", 26.0, 1), ("3", 26.0, 1)]


def test_missing_cache_is_treated_as_empty(spark, tmp_path, out):
    cache = GeoCache(spark, out).import_files(
        Inputs(spark, str(tmp_path)).files("geo_cache")
    )
    geocoded = with_cached_points(table(spark, "stored_locations", {}), cache, "FL")
    assert collect_sorted_rows(geocoded, "lat") == [(None,)]
    assert not Path(out).exists()
