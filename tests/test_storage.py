"""Tests for stored tables, CSV exports, the shared staging folder and the SQL database."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from license_atlas.errors import (
    ConfigurationError,
    IncompleteLoadError,
    NotATableError,
)
from license_atlas.geocoding.cache import DatabaseCache
from license_atlas.queries.gold import (
    gold_database_round_trip,
    raw_snapshots_to_database,
)
from license_atlas.queries.maps import geocode_into_database_cache
from license_atlas.schemas import GOLD, schema_of
from license_atlas.sources.buckets import BUCKETS_SETTING
from license_atlas.sources.database import SETTINGS_PREFIX, Database
from license_atlas.sources.exports import CsvExport, publish_geojson
from license_atlas.sources.scratch import (
    release,
    get_shared_folder,
    stage,
    stage_result,
)
from license_atlas.sources.tables import KeyedTable, Table, publish
from tests.support import (
    data_dir,
    make_df,
    get_plan_metrics,
    new_derby_settings,
    collect_sorted_rows,
    settings,
    fail_at_write,
    table,
)

PAIRS_SCHEMA = schema_of("name", "records")


def make_pairs_df(spark, **records):
    return make_df(spark, "name string, records long", records.items())


def test_only_committed_writes_are_visible(spark, out):
    target = Table(spark, out, PAIRS_SCHEMA)
    assert collect_sorted_rows(target.read()) == []
    target.replace(make_pairs_df(spark, a=1))
    with fail_at_write(1):
        target.replace(make_pairs_df(spark, lost=1))
    with fail_at_write(1):
        target.append(make_pairs_df(spark, b=2), tag="once")
    target.append(make_pairs_df(spark, b=2), tag="once")
    target.append(make_pairs_df(spark, b=2), tag="once")
    assert collect_sorted_rows(target.read()) == [("a", 1), ("b", 2)]


def test_replace_retains_previous_version(spark, out):
    target = Table(spark, out, PAIRS_SCHEMA)
    previous_df = target.replace(make_pairs_df(spark, a=1))
    target.replace(make_pairs_df(spark, b=2))
    assert collect_sorted_rows(previous_df) == [("a", 1)]
    assert collect_sorted_rows(target.read()) == [("b", 2)]
    assert target.superseded_folders() == [f"{out}/000001-full"]


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    with pytest.raises(NotATableError):
        Table(spark, str(tmp_path), PAIRS_SCHEMA).replace(make_pairs_df(spark, a=1))


def test_upserts_and_deletes_are_idempotent_and_atomic(spark, out):
    target = KeyedTable(spark, out, PAIRS_SCHEMA, ["name"])
    target.start(make_pairs_df(spark, a=1, b=1, c=1))
    for step, change in enumerate([{"a": 0}, {"b": 2}, {}, {"a": 3, "c": 0}, {"d": 4}]):
        changes_df = make_pairs_df(spark, **change)
        target.merge(
            changes_df.filter("records > 0"), f"step{step}", replaced=changes_df
        )
    target.merge(make_pairs_df(spark, a=0), "step0")
    target.start(make_pairs_df(spark, late=1))
    with fail_at_write(1):
        target.merge(make_pairs_df(spark, a=9, lost=1), "stopped")
    assert collect_sorted_rows(target.read()) == [("a", 3), ("b", 2), ("d", 4)]


def test_stage_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in stage(make_pairs_df(spark, a=1)).inputFiles()
    )


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ConfigurationError):
        get_shared_folder(cluster_session)


def test_staging_cleans_up_only_its_own_files(spark, out):
    published_df = publish(make_pairs_df(spark, a=1), out)
    staged_df = stage(make_pairs_df(spark, b=2))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    result_df = stage_result(lambda: stage(published_df).union(staged_df))
    assert (
        len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        and result_df.count() == 2
    )
    release(result_df, published_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths and published_df.count() == 1


def test_small_reads_and_merges_use_bucket_pruning(spark, out):
    target = KeyedTable(spark, out, PAIRS_SCHEMA, ["name"])
    initial_df = spark.range(100_000).selectExpr("string(id) AS name", "id AS records")
    with settings(spark, {BUCKETS_SETTING: "48"}):
        target.start(initial_df)
    updates_df = make_pairs_df(spark, **{str(n): -1 for n in range(12)})
    target.merge(updates_df, "few")
    assert len(list(Path(out).glob("*-few/bucket=*"))) <= 12
    pruned_df = target.read(near=updates_df)
    assert sum(row.records == -1 for row in pruned_df.collect()) == 12
    assert 0 < sum(get_plan_metrics(pruned_df, "Scan", "numOutputRows")) < 30_000
    assert target.read().count() == 100_000

    # A merge that touches every bucket rewrites the table with the session's current bucket count.
    with settings(spark, {BUCKETS_SETTING: "2"}):
        target.merge(initial_df.filter("records >= 12"), "many")
    assert (
        len(target.stored.partitions()) == len(target.stored.superseded_folders()) == 2
    )
    assert target.read(near=updates_df).filter("records = -1").count() == 12


def test_csv_export_preserves_control_characters(spark, out):
    df = make_pairs_df(spark, **{'a\0"b': 1, "\0": 2, 'c\\"': 3, '""': 4})
    assert collect_sorted_rows(
        CsvExport(spark, out, PAIRS_SCHEMA).replace(df)
    ) == collect_sorted_rows(df)


def test_geojson_export_writes_one_feature_per_line(spark, out):
    name = 'Peña "Cuts"\n'
    points_df = make_df(
        spark, "name string, lat double, lon double", [(name, 26.5, -80.25)]
    )
    assert collect_sorted_rows(publish_geojson(points_df, out)) == collect_sorted_rows(
        points_df
    )
    lines = [
        line
        for file in Path(out).glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    geometry = {"type": "Point", "coordinates": [-80.25, 26.5]}
    feature = {"type": "Feature", "geometry": geometry, "properties": {"name": name}}
    assert list(map(json.loads, lines)) == [feature]


def test_database_uses_session_settings_and_replaces_tables(spark):
    for job in (
        gold_database_round_trip,
        raw_snapshots_to_database,
        geocode_into_database_cache,
    ):
        with pytest.raises(ConfigurationError):
            job(spark, data_dir("sf0.001"))
    # These are dummy credentials; the embedded database accepts any login.
    (url,) = new_derby_settings(spark).values()
    jdbc_options = {"user": "app", "password": "made-up-password", "url": url}
    with settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in jdbc_options.items()}
    ):
        database = Database.from_settings(spark)
    assert database.options == jdbc_options and "made-up" not in repr(database)

    long_address = " é" * 40_000
    rows = [{"address_clean": long_address}, {"address_clean": None}, {"state": "FL "}]
    for _ in range(2):
        database.replace_gold("FL", table(spark, "stored_locations", *rows), GOLD["FL"])
    assert collect_sorted_rows(database.read_gold("FL"), "address_clean") == [
        (long_address,)
    ]


def test_cache_treats_missing_table_as_empty_but_raises_on_connection_error(
    spark, database
):
    cache = DatabaseCache(database)
    assert cache.rows("FL").isEmpty()
    for zip_code in ("1", "2.0"):
        cache.append(
            table(
                spark, "geo_cache", {"zip_clean": zip_code, "lat": 26.123456789012345}
            )
        )
    assert collect_sorted_rows(cache.rows("FL"), "zip_clean", "lat")[1] == (
        "2.0",
        26.123456789012345,
    )
    with pytest.raises(Py4JJavaError):
        DatabaseCache(Database(spark, {"url": "jdbc:derby:memory:never-created"})).rows(
            "FL"
        )


def test_geocoding_into_database_cache_is_idempotent(spark, database):
    first_df, second_df = (
        geocode_into_database_cache(spark, data_dir("sf0.001")) for _ in range(2)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df) != []


def test_failed_load_preserves_existing_database_table(spark, database):
    df = table(spark, "stored_locations", {})
    database.replace_gold("FL", df, GOLD["FL"])
    failing_df = stage(df).withColumn(
        "city_clean", F.raise_error("lost row").cast("string")
    )
    with pytest.raises(Exception, match="lost row"):
        database.replace_gold("FL", failing_df, GOLD["FL"])
    assert collect_sorted_rows(database.read_gold("FL"), "city_clean") == [("MIAMI",)]


def test_duplicates_from_task_retries_are_not_visible_to_readers(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save

    def replace_table(city, num_duplicated_loads):
        duplicate_flags = iter([True] * num_duplicated_loads)

        def save_with_duplicates(writer, **options):
            original_save(writer, **options)
            if next(duplicate_flags, False):
                original_save(writer, **{**options, "mode": "append"})

        monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicates)
        df = table(spark, "stored_locations", {"city_clean": city})
        database.replace_gold("FL", df, GOLD["FL"])

    replace_table("FIRST", num_duplicated_loads=1)
    with pytest.raises(IncompleteLoadError):
        replace_table("SECOND", num_duplicated_loads=99)
    assert collect_sorted_rows(database.read_gold("FL"), "city_clean") == [("FIRST",)]
