"""Append-only geocode cache, shared across states to avoid paying for an address twice."""

import threading
import uuid
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from license_atlas.errors import NotATableError
from license_atlas.operators.groups import aggregate, first_per_key
from license_atlas.operators.joins import bucketed_lookup_join, prefilter_by_keys
from license_atlas.operators.locations import repair_keys
from license_atlas.profiles import STATES
from license_atlas.schemas import KEY, POINT, schema_of
from license_atlas.sources.buckets import bucket_column, choose_bucket_count
from license_atlas.sources.commits import VersionedOutput
from license_atlas.sources.database import Database
from license_atlas.sources.files import Folder, read_file_metadata, escape_glob_paths
from license_atlas.sources.scratch import release, scratch_scope, stage
from license_atlas.sources.tables import Table

_OTHER_STATE = "other"
_PARTITION_COLUMNS = ["map_state", "bucket"]
_CACHE_SCHEMA = (
    schema_of(*KEY, *POINT, "origin")
    .add("copies", LongType())
    .add("map_state", StringType())
    .add("bucket", IntegerType())
)
_FILE_VERSION_SCHEMA = (
    schema_of("path").add("length", LongType()).add("modificationTime", TimestampType())
)

# With the default committer, the next job would commit a killed job's completed tasks along with
# its own output, duplicating their rows.
_CREATE_TABLE_SQL = f"""
    CREATE TABLE IF NOT EXISTS {{name}}
        ({", ".join(f"{field.name} {field.dataType.simpleString()}" for field in _CACHE_SCHEMA)})
    USING parquet OPTIONS ('mapreduce.fileoutputcommitter.algorithm.version' = 2)
    PARTITIONED BY ({", ".join(_PARTITION_COLUMNS)})
    CLUSTERED BY ({", ".join(KEY)}) INTO {{buckets}} BUCKETS
    LOCATION '{{location}}'"""


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Keep the minimum point per key, an arbitrary choice that is independent of row order."""
    return first_per_key(points.selectExpr(*KEY, *POINT), KEY, POINT)


def exclude_known_keys(df: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is not in `known_keys`. Expects unique keys in `df`."""
    return df.join(known_keys.selectExpr(*KEY).distinct(), KEY, "left_anti")


def filter_by_state(df: DataFrame, state: str) -> DataFrame:
    """Return a state's rows with repaired keys, filtering first to allow predicate pushdown."""
    return repair_keys(df.filter(F.col("state").isin(state, f"{state}.0")))


class Cache(Protocol):
    """Cache interface for mapping jobs. A missing cache reads as empty; an unreadable one raises."""

    def rows(self, state: str, near: DataFrame | None = None) -> DataFrame:
        """Return a state's cached rows, or at least those with a key in `near`.

        Keys are repaired but not deduplicated.
        """

    def append(self, hits: DataFrame) -> DataFrame:
        """Append hits and return the added rows. Keys must already be repaired."""


def with_cached_points(locations: DataFrame, cache: Cache, state: str) -> DataFrame:
    """Add `lat` and `lon` to a state's locations, null on a cache miss. Expects repaired keys."""
    return bucketed_lookup_join(
        locations, deduplicate_points(cache.rows(state, near=locations)), KEY
    )


class DatabaseCache:
    """Geocode cache backed by a SQL database table."""

    def __init__(self, database: Database, table: str = "geo_cache"):
        self.database, self.table = database, table

    def stored(self, state: str | None = None) -> DataFrame:
        """Return the table's raw rows, or at least those for `state` if given."""
        return self.database.read_cache(self.table, state)

    def rows(self, state: str, near: DataFrame | None = None) -> DataFrame:
        cached = filter_by_state(self.stored(state), state)
        return cached if near is None else prefilter_by_keys(cached, near, KEY)

    def append(self, hits: DataFrame) -> DataFrame:
        added = stage(hits.select(*KEY, *POINT))
        self.database.append(self.table, escape_keys(added))
        return added


class GeoCache:
    """Geocode cache backed by a bucketed Spark table, so key joins and aggregations don't shuffle it.

    The table is also partitioned by state and bucket, so key lookups can prune partitions. Keys are
    stored repaired. Each row records its duplicate count in `copies` and its source in `origin`.

    The table is external: it is stored under `path` and registered in the session catalog on first
    use. An interrupted append may leave a partial write, which is safe as rows are independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.imports = Table(spark, f"{path}/_imports", _FILE_VERSION_SCHEMA)
        self._output = VersionedOutput(spark, path)
        self._entered: set[str] = set()
        self._entering = threading.Lock()

    def import_files(self, files: Sequence[str]) -> "GeoCache":
        """Import rows with uncached keys from another cache's Parquet files.

        Files are tracked by path, size and modification time, and reread only if these change.
        """
        if not files:
            return self
        versions = read_file_metadata(self.spark, files)
        if self.imports.exists():
            versions = versions.join(self.imports.read(), versions.columns, "left_anti")
        # Snapshot the versions first, so a file modified during the import is reread next time.
        versions = stage(versions)
        if new_paths := escape_glob_paths([row.path for row in versions.collect()]):
            self._import(
                repair_keys(
                    self.spark.read.schema(schema_of(*KEY, *POINT)).parquet(*new_paths)
                )
            )
            self.imports.append(versions.coalesce(1))
        release(versions)
        return self

    def rows(
        self, state: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return all rows, or at least those for `state` with a key in `near`. Keys may repeat."""
        if not self._output.exists():
            return (
                self.spark.range(0)
                .select()
                .to(_CACHE_SCHEMA)
                .drop(*_PARTITION_COLUMNS)
                .limit(0)
            )
        table_name, num_buckets = self._current()
        self.spark.catalog.refreshTable(table_name)
        cached = self.spark.table(table_name)
        if state:
            cached = cached.filter(
                F.col("map_state") == (state if state in STATES else _OTHER_STATE)
            )
        if near is None:
            return cached.drop(*_PARTITION_COLUMNS)
        # Dynamic partition pruning requires a filter on the broadcast side. The broadcast is small,
        # with at most one row per bucket.
        lookup_buckets = (
            near.select(bucket_column(KEY, num_buckets))
            .filter("bucket >= 0")
            .distinct()
        )
        pruned = cached.join(F.broadcast(lookup_buckets), "bucket", "left_semi").drop(
            *_PARTITION_COLUMNS
        )
        return prefilter_by_keys(pruned, near, KEY)

    def append(self, hits: DataFrame, origin: str = "geocoder") -> DataFrame:
        """Append hits without deduplicating and return the added rows. Expects repaired keys."""
        added = stage(hits.select(*KEY, *POINT))
        self._add(added.withColumn("copies", F.lit(1)), origin)
        return added

    def extend(self, hits: DataFrame) -> DataFrame:
        """Append the minimum point for each uncached key and return the added rows."""
        deduplicated = stage(deduplicate_points(hits))
        added = self.append(
            exclude_known_keys(deduplicated, self.rows(near=deduplicated))
        )
        release(deduplicated)
        return added

    def compact(self) -> DataFrame:
        """Rewrite the cache with one row per key, recomputing the bucket count.

        Return the compacted rows with counts of the merged `cache_rows` and distinct `points`.
        """
        points = aggregate(self.rows(), [*KEY, *POINT], "sum(copies) AS copies")
        agg_exprs = ["sum(copies) AS cache_rows", "count(*) AS points"]
        compacted = stage(first_per_key(points, KEY, POINT, *agg_exprs))
        self._replace(compacted.withColumn("copies", F.lit(1)), "compaction")
        return compacted.selectExpr(*KEY, *POINT, "cache_rows", "points")

    @scratch_scope()
    def _import(self, source: DataFrame) -> None:
        point_counts = aggregate(source, [*KEY, *POINT], "count(*) AS copies")
        if self._output.exists():
            point_counts = stage(point_counts)
            cached_keys = self.rows(near=point_counts).select(*KEY).distinct()
            point_counts = bucketed_lookup_join(
                point_counts, cached_keys, KEY, "left_anti"
            )
        self._add(point_counts, "import")

    def _add(self, df: DataFrame, origin: str) -> None:
        if self._output.exists():
            self._insert(df, origin, *self._current())
        else:
            self._replace(df, origin)

    def _replace(self, df: DataFrame, origin: str) -> None:
        num_buckets = choose_bucket_count(df)

        def write(path: str) -> None:
            Folder(self.spark, path).create()
            self._insert(df, origin, self._enter(path, num_buckets), num_buckets)

        # The folder name encodes the bucket count. The UUID avoids matching a stale catalog entry.
        self._output.commit(write, full=True, tag=f"{num_buckets}.{uuid.uuid4().hex}")

    def _current(self) -> tuple[str, int]:
        """Return the current table name and bucket count."""
        commit = self._output.commits()[0]
        if not (commit.is_full and commit.tag):
            raise NotATableError(
                f"{self._output.path} has no buckets; import it into a new cache"
            )
        num_buckets = int(commit.tag.partition(".")[0])
        return self._enter(commit.path, num_buckets), num_buckets

    def _enter(self, path: str, num_buckets: int) -> str:
        location = Folder(self.spark, path).uri
        table_name = f"geo_cache_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
        with self._entering:
            if table_name not in self._entered:
                escaped = location.replace("\\", "\\\\").replace("'", "\\'")
                self.spark.sql(
                    _CREATE_TABLE_SQL.format(
                        name=table_name, buckets=num_buckets, location=escaped
                    )
                )
                self.spark.catalog.recoverPartitions(table_name)
                self._entered.add(table_name)
        return table_name

    @staticmethod
    def _insert(df: DataFrame, origin: str, table_name: str, num_buckets: int) -> None:
        state = F.when(F.col("state").isin(*STATES), F.col("state")).otherwise(
            _OTHER_STATE
        )
        new_columns = {
            "origin": F.lit(origin),
            "map_state": state,
            "bucket": bucket_column(KEY, num_buckets),
        }
        output_df = df.withColumns(new_columns).select(*_CACHE_SCHEMA.names)
        output_df.hint("rebalance", *_PARTITION_COLUMNS).write.insertInto(table_name)


def escape_keys(df: DataFrame) -> DataFrame:
    """Append an extra `.0` to repaired key values ending in `.0`, since the next read strips one."""
    escaped = {
        name: F.expr(f"if(endswith({name}, '.0'), concat({name}, '.0'), {name})")
        for name in KEY
    }
    return df.withColumns(escaped)
