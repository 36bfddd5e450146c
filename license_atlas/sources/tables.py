"""Stored tables that support full overwrite, append, partition overwrite and upsert."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from license_atlas.errors import NoInputError
from license_atlas.sources.buckets import bucket_column, choose_bucket_count
from license_atlas.sources.commits import Commit, VersionedOutput
from license_atlas.sources.files import Folder


class Table(VersionedOutput):
    """A versioned Parquet table with a declared schema."""

    file_format = "parquet"
    options: dict[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.schema = schema.toNullable()
        self.partition_by = list(partition_by)

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given commits. A missing table reads as empty."""
        selected_commits = self.commits() if commits is None else commits
        return self.read_paths([commit.path for commit in selected_commits])

    def read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).select().to(self.schema).limit(0)
        reader = self.spark.read.format(self.file_format).options(**self.options)
        df = reader.schema(self.schema).load(paths)
        return df.to(self.schema) if self.partition_by else df

    def read_input(self) -> DataFrame:
        """Read a required input, stored as either a versioned table or plain files."""
        paths = self.input_paths()
        if not paths:
            raise NoInputError(f"there is no table at {self.path}")
        return self.read_paths(paths)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows."""
        return self.read([self.commit(lambda path: self._save(df, path), full=True)])

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append `df` to the table and read back the written rows."""
        return self.read(
            [self.commit(lambda path: self._save(df, path), full=False, tag=tag)]
        )

    def _save(self, df: DataFrame, path: str) -> None:
        writer = (
            df.selectExpr(*self.schema.names)
            .to(self.schema)
            .write.options(**self.options)
        )
        writer.save(path, self.file_format, partitionBy=self.partition_by)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read back the written rows."""
    return Table(df.sparkSession, path, df.schema, partition_by).replace(df)


class PartitionedTable(Table):
    """A table that supports overwriting individual partitions of its first partition column.

    This works like Spark's dynamic partition overwrite, except that no files are deleted.
    """

    def partitions(self) -> dict[str, Commit]:
        """Map each committed partition value, as a string, to the latest commit that wrote it."""
        return {
            name.partition("=")[2]: commit
            for commit in self.commits()
            for name in Folder(self.spark, commit.path).names()
        }

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Iterable,
        tag: str | None = None,
        full: bool = False,
    ) -> None:
        """Overwrite the given partitions with `df`. Those without rows are committed as empty."""

        def write_partitions(path: str) -> None:
            self._save(df, path)
            for value in partition_values:
                Folder(self.spark, f"{path}/{self.partition_by[0]}={value}").create()

        self.commit(write_partitions, full, tag)

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the latest version of all partitions, or only of the given ones."""
        partitions = self.partitions()
        values_by_path = defaultdict(list)
        for value in (
            partitions if partition_values is None else map(str, partition_values)
        ):
            values_by_path[partitions[value].path].append(value)
        df = self.read_paths([])
        for path, current_values in values_by_path.items():
            is_current = F.col(self.partition_by[0]).cast("string").isin(current_values)
            df = df.union(self.read_paths([path]).filter(is_current))
        return df


class KeyedTable:
    """A table hash-partitioned by key. A merge rewrites only the affected buckets."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        bucketed_schema = StructType([*schema, StructField("bucket", IntegerType())])
        self.stored = PartitionedTable(spark, path, bucketed_schema, ["bucket"])
        self.columns, self.keys = schema.names, list(keys)

    def tagged(self, tag: str | None) -> bool:
        return tag in self.stored.tags()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets that the keys in `near` hash to."""
        return self.stored.read(None if near is None else self._buckets(near)).select(
            *self.columns
        )

    def start(self, df: DataFrame, tag: str | None = None) -> None:
        """Initialize the table from `df` if it does not exist. Duplicate keys are allowed."""
        if not self.stored.exists():
            num_buckets = choose_bucket_count(df)
            bucketed_df = df.select(
                *self.columns, bucket_column(self.keys, num_buckets)
            )
            rebalanced_df = bucketed_df.hint("rebalance", "bucket")
            self.stored.replace_partitions(
                rebalanced_df, range(num_buckets), tag, full=True
            )

    def merge(
        self, df: DataFrame, tag: str | None, replaced: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all rows that match its keys, or the keys in `replaced` if given.

        If every bucket is affected, the bucket count is recomputed.
        """
        if self.tagged(tag) or not self.stored.exists():
            return self.start(df, tag)
        keys = (df if replaced is None else replaced).select(*self.keys)
        affected_buckets = self._buckets(keys)
        is_full_rewrite = affected_buckets is None
        existing_df = self.stored.read(affected_buckets)
        num_buckets = (
            choose_bucket_count(existing_df)
            if is_full_rewrite
            else len(self.stored.partitions())
        )
        # Buckets match Spark's hash partitions, so the join and the write share one shuffle.
        target_df, source_df = (
            input_df.select(*self.columns).repartition(num_buckets, *self.keys)
            for input_df in (existing_df, df)
        )
        merged_df = target_df.join(keys, self.keys, "left_anti").unionByName(source_df)
        bucketed_df = merged_df.select("*", bucket_column(self.keys, num_buckets))
        self.stored.replace_partitions(
            bucketed_df,
            range(num_buckets) if is_full_rewrite else affected_buckets,
            tag,
            is_full_rewrite,
        )

    def _buckets(self, keys: DataFrame) -> list[int] | None:
        """Return the bucket IDs for these keys, or None if they span every bucket."""
        num_buckets = len(self.stored.partitions())
        bucket_rows = (
            keys.select(bucket_column(self.keys, num_buckets)).distinct().collect()
            if num_buckets
            else []
        )
        return (
            [bucket for (bucket,) in bucket_rows]
            if len(bucket_rows) < num_buckets
            else None
        )
