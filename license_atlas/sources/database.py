"""JDBC storage for raw snapshots, gold tables and the geocode cache."""

import contextlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from license_atlas.actions import run_concurrently
from license_atlas.errors import ConfigurationError, IncompleteLoadError
from license_atlas.profiles import MAPPED_REGION
from license_atlas.schemas import INPUT_TABLES
from license_atlas.sources.scratch import stage

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.license_atlas.jdbc."

_SHARDS = 1024
_LOAD_ATTEMPTS = 3

# SQLSTATE codes for "table not found" in PostgreSQL, MySQL, SQL Server, Db2 and Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "42S02", "S0002", "42704", "42X05", "42Y07"}


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC options and a concurrent connection limit."""

    spark: SparkSession
    options: dict[str, str] = field(repr=False)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Read `url`, `user`, `password` and other options from `spark.license_atlas.jdbc.*`."""
        if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}url to the database's JDBC URL"
            )
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options, int(options.pop("numPartitions", cls.connections)))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table with `df`, using its column types and unbounded text for strings.

        Rows are loaded into a staging table, and readers see the old table until the completed
        load is swapped in. An added `shard` column serves as the partition column for JDBC reads.
        """
        sharded_df = df.withColumn("shard", F.pmod(F.hash(*df.columns), F.lit(_SHARDS)))
        self._load(sharded_df, f"{table}_incoming")
        self._rename_over(f"{table}_incoming", table)

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append `df` to a table, creating the table if it does not exist."""
        staging_table = f"{table}_incoming"
        self._load(df, staging_table)
        if not (quoted_names := self._column_names(table)):
            self._rename_over(staging_table, table)
            return
        target_cols = ", ".join(quoted_names[name] for name in df.columns)
        with self._transaction() as statement:
            statement.execute(
                f"INSERT INTO {table} ({target_cols}) SELECT * FROM {staging_table}"
            )
            statement.execute(f"DROP TABLE {staging_table}")

    def replace_raw(self, state: str, licenses_df: DataFrame) -> None:
        self.replace(_raw_table(state), licenses_df)

    def read_raw(self, state: str) -> DataFrame:
        """Read a state's raw snapshot, staging it so it is fetched only once."""
        return stage(self._read(_raw_table(state), "shard", 0, _SHARDS).drop("shard"))

    def replace_gold(
        self, state: str, locations_df: DataFrame, schema: StructType
    ) -> None:
        self.replace(_gold_table(state), locations_df.select(*schema.names).to(schema))

    def read_gold(self, state: str) -> DataFrame:
        """Read a state's gold rows that have an in-state address, fetching them only once."""
        df = self._read(_gold_table(state), "shard", 0, _SHARDS)
        pushdown_filter = (
            _state_pushdown_filter(state) & F.col("address_clean").isNotNull()
        )
        return stage(df.filter(pushdown_filter).drop("shard")).filter(
            F.col("state") == state
        )

    def read_cache(self, table: str, state: str | None = None) -> DataFrame:
        """Read a geocode cache, fetching it only once. A missing table is treated as empty.

        The `state` filter is approximate and may return extra rows. Rows with nulls cannot resolve
        any key, so they are dropped with a warning.
        """
        schema = INPUT_TABLES["geo_cache"]
        if not self._column_names(table):
            return self.spark.range(0).select().to(schema)
        df = self._read(
            table, "lat", int(MAPPED_REGION.lat_min), int(MAPPED_REGION.lat_max)
        )
        typed_cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        staged_df = stage(
            (df.filter(_state_pushdown_filter(state)) if state else df).select(
                *typed_cols
            )
        )
        if null_row_count := staged_df.filter(
            " OR ".join(f"{n} IS NULL" for n in schema.names)
        ).count():
            log.warning(
                "%d rows of %s hold a null and were left out", null_row_count, table
            )
        return staged_df.dropna()

    def _load(self, df: DataFrame, table: str) -> None:
        """Overwrite a table with `df` and verify the row count.

        If an executor is lost just after a task commits, the retried task writes duplicate rows,
        so the whole load is retried on a count mismatch.
        """

        def write() -> None:
            writer = df.write.format("jdbc").options(**self.options)
            writer.save(mode="overwrite", dbtable=table, numPartitions=self.connections)

        for _ in range(_LOAD_ATTEMPTS):
            _, expected_count = run_concurrently(self.spark, write, df.count)
            if (loaded_count := self._count(table)) == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, loaded_count, expected_count
            )
        raise IncompleteLoadError(
            f"{table} did not load soundly in {_LOAD_ATTEMPTS} attempts"
        )

    def _rename_over(self, staging_table: str, table: str) -> None:
        """Replace `table` with `staging_table`, atomically if DDL is transactional."""
        if self.options["url"].startswith("jdbc:derby:"):
            rename_sql = f"RENAME TABLE {staging_table} TO {table}"
        else:
            rename_sql = f"ALTER TABLE {staging_table} RENAME TO {table}"
        commands = (
            [f"DROP TABLE {table}", rename_sql]
            if self._column_names(table)
            else [rename_sql]
        )
        with self._transaction() as statement:
            for command in commands:
                statement.execute(command)

    def _column_names(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted identifiers, or return {} for a missing table."""
        try:
            with self._transaction() as statement:
                quote = (
                    statement.getConnection().getMetaData().getIdentifierQuoteString()
                )
                metadata = statement.executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
                names = [
                    metadata.getColumnName(i + 1)
                    for i in range(metadata.getColumnCount())
                ]
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return {}
            raise
        return {name.lower(): f"{quote}{name}{quote}" for name in names}

    def _count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    @contextlib.contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key in self.options.keys() - {"url"}:
            properties.setProperty(key, self.options[key])
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        with contextlib.closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _read(
        self, table: str, partition_col: str, lower_bound: int, upper_bound: int
    ) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.options)
        return reader.load(
            dbtable=table,
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )


def _state_pushdown_filter(state: str) -> Column:
    """Build a LIKE predicate for pushdown. Exact matching must be done afterward in Spark.

    Some databases cannot compare long text with `=`, and others ignore case or trailing spaces.
    """
    return F.col("state").startswith(state)


def _raw_table(state: str) -> str:
    return f"raw_licenses_{state.lower()}"


def _gold_table(state: str) -> str:
    return f"gold_locations_{state.lower()}"
