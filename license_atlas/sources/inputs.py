"""Readers for the input tables, stored in a single folder as `<name>.parquet`."""

import logging

from pyspark.sql import DataFrame, SparkSession

from license_atlas.errors import NoInputError, NotATableError
from license_atlas.profiles import STATES
from license_atlas.schemas import INPUT_TABLES
from license_atlas.session import RUNTIME_DEFAULTS, apply_defaults
from license_atlas.sources.files import get_input_files
from license_atlas.sources.tables import Table

log = logging.getLogger(__name__)

# A backlog is processed in micro-batches of this many bytes, each committed independently.
BYTES_PER_TRIGGER = 64 * 2**30


class Inputs:
    """Reads the tables of `schemas.INPUT_TABLES` with their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        apply_defaults(spark, RUNTIME_DEFAULTS)
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name).read_input()

    def optional(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing. Other errors propagate."""
        table = self._table(name)
        paths = table.input_paths()
        if not paths:
            log.warning("%s is absent and counts as empty", table.path)
        return table.read_paths(paths)

    def files(self, name: str) -> list[str]:
        """List the table's files without opening them. A missing table gives an empty list."""
        return get_input_files(self.optional(name))

    def licenses_by_state(self) -> dict[str, DataFrame]:
        return {state: self[f"{state.lower()}_licenses"] for state in STATES}

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of its incoming files or committed writes."""
        table = self._table(name)
        if table.was_replaced():
            raise NotATableError(
                f"{table.path} has been replaced, so a stream would repeat rows"
            )
        relative_paths = ",".join(
            path.removeprefix(f"{self.data_dir}/") for path in table.input_paths()
        )
        if not relative_paths:
            raise NoInputError(f"there is no table at {table.path}")
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        # The streaming file source needs a glob to accept a single file as well as a folder.
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(
            f"{self.data_dir}/{{{relative_paths}}}"
        )

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.data_dir}/{name}.parquet", INPUT_TABLES[name])
