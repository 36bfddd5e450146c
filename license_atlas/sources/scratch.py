"""Scratch storage that is shared by all executors and survives executor loss."""

import contextlib
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from license_atlas.errors import ConfigurationError
from license_atlas.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staging_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_staged_in_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "staged", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise ConfigurationError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subfolder of the shared folder. It is deleted on application exit."""
    return _create_temporary_folder(spark, label).path


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the planner accurate size statistics and enables column pruning, as well as partition
    pruning on the `partition_by` columns. Those columns move to the end of the schema.
    """
    spark = df.sparkSession
    folder = _create_temporary_folder(spark, "stage")
    df.write.parquet(folder.path, mode="append", partitionBy=list(partition_by))
    staged_df = spark.read.schema(df.schema).parquet(folder.path)
    _staging_folders[staged_df] = folder
    _add_to_scope(staged_df)
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `stage`. Other DataFrames are ignored."""
    for df in staged_dfs:
        if folder := _staging_folders.pop(df, None):
            folder.remove()


@contextlib.contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Track the DataFrames staged inside the block and release them on exit."""
    staged_dfs: list[DataFrame] = []
    token = _staged_in_scope.set(staged_dfs)
    try:
        yield staged_dfs
    finally:
        _staged_in_scope.reset(token)
        release(*staged_dfs)


def stage_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute` and release any intermediate DataFrames it staged."""
    with scratch_scope() as staged_dfs:
        result_df = compute()
        if result_df not in staged_dfs:
            result_df = stage(result_df)
        staged_dfs.remove(result_df)
    _add_to_scope(result_df)
    return result_df


def _add_to_scope(staged_df: DataFrame) -> None:
    if (scope := _staged_in_scope.get()) is not None:
        scope.append(staged_df)


def _create_temporary_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_folder(spark), f"license-atlas-{label}")
