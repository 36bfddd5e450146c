"""File utilities for the cluster's file system: HDFS, an object store or local disk."""

import contextlib
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> list[str]:
    """Return the URL-decoded paths of a DataFrame's input files."""
    return [unquote(uri) for uri in df.inputFiles()]


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def read_file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `path`, `modificationTime` and `length` for one or more files without opening them."""
    return spark.read.load(escape_glob_paths(paths), "binaryFile").drop("content")


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds_match(self, pattern: str) -> bool:
        return bool(self._system.globStatus(self._path.suffix(f"/{pattern}")))

    def names(self) -> list[str]:
        """List non-hidden entries, sorted. A missing folder is empty; other errors propagate."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def subfolders_holding(self, name: str) -> list[str]:
        matches = self._system.globStatus(self._path.suffix(f"/*/{name}"))
        return [match.getPath().getParent().getName() for match in matches or []]

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._system.create(self._path.suffix(f"/{name}")).close()


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class TaskFile:
    """A file that a task reads or writes directly, in a folder identified by its `Folder.uri`.

    Python workers have no Hadoop client, so PyArrow must support the file system: a mounted folder,
    HDFS, S3, GCS or Azure.
    """

    def __init__(self, folder_uri: str, name: str):
        self._system, folder = _arrow_folder(folder_uri)
        self._path = posixpath.join(folder, name)

    def exists(self) -> bool:
        return self._system.get_file_info(self._path).is_file

    def open(self) -> pa.NativeFile:
        return self._system.open_input_file(self._path)

    @contextlib.contextmanager
    def create(self) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it, so readers never see a partial file."""
        folder = posixpath.dirname(self._path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        self._system.create_dir(folder)
        with self._system.open_output_stream(temp_path, buffer_size=2**20) as stream:
            yield stream
        self._system.move(temp_path, self._path)


def _arrow_folder(hadoop_uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", hadoop_uri), safe="/:@")
    )
