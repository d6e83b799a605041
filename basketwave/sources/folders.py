"""Hadoop filesystem utilities and scratch space in the cluster's shared directory.

Data is always written to a new path and committed by a rename. Nothing is overwritten, and only
staging directories are deleted, each by the call that created it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or directory on any filesystem that Spark can read. Use ``location / name`` for a child path."""

    def __init__(self, filesystem: JavaObject, path: JavaObject) -> None:
        self._files = filesystem
        self._path = path

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Location:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(filesystem, filesystem.makeQualified(hadoop_path))

    def __truediv__(self, name: str) -> Location:
        return Location(self._files, self._path.suffix(f"/{name}"))

    @property
    def path(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def file_sizes(self) -> dict[str, int]:
        """Map each regular file's name to its size in bytes. Fails if the directory does not exist."""
        entries = self._files.listStatus(self._path)
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in entries
            if entry.isFile()
        }

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def partitions(self, column: str) -> dict[str, str]:
        """Map each partition value to the name of its ``<column>=<value>`` directory."""
        prefix = f"{column}="
        return {
            unquote(name.removeprefix(prefix)): name
            for name in self.names()
            if name.startswith(prefix)
        }

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Create a small text file. Fails if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small binary file. Fails if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Stage a small text file and rename it into place, so that readers never see a partial write."""
        with Location(self._files, self._path.getParent()).staging() as staging_dir:
            (staging_dir / "draft").write_text(text)
            (staging_dir / "draft").move_to(self)

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique staging subdirectory that Spark's readers ignore, and delete it on exit."""
        staging_dir = self / generate_unique_name("_staging")
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)


def generate_unique_name(prefix: str) -> str:
    """Return a file name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory configured by ``spark.checkpoint.dir``.

    A local session falls back to a temporary directory. On a cluster, a checkpoint directory is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every machine of the cluster can reach"
            )
        shared_dir = _get_local_temp_dir()
    return f"{shared_dir.rstrip('/')}/{generate_unique_name(purpose)}"


@cache
def _get_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='basketwave-')}"


def save(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if the path exists."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` in the shared directory so that the result survives executor loss."""
    return save(rows, new_scratch_path(rows.sparkSession, purpose), compression)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).filter("false")
