"""Helpers that give Python code on executors access to this library and to shared storage."""

import io
import zipfile
from pathlib import Path
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from basketwave.sources.folders import Location, new_scratch_path

_ARCHIVE_NAME = "basketwave-tasks.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, once per application, so that it need not be installed there."""
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    archive_location = (
        Location.at(spark, new_scratch_path(spark, "library")) / _ARCHIVE_NAME
    )
    archive_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_location.path)


def to_arrow_uri(path: str) -> str:
    """Convert a qualified Hadoop path to an Arrow URI."""
    return quote(path.replace("s3a://", "s3://", 1), safe=":/@")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and the path within it."""
    return FileSystem.from_uri(to_arrow_uri(path))
