"""File I/O helpers for Python tasks that use cluster-wide shared storage."""

import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import SparkSession

from starmart.runtime import files


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default scheme and working directory, so every task resolves it identically."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def write_atomically(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically via a temporary file, even if two attempts of a task write to the same URI."""
    file_system, path = fs.FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)
