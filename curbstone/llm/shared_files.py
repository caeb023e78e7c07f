"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from curbstone.sources import files


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark ``path`` to a fully qualified URI that tasks can open with PyArrow."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    scheme, _, rest = (
        file_system.makeQualified(hadoop_path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI from ``resolve_task_uri``. Like Spark's writers, fail if it already exists."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    files.make_folder(spark, path)
    return resolve_task_uri(spark, path)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``uri`` on success, making task retries safe."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
