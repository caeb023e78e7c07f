"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from curbstone.session import is_local
from curbstone.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_allocated_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost block"
)
_folder_lock = Lock()


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch path in the shared folder. It is safe to delete once the application ends."""
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        with _folder_lock:
            shared_folder = _local_folder().name
    return f"{shared_folder.rstrip('/')}/curbstone-{sc.applicationId}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path under ``scratch_root``."""
    folder = f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _allocated_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders allocated by this block.

    DataFrames built in the block may read those folders, so write or collect them before it exits.
    """
    folders: list[str] = []
    token = _allocated_folders.set(folders)
    try:
        yield
    finally:
        _allocated_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, using the ``read_in`` session if given.

    This truncates the lineage, prevents random values from being recomputed and allows column pruning downstream.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    return (read_in or spark).read.schema(df.schema).parquet(files.escape_glob(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``df``. Unlike ``materialize``, this preserves partitioning and order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_root(spark))
    return df.checkpoint()


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the temporary directory used as the shared folder in local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="curbstone-", ignore_cleanup_errors=True)
