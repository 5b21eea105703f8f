"""Manage folders and intermediate tables on the cluster's shared storage."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import is_local

log = logging.getLogger(__name__)

# Thread-local Spark property holding the folder of the innermost ``releasing_scratch`` block.
_SCRATCH_PARENT_KEY = "shelfcast.scratch.parent"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none uses its warehouse.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new path on shared storage."""
    folder = output_dir or _new_path(spark, "output")
    log.info("Writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage, deleted no later than application exit."""
    parent = spark.sparkContext.getLocalProperty(_SCRATCH_PARENT_KEY)
    folder = f"{parent}/{uuid.uuid4().hex}" if parent else _new_path(spark, "scratch")
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    if not parent:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders and intermediate tables created in this context on exit."""
    sc = spark.sparkContext
    parent_folder = sc.getLocalProperty(_SCRATCH_PARENT_KEY)
    scratch_folder = create_scratch_folder(spark)
    sc.setLocalProperty(_SCRATCH_PARENT_KEY, scratch_folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PARENT_KEY, parent_folder)
        remove_run_folder(spark, scratch_folder)


def remove_run_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Only call this on folders created by the current run."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.cancelDeleteOnExit(path)
    file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by Parquet on shared storage.

    Unlike a cache, the table survives executor loss. Unlike ``checkpoint()``, it supports column
    pruning in later passes and gives the optimizer accurate size statistics.
    """
    return materialize_result(rows.sparkSession, lambda: rows)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = f"{create_scratch_folder(spark)}/rows"
    with releasing_scratch(spark):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` until the context exits. Other tables created inside it are kept."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield publish_parquet(rows, f"{folder}/rows")
    finally:
        remove_run_folder(rows.sparkSession, folder)


def publish_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting ``path``, and read them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file rather than a folder. The path must exist."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files in ``folder`` recursively."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getFileCount()


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_file_version(spark: SparkSession, location: str) -> str:
    """Return a version string built from the file's modification time and size."""
    file_system, path = _get_fs_and_path(spark, location)
    status = file_system.getFileStatus(path)
    return f"{status.getModificationTime()}-{status.getLen()}"


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List sorted names in ``folder``, skipping markers and hidden files; empty if it is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def _new_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_root(spark)}/shelfcast/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for ``location``, supporting any storage scheme."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
