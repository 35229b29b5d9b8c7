"""Scratch space on shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from innmart.sources.folders import ManagedFileSystem, is_local, generate_unique_name
from innmart.sources.warehouse import Warehouse

# When this is disabled, Spark keeps the shuffle files of completed queries until garbage collection cleans them up.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="innmart-")


def get_scratch_root(spark: SparkSession) -> str:
    """The library's corner of `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"file:{_create_local_temp_dir()}"
    return f"{checkpoint_dir.rstrip('/')}/innmart"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch directory path and delete it recursively on exit."""
    fs = ManagedFileSystem(spark, get_scratch_root(spark))
    path = fs.claim(fs.root)
    try:
        yield path
    finally:
        fs.discard(path)


def new_scratch_database_name() -> str:
    """Return a unique database name."""
    return f"innmart_{uuid.uuid4().hex}"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, isolated warehouse for running a job on a dataset without affecting a real warehouse."""
    return Warehouse(spark, new_scratch_database_name(), get_scratch_root(spark))


def _materialize_to_parquet(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage, freeze values and provide size statistics."""
    return _materialize_to_parquet(
        f"{get_scratch_root(rows.sparkSession)}/step-{generate_unique_name()}", rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on exit. The DataFrame must not be read after the block."""
    with scratch_folder(rows.sparkSession) as path:
        yield _materialize_to_parquet(path, rows)


class Workspace:
    """Context manager for a job's intermediate tables. They are deleted on exit, so results must not depend on them.

    Materialized steps are never recomputed, so eager shuffle file cleanup is enabled inside the block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders = ManagedFileSystem(spark, get_scratch_root(spark))
        self._saved: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Workspace":
        self._cleanup_before = self._spark.conf.get(SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._spark.conf.set(SHUFFLE_CLEANUP_CONF, self._cleanup_before)
        self.release(*(df for df, _ in self._saved))

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and keep the files until they are released or the workspace exits."""
        with self._folders.attempt(self._folders.root) as path:
            materialized_df = _materialize_to_parquet(path, rows)
        self._saved.append((materialized_df, path))
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames that are no longer needed. Any not saved by this workspace are ignored."""
        for entry in [
            entry for entry in self._saved if any(entry[0] is df for df in dfs)
        ]:
            self._saved.remove(entry)
            self._folders.discard(entry[1])
