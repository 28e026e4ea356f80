"""Helpers for fault-tolerant intermediate results and concurrent Spark actions."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from matinee.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# With large rows, a reader holds several copies of a whole row group in memory.
_STAGED_ROW_GROUP_BYTES = 2**24

Item = TypeVar("Item")
Result = TypeVar("Result")

_step_temp_dirs: ContextVar[list[HadoopPath]] = ContextVar("step_folders")
_lasting_folders: list[HadoopPath] = []


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new path under the shared ``spark.checkpoint.dir``, deleted on process exit.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    return _create_temp_dir(spark, label, _lasting_folders)


@atexit.register
def _cleanup_process_dirs() -> None:
    # If the JVM has already shut down, the shared file system is unreachable.
    with suppress(Py4JError, ConnectionError):
        while _lasting_folders:
            _lasting_folders.pop().discard()


def _create_temp_dir(
    spark: SparkSession, label: str, temp_dirs: list[HadoopPath]
) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = f"file:{Path(_get_local_temp_dir().name).as_posix()}"
    path = f"{root.rstrip('/')}/matinee-{label}-{uuid.uuid4().hex}"
    temp_dirs.append(HadoopPath(spark, path))
    return path


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="matinee-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics. The files are
    deleted when the enclosing :func:`temporary_steps` block exits, or otherwise on process exit.
    """
    spark = rows.sparkSession
    path = _create_temp_dir(spark, "step", _step_temp_dirs.get(_lasting_folders))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, partition_col: str) -> Iterator[DataFrame]:
    """Stage ``rows`` during a block, partitioned by ``partition_col`` for partition pruning.

    Unlike :func:`temporary_steps`, this does not delete data materialized inside the block.
    """
    spark, temp_dirs = rows.sparkSession, []
    path = _create_temp_dir(spark, "staged", temp_dirs)
    try:
        writer = rows.write.option("parquet.block.size", _STAGED_ROW_GROUP_BYTES)
        writer.option("parquet.page.size.row.check.min", 1).partitionBy(
            partition_col
        ).parquet(path)
        yield spark.read.schema(rows.schema).parquet(path).select(rows.columns)
    finally:
        temp_dirs.pop().discard()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created inside the block."""
    temp_dirs: list[HadoopPath] = []
    token = _step_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _step_temp_dirs.reset(token)
        for path in temp_dirs:
            path.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files as soon as each action in the block finishes.

    Otherwise they stay on the executors' disks until garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across the actions in a block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_no_inline(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters recompute it.

    The optimizer inlines a column's expression into every filter that uses it, so each predicate on
    a parsed field would parse the row again. A generator acts as an optimization barrier.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
