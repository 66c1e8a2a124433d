"""Manage intermediate results: staging tables and checkpoints in shared storage, and caches."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from neuraltable.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

BYTES_PER_TASK = 64 * 2**20

type Stage = Callable[[DataFrame], DataFrame]

_STAGED_ROW_COUNTS: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session in a single process may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="neuraltable-"))
        shared_folder = sc.getCheckpointDir()
    return shared_folder.rstrip("/")


def new_scratch_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a folder at a ``new_scratch_path`` and delete it on exit."""
    folder = new_scratch_path(spark, purpose, parent)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame in shared storage and reads it back.

    Unlike a cache, a staged table survives executor loss and gives the optimizer its actual size.
    Staged tables are deleted on exit, so any result that depends on them must be ``checkpointed``.
    """

    def stage(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid4().hex}"
        frame.write.parquet(path, compression="zstd")
        staged_df = spark.read.schema(frame.schema).parquet(path)
        _STAGED_ROW_COUNTS[staged_df] = None
        return staged_df

    with temporary_folder(spark, purpose) as folder:
        yield stage


def limit_stage_partitions(stage: Stage, n_bytes: int) -> Stage:
    """Wrap ``stage`` to coalesce by data size, regardless of the shuffle partition count.

    Intended for jobs with many steps. The limit is one partition per ``BYTES_PER_TASK`` of
    ``n_bytes``, but never less than the number of cores.
    """

    def coalesce_and_stage(frame: DataFrame) -> DataFrame:
        n_cores = frame.sparkSession.sparkContext.defaultParallelism
        return stage(frame.coalesce(max(n_cores, n_bytes // BYTES_PER_TASK)))

    return coalesce_and_stage


def row_count(frame: DataFrame) -> int:
    """Return the row count. For staged tables it is read from the Parquet footers and memoized."""
    if frame not in _STAGED_ROW_COUNTS:
        return frame.count()
    if _STAGED_ROW_COUNTS[frame] is None:
        _STAGED_ROW_COUNTS[frame] = frame.count()
    return _STAGED_ROW_COUNTS[frame]


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage and return the result.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints`` enabled, Spark deletes the checkpoint
    once no DataFrame references it.
    """
    shared_folder = get_shared_folder(frame.sparkSession)
    sc = frame.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
