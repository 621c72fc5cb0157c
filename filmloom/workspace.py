"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 6


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder accessible to all executors.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/filmloom-{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """Tracks one job's intermediate folders so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def new_folder(self, label: str) -> str:
        folder = new_folder(self._spark, label)
        self._folders.append(folder)
        return folder

    def checkpoint(self, df: DataFrame) -> DataFrame:
        checkpointed = df.checkpoint()
        self._folders.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        return checkpointed

    def release(self) -> None:
        """Delete all tracked folders. Failures are only logged, since the job has already ended."""
        while self._folders:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop())
            try:
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                    path, True
                )
            except Py4JJavaError as error:
                log.warning("could not remove %s: %s", path, error.java_exception)


_CURRENT_SCRATCH: ContextVar[ScratchSpace | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged or materialized in the block on exit, even after an exception.

    This covers jobs started with side_by_side, but not other threads. DataFrames staged in the
    block cannot be read afterwards, so the block must write out its own results.
    """
    scratch = ScratchSpace(spark)
    token = _CURRENT_SCRATCH.set(scratch)
    try:
        yield
    finally:
        _CURRENT_SCRATCH.reset(token)
        scratch.release()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a path from new_folder, registered for cleanup by the innermost scratch_scope, if any."""
    scratch = _CURRENT_SCRATCH.get()
    return scratch.new_folder(label) if scratch else new_folder(spark, label)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder and return it with its lineage truncated."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    scratch = _CURRENT_SCRATCH.get()
    return scratch.checkpoint(df) if scratch else df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that downstream plans get accurate size statistics.

    Use this in loops: a checkpoint keeps its plan's size estimate, which every join multiplies.
    """
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def side_by_side(
    spark: SparkSession, max_jobs: int = CONCURRENT_JOBS
) -> Iterator[Callable[..., Future]]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle.

    Yields ``submit(func, *args)``. On exit, waits for all jobs and raises the first error.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(max_jobs) as pool:

        def submit(func: Callable, *args) -> Future:
            target = inheritable_thread_target(spark)(func)
            futures.append(pool.submit(copy_context().run, target, *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
