"""Job runtime helpers: shared temporary storage, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from formhouse.paths import get_fs_and_path, qualify_path
from formhouse.schema import Schema

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 16


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder shared by all executors. It is deleted when Spark exits."""
    folder = f"{_get_checkpoint_root(spark)}/formhouse-{prefix}-{uuid.uuid4().hex}"
    filesystem, path = get_fs_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return qualify_path(spark, folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to shared storage, which survives executor loss.

    The written files also give the optimizer accurate size statistics, so later joins broadcast
    the result only when it is small.
    """
    return _write_and_read_back(frame, create_temp_folder(frame.sparkSession, "step"))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared folder and delete it on exit, so long-running jobs do not accumulate files."""
    folder = create_temp_folder(spark, "stage")
    filesystem, path = get_fs_and_path(spark, folder)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits."""
    with temporary_folder(frame.sparkSession) as folder:
        yield _write_and_read_back(frame, folder)


@contextmanager
def kept_on_failure(frame: DataFrame, parent: str) -> Iterator[str]:
    """Write a DataFrame to a new subfolder, yield its name, and delete it if the block succeeds."""
    name = uuid.uuid4().hex
    frame.write.parquet(f"{parent}/{name}")
    yield name
    filesystem, path = get_fs_and_path(frame.sparkSession, f"{parent}/{name}")
    filesystem.delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    if frame.is_cached:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all, then raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan that uses it."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _write_and_read_back(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="formhouse-"))
    return sc.getCheckpointDir()
