"""Checkpointing and caching of intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starload.sources import files

_cleanup_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def _unique_dir(spark: SparkSession, prefix: str) -> str:
    scratch_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    files.make_folder(spark, scratch_dir)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a unique subdirectory of the checkpoint directory and delete it when the block exits."""
    scratch_dir = _unique_dir(spark, prefix)
    filesystem, path = files.locate(spark, scratch_dir)
    try:
        yield scratch_dir
    finally:
        filesystem.delete(path, True)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory that is deleted when the enclosing `short_lived` block or the application exits."""
    if scope := _cleanup_scope.get():
        return scope.enter_context(temporary_folder(spark, prefix))
    scratch_dir = _unique_dir(spark, prefix)
    filesystem, path = files.locate(spark, scratch_dir)
    filesystem.deleteOnExit(path)
    return scratch_dir


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the intermediate results created inside the block when it exits.

    A long-running stream would otherwise accumulate them for every micro-batch.
    """
    with ExitStack() as scope:
        scope.callback(_cleanup_scope.reset, _cleanup_scope.set(scope))
        yield


def _write_and_read_back(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates lineage like `checkpoint()`, and also gives downstream plans column pruning and
    accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, "step"))


def frees_its_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an iterative operator to materialize its output and then delete its intermediate results."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_dir(rows.sparkSession, "step")
        with short_lived():
            return _write_and_read_back(operator(rows, *args, **kwargs), output_dir)

    return wrapper


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(*dfs: DataFrame | None) -> Iterator[None]:
    """Cache DataFrames for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    cached_dfs = [df.persist() for df in dfs if df is not None]
    try:
        yield
    finally:
        for df in cached_dfs:
            df.unpersist()
