"""Spark session defaults and concurrent job submission."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Tuning only: every job gives the same result in a session without these settings.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_METHOD_BYTES = 8000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("starload")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def set_conf_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a Spark config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    A limit already set on the session is left unchanged.
    """
    existing_limit = spark.conf.get(_METHOD_LIMIT_KEY, None)
    set_conf_if_unset(spark, _METHOD_LIMIT_KEY, _MAX_COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        if existing_limit is None:
            spark.conf.unset(_METHOD_LIMIT_KEY)


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to keep all cores busy even when task sizes are skewed."""
    return 4 * spark.sparkContext.defaultParallelism


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
