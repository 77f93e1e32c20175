"""Spark session setup for the CLI. Every job also accepts an existing session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PLAN_OVERHEAD_CONFIG = {
    # Stage IDs depend on completion order, so using them in class names causes codegen cache misses.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark renders and retains the plan text after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
}
DEFAULT_CONFIG = {
    **_PLAN_OVERHEAD_CONFIG,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the log, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Loops and micro-batches reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With the UI disabled, the plans of completed queries are never read.
    "spark.sql.ui.retainedExecutions": "20",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_CONFIG`` applied. The master comes from ``spark-submit``."""
    config = {**DEFAULT_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def lean_plans(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce per-plan overhead for iterative jobs, keeping any explicit settings."""
    unset_keys = [
        key for key in _PLAN_OVERHEAD_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _PLAN_OVERHEAD_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
