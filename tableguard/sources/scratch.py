"""Materialize intermediate results to shared storage so that they survive executor loss.

Results are written as tables instead of using ``DataFrame.checkpoint`` so that later steps can
prune columns and plan joins from accurate size statistics. Nothing is deleted here: results are
lazy views of these files, so cleanup is left to the folder's retention policy.
"""

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tableguard.sources.parquet import write_table

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Environment variable with a fallback folder for local sessions that have no checkpoint directory.
LOCAL_SCRATCH = "TABLEGUARD_LOCAL_SCRATCH"


def scratch_path(spark: SparkSession) -> str:
    """A fresh path under the shared folder that the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root is None and spark.sparkContext.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH)
    if root is None:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return f"{root.rstrip('/')}/tableguard/{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once and return them with truncated lineage, using ``spark`` if given."""
    return write_table(rows, scratch_path(rows.sparkSession), spark, compression)


def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    materialized = run_concurrently(
        spark, *(partial(materialize, df) for df in tables.values())
    )
    return dict(zip(tables, materialized))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps that submit Spark jobs concurrently, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``where``, in a single pass."""
    count = F.count("*") if where is None else count_if(where)
    observation = Observation()
    materialized = materialize(rows.observe(observation, count.alias("count")))
    return materialized, observation.get["count"]
