"""Tuning settings read from the Spark session. They affect how work is split, never the results."""

from pyspark.sql import SparkSession

BLOCK_BITS = "spark.tableguard.running.blockBits"
SHORT_GROUP_ROWS = "spark.tableguard.fold.shortGroupRows"
SLICE_ROWS = "spark.tableguard.fold.sliceRows"
SERIAL_ROWS = "spark.tableguard.fold.serialRows"
PARTITION_ROWS = "spark.tableguard.layout.partitionRows"
BROADCAST_KEYS = "spark.tableguard.narrow.broadcastKeys"
BATCH_BYTES = "spark.tableguard.stream.batchBytes"


def block_bits(spark: SparkSession) -> int:
    """Return log2 of the maximum rows per window partition in a running aggregate."""
    return int(spark.conf.get(BLOCK_BITS, "20"))


def short_group_rows(spark: SparkSession) -> int:
    """Return the maximum size of a group that a fold processes as an array in the JVM."""
    return int(spark.conf.get(SHORT_GROUP_ROWS, "256"))


def slice_rows(spark: SparkSession) -> int:
    """Return the maximum rows of a group that one task receives for sequential processing."""
    return int(spark.conf.get(SLICE_ROWS, "250000"))


def serial_rows(spark: SparkSession) -> int:
    """Return the group size above which a fold runs its slices in parallel, if it can."""
    return int(spark.conf.get(SERIAL_ROWS, "750000"))


def partition_rows(spark: SparkSession) -> int:
    """Return the target number of rows per partition for tables that are updated by key."""
    return int(spark.conf.get(PARTITION_ROWS, "2000000"))


def broadcast_keys(spark: SparkSession) -> int:
    """Return the maximum number of affected keys to broadcast when filtering a stored table."""
    return int(spark.conf.get(BROADCAST_KEYS, "1000000"))


def batch_bytes(spark: SparkSession, ordered: bool) -> int | None:
    """Return the approximate micro-batch size in bytes. Pending files are read oldest first.

    An ordered log is split into batches only if this is set explicitly. Setting it asserts that
    the files were written in log order.
    """
    value = spark.conf.get(BATCH_BYTES, None if ordered else str(2**34))
    return value and int(value)
