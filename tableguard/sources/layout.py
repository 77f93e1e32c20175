"""Hash-partitioned Parquet layout for keyed tables, so that key lookups read only a few files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tableguard import settings

PARTITION_COLUMN = "_part"
# Caps the number of partition IDs that are collected and listed, regardless of table size.
MAX_PARTITIONS = 2**16


class Layout(NamedTuple):
    """Hash partitioning on ``column`` into ``count`` partitions."""

    column: str
    count: int

    @classmethod
    def sized(cls, spark: SparkSession, column: str, row_count: int) -> "Layout":
        """Return a layout sized for a table with ``row_count`` rows."""
        num_partitions = -(-row_count // settings.partition_rows(spark))
        return cls(column, min(max(num_partitions, 1), MAX_PARTITIONS))

    def partitions_of(self, keys: DataFrame, schema: StructType) -> set[int]:
        """Return the IDs of the partitions that ``keys`` hash to in a table with this schema."""
        if self.count == 1:
            return {0}
        typed_keys = keys.select(col(self.column).cast(schema[self.column].dataType))
        return {
            part_id
            for (part_id,) in typed_keys.select(self._number()).distinct().collect()
        }

    def write(self, rows: DataFrame, path: str) -> dict[int, int]:
        """Write one folder per partition and return the row count of each partition."""
        if self.count == 1:
            observation = Observation()
            rows.observe(observation, F.count("*").alias("rows")).write.parquet(
                partition_folder(path, 0)
            )
            return {0: observation.get["rows"]}
        with_part_id = rows.withColumn(PARTITION_COLUMN, self._number())
        # Rebalancing writes few files per partition but still splits skewed ones across tasks.
        with_part_id.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        written = rows.sparkSession.read.schema(with_part_id.schema).parquet(path)
        return dict(written.groupBy(PARTITION_COLUMN).count().collect())

    def _number(self) -> Column:
        return pmod(xxhash64(self.column), lit(self.count))


def partition_folder(path: str, part_id: int) -> str:
    """Return the folder that ``Layout.write`` uses for a partition."""
    return f"{path}/{PARTITION_COLUMN}={part_id}"


def partition_number(folder: str) -> int:
    """Parse the partition ID from a partition folder path."""
    return int(folder.rpartition("=")[2])
