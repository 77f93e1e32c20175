"""Plain Parquet tables: ``FOLDER/NAME.parquet``, each a single file or a folder of files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tableguard.sources.manifest import exists


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. Passing ``schema`` avoids a Spark job for schema inference."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of Parquet tables, with optional per-table ``schemas``."""

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType]

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.schemas.get(name))

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, batch_bytes: int | None) -> DataFrame:
        """Read a table as a stream of the files added to its folder."""
        reader = stream_reader(self.spark, batch_bytes).schema(self.schemas[name])
        # The file source treats a literal path as a folder. A glob also matches a single file.
        return reader.parquet(f"{self.folder}/{name}." + "{parquet}")


def stream_reader(spark: SparkSession, batch_bytes: int | None) -> DataStreamReader:
    """Return a reader that takes ``batch_bytes`` per micro-batch, or all pending files if unset."""
    reader = spark.readStream
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def write_table(
    rows: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a path that must not exist, and read them back using ``spark`` if given."""
    rows.write.mode("errorifexists").parquet(path, compression=compression)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)
