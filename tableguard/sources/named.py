"""Tables registered in a schema of the session catalog, either in memory or in a metastore.

Each table is written to a new folder and registered only after the write completes, so a failure
leaves no partial table and a rerun creates no duplicates. Existing files are left in place.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableguard.functions import identifier, literals
from tableguard.sources.manifest import qualify_path
from tableguard.sources.parquet import stream_reader, write_table

# Pass ``catalog:NAME`` in place of a folder of tables to point a job at a catalog schema.
CATALOG_PREFIX = "catalog:"
_OWNED_TABLE_MARKER = "Named by tableguard"


class CatalogSchema:
    """The tables in a catalog schema. Tables not created by this library are never replaced."""

    def __init__(self, spark: SparkSession, schema: str):
        self._spark = spark
        self._schema = ".".join(
            map(identifier, schema.removeprefix(CATALOG_PREFIX).split("."))
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.table(self._full_name(name))

    def __contains__(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self._full_name(name))

    def stream(self, name: str, batch_bytes: int | None) -> DataFrame:
        """Read a table as a stream of the files added to it."""
        return stream_reader(self._spark, batch_bytes).table(self._full_name(name))

    def create(self, folder: str | None = None) -> "CatalogSchema":
        """Create the schema if it does not exist, in ``folder`` or by default in the warehouse."""
        location = (
            f"LOCATION {literals([qualify_path(self._spark, folder)])}"
            if folder
            else ""
        )
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema} {location}")
        return self

    def attach(self, name: str, path: str, table_schema: StructType) -> None:
        """Register existing Parquet files as an external table."""
        catalog = self._spark.catalog
        table = self._full_name(name)
        path = qualify_path(self._spark, path)
        if name in self:
            existing = catalog.getTable(table)
            if (existing.description, existing.tableType) != (
                _OWNED_TABLE_MARKER,
                "EXTERNAL",
            ):
                raise ValueError(
                    f"{table} was not made by this library; choose another schema"
                )
            if self[name].schema == table_schema:
                self._spark.sql(f"ALTER TABLE {table} SET LOCATION {literals([path])}")
                return
            self._spark.sql(f"DROP TABLE {table}")
        catalog.createTable(table, path, "parquet", table_schema, _OWNED_TABLE_MARKER)

    def save(self, name: str, rows: DataFrame, folder: str | None = None) -> DataFrame:
        """Write ``rows`` under ``folder`` or the schema location; return the registered table."""
        folder = folder or self._spark.catalog.getDatabase(self._schema).locationUri
        path = f"{folder}/{name}-{uuid.uuid4().hex}"
        self.attach(name, path, write_table(rows, path).schema)
        return self[name]

    def _full_name(self, name: str) -> str:
        return f"{self._schema}.{identifier(name)}"


def is_catalog_address(address: str | None) -> bool:
    """Return whether a job's source or destination refers to a catalog schema."""
    return str(address).startswith(CATALOG_PREFIX)
