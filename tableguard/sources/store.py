"""A versioned store of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so every write goes to a new folder and only becomes visible once a
manifest references it. A job that fails midway leaves the previous version intact. Data is never
overwritten or deleted. A store supports one writer at a time.

Tables that are upserted by key use Spark's partitioned layout. An upsert reads and rewrites only
the partitions of its keys, and the next manifest references the existing folders for the rest.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tableguard import settings
from tableguard.operators.merging import unseen, upsert
from tableguard.sources.layout import Layout, partition_folder, partition_number
from tableguard.sources.manifest import ManifestLog, qualify_path
from tableguard.sources.named import CatalogSchema, is_catalog_address
from tableguard.sources.parquet import ParquetFolder, write_table

# Compact appended segments into one when this many are at the same compaction level.
MERGE_PIECES = 32
# Repartition a table once its target partition count reaches this multiple of the current count.
REPARTITION_GROWTH_FACTOR = 4


class TableStore:
    """The tables under ``root``, as of the latest version when the store was opened or published.

    ``store[name]`` returns the published table if there is one. Otherwise it falls back to the
    ``origin`` the store was built from or, without an origin, to ``root/NAME.parquet``. A plain
    folder of Parquet files is therefore a valid store, and one job's destination can be the next
    job's source. A root of the form ``catalog:NAME`` reads the tables of that catalog schema.

    A store records the ``owner`` that first wrote to it and rejects any other, because a second
    owner would restart from the origin's tables and undo the first owner's changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType] | None = None,
        origin: str | None = None,
        owner: str | None = None,
    ):
        self.spark = spark
        self.root = _normalize_address(spark, root)
        if is_catalog_address(root):
            self._plain = CatalogSchema(spark, root)
            self._log = None
            self.version = 0
        else:
            self._plain = ParquetFolder(spark, self.root, schemas or {})
            self._log = ManifestLog(spark, f"{self.root}/_versions")
            self.version = self._log.latest()

        origin = origin and _normalize_address(spark, origin)
        origin = None if origin == self.root else origin
        defaults = {
            "origin": origin,
            "owner": owner,
            "tables": {},
            "notes": {},
            "marks": {},
        }
        self._manifest = defaults | (
            self._log.read(self.version) if self.version else {}
        )
        if any("patch" in entry for entry in self._manifest["tables"].values()):
            raise ValueError(
                f"{self.root} has the format of release 0.1; snapshot it with that"
            )
        stored_origin = self._manifest["origin"]
        if origin not in (None, stored_origin):
            raise ValueError(
                f"{self.root} was built from {stored_origin}, not from {origin}"
            )
        if owner not in (None, self._manifest["owner"]):
            raise ValueError(
                f"{self.root} belongs to {self._manifest['owner']}; "
                f"give it to {owner} as the source, with a new destination"
            )
        self._origin = (
            TableStore(spark, stored_origin, schemas) if stored_origin else None
        )

    @property
    def published(self) -> frozenset[str]:
        """The names of the tables that have been written to this store."""
        return frozenset(self._manifest["tables"])

    @property
    def notes(self) -> Mapping[str, object]:
        """Metadata published with the tables, such as row counts and job progress."""
        return self._manifest["notes"]

    def __getitem__(self, name: str) -> DataFrame:
        source_store = self._keeper(name)
        entry = source_store._manifest["tables"].get(name)
        return source_store._read(entry) if entry else source_store._plain[name]

    def __contains__(self, name: str) -> bool:
        source_store = self._keeper(name)
        return name in source_store.published or name in source_store._plain

    def holding(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain these keys, or the full table if pruning can't apply."""
        entry = self._entry(name)
        layout = self.layout(name)
        if layout is None or layout.column not in keys_df.columns:
            return self[name]
        return self._read(entry | {"folders": self._folders_of(name, keys_df)})

    def layout(self, name: str) -> Layout | None:
        """Return the table's partition layout, or None if it is unpartitioned."""
        entry = self._entry(name)
        return Layout(*entry["layout"]) if "layout" in entry else None

    def plain_path(self, name: str) -> str | None:
        """Return the path of an unpublished plain Parquet table, or None for any other table."""
        source_store = self._keeper(name)
        is_plain = name not in source_store.published and not is_catalog_address(
            source_store.root
        )
        return source_store._plain.path(name) if is_plain else None

    def or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Return the table, or an empty DataFrame if neither this store nor its origin has it."""
        if name in self:
            return self[name]
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0).select(*null_columns)

    def unseen(self, name: str, rows: DataFrame, position: str) -> DataFrame:
        """Return log rows whose ``position`` is not in the table, or all if the table is missing."""
        return unseen(rows, self[name], position) if name in self else rows

    def mark(self, name: str) -> int | None:
        """Return a log's high-water mark from this store, falling back to its origin."""
        origin_mark = self._origin.mark(name) if self._origin else None
        return self._manifest["marks"].get(name, origin_mark)

    def stream(self, name: str, ordered: bool = False) -> DataFrame:
        """Stream an input log with a declared schema. Set ``ordered`` if its order matters."""
        if self._origin:
            return self._origin.stream(name, ordered)
        return self._plain.stream(name, settings.batch_bytes(self.spark, ordered))

    def stream_whole(self, name: str) -> DataFrame:
        """Stream a table published as a single folder, with all rows in the first micro-batch."""
        entry = self._entry(name)
        (path,) = self._paths(entry)
        return self.spark.readStream.schema(
            StructType.fromJson(entry["schema"])
        ).parquet(path)

    def new_version(self) -> Version:
        """Start a version that is committed when its ``with`` block exits without an error."""
        if self._log is None:
            raise ValueError(
                f"{self.root} cannot change tables together; give the job a folder"
            )
        return Version(self, copy.deepcopy(self._manifest))

    def resume_from(self, version: int) -> None:
        """Load an earlier version's tables, metadata and high-water marks as the base for the next."""
        self._manifest = self._log.read(version)

    def publish(self, **tables: DataFrame) -> TableStore:
        """Replace the given tables in one version, and return the store."""
        with self.new_version() as version:
            version.replace_all(tables)
        return self

    def _keeper(self, name: str) -> TableStore:
        """Return the nearest store in the origin chain that published the table, else the base."""
        return (
            self
            if name in self.published or not self._origin
            else self._origin._keeper(name)
        )

    def _entry(self, name: str) -> dict:
        """Return the manifest entry, with absolute paths if inherited, or {} if unpublished."""
        source_store = self._keeper(name)
        entry = source_store._manifest["tables"].get(name, {})
        return (
            entry | {"folders": source_store._paths(entry)}
            if entry and source_store is not self
            else entry
        )

    def _folders_of(self, name: str, keys_df: DataFrame) -> list[str]:
        entry = self._entry(name)
        partition_ids = self.layout(name).partitions_of(
            keys_df, StructType.fromJson(entry["schema"])
        )
        return [
            folder
            for folder in entry["folders"]
            if partition_number(folder) in partition_ids
        ]

    def _paths(self, entry: dict) -> list[str]:
        return [
            path if ":" in path else f"{self.root}/{path}" for path in entry["folders"]
        ]

    def _read(self, entry: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*self._paths(entry))

    def _commit(self, version: int, manifest: dict) -> None:
        self._log.write(version, manifest)
        self.version, self._manifest = version, manifest


class Version:
    """A pending version of a store. Writes run concurrently, with at most one per table.

    Replace and append operations return a future of the written rows for downstream steps.
    """

    def __init__(self, store: TableStore, manifest: dict):
        self._store = store
        self._number = store.version + 1
        self._manifest = manifest
        self._entries: dict[str, dict] = {}
        self._writes: dict[str, Future[DataFrame]] = {}
        self._pool = ThreadPoolExecutor(thread_name_prefix="publish")

    def __enter__(self) -> Version:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        if exc_value is None:
            for name, future in self._writes.items():
                future.result()
                self._manifest["tables"][name] = self._entries[name]
            self._store._commit(self._number, self._manifest)

    def note(self, **metadata: object) -> None:
        """Record small JSON metadata values, such as job progress, in the manifest."""
        self._manifest["notes"].update(metadata)

    def advance(self, name: str, position: int | None) -> int | None:
        """Advance a high-water mark to ``position``, never backwards, and return its new value."""
        positions = [
            value for value in (self._store.mark(name), position) if value is not None
        ]
        self._manifest["marks"][name] = max(positions, default=None)
        return self._manifest["marks"][name]

    def replace(
        self, name: str, rows: DataFrame, hidden: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Replace the table's contents with ``rows``.

        ``hidden`` columns are returned with the written rows but excluded from the table schema.
        This lets a job report what it did to each row without computing the rows twice.
        """

        def write() -> tuple[DataFrame, dict]:
            written_df, segment = self._write_piece(name, rows)
            return written_df, segment | {
                "schema": written_df.drop(*hidden).schema.jsonValue()
            }

        return self._start(name, write)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables, wait for the writes and return the written DataFrames."""
        futures = {name: self.replace(name, df) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}

    def append(self, name: str, rows: DataFrame) -> Future[DataFrame]:
        """Append ``rows`` to a table, which starts as a copy of the origin's if there is one."""
        if name not in self._store:
            return self.replace(name, rows)
        entry = self._manifest["tables"].get(name)
        target_df = self._store[name]

        def write() -> tuple[DataFrame, dict]:
            written_df, segment = self._write_piece(name, rows.to(target_df.schema))
            return written_df, self._extended(
                name, entry or self._write_piece(name, target_df)[1], segment
            )

        return self._start(name, write)

    def append_unseen(
        self, name: str, rows: DataFrame, position: str
    ) -> Future[DataFrame]:
        """Append log rows idempotently, dropping duplicates and any ``position`` already stored."""
        return self.append(name, self._store.unseen(name, rows, position).distinct())

    def partition(self, name: str, rows: DataFrame, column: str) -> None:
        """Replace the table with ``rows``, partitioned by ``column`` for lookups and upserts."""

        def write() -> tuple[None, dict]:
            layout = Layout.sized(self._store.spark, column, rows.count())
            return None, self._write_partitions(name, rows, layout, {})

        self._start(name, write)

    def patch(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` into the table by key, deleting rows whose ``deleted`` column is true.

        Only the affected partitions are read and rewritten, even if the rest belong to an origin.
        If the table is not partitioned by the first key column, or has outgrown its layout, it is
        fully repartitioned once.
        """
        store = self._store
        entry = store._entry(name)
        current_layout = store.layout(name)

        def write() -> tuple[None, dict]:
            row_count = sum(entry["rows"]) if current_layout else store[name].count()
            layout, retained_counts = Layout.sized(store.spark, key[0], row_count), {}
            if (
                current_layout
                and current_layout.column == key[0]
                and layout.count < REPARTITION_GROWTH_FACTOR * current_layout.count
            ):
                layout, retained_counts = current_layout, dict(
                    zip(entry["folders"], entry["rows"])
                )
                affected_counts = {
                    folder: retained_counts.pop(folder)
                    for folder in store._folders_of(name, rows)
                }
                target_df = store._read(entry | {"folders": list(affected_counts)})
            else:
                target_df = store[name]
            columns = (
                col(field.name).cast(field.dataType) for field in target_df.schema
            )
            upserted_df = upsert(target_df, rows, key).select(*columns)
            return None, self._write_partitions(
                name, upserted_df, layout, retained_counts
            )

        self._start(name, write)

    def withdraw(self, *names: str) -> None:
        """Wait for the given tables' writes, then exclude them from this version's commit."""
        for name in names:
            self._writes.pop(name).result()

    def _start(self, name: str, write_fn: Callable[[], tuple]) -> Future[DataFrame]:
        """Submit ``write_fn``, which returns the future's result and the new manifest entry."""
        if name in self._writes:
            raise ValueError(f"{name} is already written in this version")

        @inheritable_thread_target(self._store.spark)
        def run_write() -> DataFrame:
            written_df, self._entries[name] = write_fn()
            return written_df

        self._writes[name] = self._pool.submit(run_write)
        return self._writes[name]

    def _extended(self, name: str, entry: dict, piece: dict) -> dict:
        """Return the entry plus a segment, compacting as needed but never the possibly huge first."""
        folders = entry["folders"] + piece["folders"]
        compaction_levels = [*entry.get("merges", []), 0]
        while (
            compaction_levels[-MERGE_PIECES:] == compaction_levels[-1:] * MERGE_PIECES
        ):
            segments_df = self._store._read(
                entry | {"folders": folders[-MERGE_PIECES:]}
            )
            folders[-MERGE_PIECES:] = self._write_piece(name, segments_df)[1]["folders"]
            compaction_levels[-MERGE_PIECES:] = [compaction_levels[-1] + 1]
        return {
            "schema": entry["schema"],
            "folders": folders,
            "merges": compaction_levels,
        }

    def _write_piece(self, name: str, rows: DataFrame) -> tuple[DataFrame, dict]:
        folder = f"data/{name}/{uuid.uuid4().hex}"
        written_df = write_table(rows, f"{self._store.root}/{folder}")
        return written_df, {
            "schema": written_df.schema.jsonValue(),
            "folders": [folder],
        }

    def _write_partitions(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        retained_counts: dict[str, int],
    ) -> dict:
        """Write ``rows`` and return an entry for the new and retained folders, with row counts."""
        folder = f"data/{name}/{uuid.uuid4().hex}"
        written_counts = layout.write(rows, f"{self._store.root}/{folder}")
        row_counts = retained_counts | {
            partition_folder(folder, partition_id): count
            for partition_id, count in written_counts.items()
        }
        return {
            "schema": rows.schema.toNullable().jsonValue(),
            "layout": list(layout),
            "folders": list(row_counts),
            "rows": list(row_counts.values()),
        }


def _normalize_address(spark: SparkSession, root: str) -> str:
    return root if is_catalog_address(root) else qualify_path(spark, root)
