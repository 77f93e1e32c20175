"""Copy the upstream tables between catalog schemas and reconcile the copies."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableguard.operators.joins import stack
from tableguard.operators.reconciling import reconcile
from tableguard.plans.stores import open_source
from tableguard.sources.named import CatalogSchema
from tableguard.sources.scratch import scratch_path, run_concurrently
from tableguard.sources.store import TableStore
from tableguard.staffing.model import CATALOG, UPSTREAM_TABLES

FINDINGS_TABLE = "reconciliation_findings"


def reconcile_schemas(
    spark: SparkSession,
    source: str | None,
    dest: str | None = None,
    source_schema: str = "upstream",
    copy_schema: str = "upstream_copy",
    stored_schema: str = "staffing",
) -> DataFrame:
    """Copy the upstream tables into another schema and reconcile them against the stored tables.

    The upstream and stored tables in ``source`` are first registered in ``source_schema`` and
    ``stored_schema``; pass ``source=None`` if they are already in the catalog. ``copy_schema``
    receives a full copy of each upstream table and ``reconciliation_findings``, with their files
    under ``dest``. A rerun replaces each of these atomically and modifies nothing else.
    """
    if copy_schema.lower() in (source_schema.lower(), stored_schema.lower()):
        raise ValueError("The copies need a schema of their own")
    dest = dest or scratch_path(spark)
    upstream, copies, stored = (
        CatalogSchema(spark, schema).create(f"{dest}/{schema}")
        for schema in (source_schema, copy_schema, stored_schema)
    )
    if source is not None:
        source_store = open_source(spark, source)
        _register_tables(
            source_store, UPSTREAM_TABLES.values(), upstream, f"{dest}/{source_schema}"
        )
        _register_tables(
            source_store, UPSTREAM_TABLES.keys(), stored, f"{dest}/{stored_schema}"
        )

    save = partial(copies.save, folder=f"{dest}/{copy_schema}")
    run_concurrently(
        spark,
        *(partial(save, name, upstream[name]) for name in UPSTREAM_TABLES.values()),
    )
    findings = stack(
        reconcile(copies[UPSTREAM_TABLES[name]], stored[name], key).withColumn(
            "table_name", lit(name)
        )
        for name, key in CATALOG.keys.items()
    )
    leading_columns = ["table_name", *CATALOG.key_columns]
    return save(
        FINDINGS_TABLE,
        findings.select(*leading_columns, *findings.drop(*leading_columns).columns),
    )


def _register_tables(
    store: TableStore, names: Iterable[str], schema: CatalogSchema, folder: str
) -> None:
    """Register plain files in place, and copy published tables, which span multiple folders."""
    for name in names:
        if path := store.plain_path(name):
            schema.attach(name, path, store[name].schema)
        else:
            schema.save(name, store[name], folder)
