"""Prune stored rows that a batch of changes cannot affect, before any shuffle."""

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tableguard import settings
from tableguard.operators.constraints import Tables
from tableguard.operators.joins import semi_join
from tableguard.sources.scratch import materialize_and_count
from tableguard.sources.store import TableStore


def narrow(
    tables: Tables, table_names: Iterable[str], batch: DataFrame, key: str
) -> Tables:
    """Return ``tables`` with those in ``table_names`` filtered to the ``key`` values in ``batch``.

    For a table partitioned by ``key``, only the matching partitions are read. The keys are counted
    and broadcast if there are few enough, so that a small batch does not shuffle a large table.
    """
    keys = materialize_distinct_keys(batch.select(key))
    filtered = {
        name: semi_join(holding(tables, name, keys), keys, key, unique=True)
        for name in table_names
    }
    return ChainMap(filtered, tables)


def holding(tables: Tables, table_name: str, keys: DataFrame) -> DataFrame:
    """Read a table, skipping files that cannot contain any of the keys."""
    return (
        tables.holding(table_name, keys)
        if isinstance(tables, TableStore)
        else tables[table_name]
    )


def materialize_distinct_keys(keys: DataFrame) -> DataFrame:
    """Materialize the distinct ``keys``, adding a broadcast hint if there are few enough."""
    keys, key_count = materialize_and_count(keys.distinct())
    return (
        broadcast(keys)
        if key_count <= settings.broadcast_keys(keys.sparkSession)
        else keys
    )
