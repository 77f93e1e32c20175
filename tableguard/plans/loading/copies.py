"""Copy the upstream tables without cleansing and report key constraint violations in the copy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnull, lit, map_from_arrays, zeroifnull

from tableguard.operators import statements
from tableguard.operators.constraints import Tables
from tableguard.operators.joins import stack
from tableguard.plans.stores import open_dest, open_source
from tableguard.sources.named import CatalogSchema, is_catalog_address
from tableguard.sources.scratch import run_concurrently
from tableguard.sources.store import Version
from tableguard.staffing.model import CATALOG, KEY_RULES, MONEY, UPSTREAM_TABLES


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """Read the full upstream employee table from a folder or from the schema ``catalog:NAME``."""
    return open_source(spark, source)["src_employee"]


def add_column(spark: SparkSession, source: str) -> DataFrame:
    """Add a null ``salary`` column to the upstream employees."""
    return statements.add_column(scan_table(spark, source), "salary", MONEY)


def snapshot_tables(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Write an independent copy of the five stored tables and return the row count of each.

    If ``dest`` is a folder, the copies are partitioned by id so that later updates by key are
    cheap. If it is ``catalog:NAME``, they are saved as tables in that schema.
    """
    tables = open_source(spark, source)
    if is_catalog_address(dest):
        if dest.lower() == source.lower():
            raise ValueError("The copies need a schema of their own")
        copies = CatalogSchema(spark, dest).create()
        run_concurrently(
            spark, *(partial(copies.save, name, tables[name]) for name in CATALOG.keys)
        )
    else:
        copies = open_dest(spark, source, dest, snapshot_tables)
        with copies.new_version() as version:
            for name, key in CATALOG.keys.items():
                version.partition(name, tables[name], key[0])
    return CATALOG.row_counts(copies, "row_count")


def load_staffing_schema(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Build the working schema from the upstream tables and report on its key constraints.

    All rows are copied, including invalid ones. Employees get a null salary, and ``salary_alert``
    starts empty. The copies and their ``key_report`` are published together.
    """
    store = open_dest(spark, source, dest, load_staffing_schema)
    with store.new_version() as version:
        copies = write_working_tables(
            version, get_upstream_tables(open_source(spark, source))
        )
        version.replace("salary_alert", statements.empty_like(copies["employee"]))
        version.replace("key_report", key_report(copies))
    return store["key_report"]


def get_upstream_tables(tables: Tables) -> dict[str, DataFrame]:
    """Return the upstream tables, keyed by the name of the corresponding stored table."""
    return {
        name: tables[upstream_name] for name, upstream_name in UPSTREAM_TABLES.items()
    }


def write_working_tables(
    version: Version, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Add a null employee salary, write the upstream rows as stored tables and read them back."""
    tables = {
        **tables,
        "employee": statements.add_column(tables["employee"], "salary", MONEY),
    }
    return version.replace_all(tables)


def key_report(tables: Tables) -> DataFrame:
    """Return the checked and violating row counts for each key constraint, and whether it holds."""
    violations = stack(
        rule.violations(tables, []).select(
            lit(rule.name).alias("constraint_name"), "row_count"
        )
        for rule in KEY_RULES
    )
    violation_counts = violations.groupBy("constraint_name").agg(
        F.sum("row_count").alias("violating_rows")
    )
    table_by_constraint = map_from_arrays(
        lit([rule.name for rule in KEY_RULES]), lit([rule.table for rule in KEY_RULES])
    )
    return (
        CATALOG.row_counts(tables, "checked_rows")
        .select(
            "*", explode(table_by_constraint).alias("constraint_name", "constrained")
        )
        .where("constrained = table_name")
        .join(violation_counts, "constraint_name", "left")
        .select(
            "constraint_name",
            "checked_rows",
            zeroifnull("violating_rows").alias("violating_rows"),
            isnull("violating_rows").alias("holds"),
        )
    )
