"""Validate proposed row changes against the declared key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull

from tableguard.operators import dangling, key_checks
from tableguard.operators.joins import lookup_join
from tableguard.plans.stores import open_dest, open_source
from tableguard.staffing.model import CATALOG


def check_changes_against_keys(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Check each change independently against the keys; publish rejects to ``change_quarantine``."""
    tables = open_source(spark, source)
    change_log = tables["row_change"]
    results = key_checks.check_changes(CATALOG, tables, change_log).select(
        "change_id", "table_name", "op", isnull("reason").alias("accepted"), "reason"
    )
    with open_dest(
        spark, source, dest, check_changes_against_keys
    ).new_version() as version:
        results = version.replace("change_verdicts", results).result()
        rejected = results.where(~col("accepted")).select("change_id", "reason")
        version.replace(
            "change_quarantine",
            lookup_join(change_log, rejected, "change_id", "inner").distinct(),
        )
    return results


def check_restricted_delete(spark: SparkSession, source: str) -> DataFrame:
    """Return the blocked deletes, with the restricting foreign key and its child row count."""
    tables = open_source(spark, source)
    blocked = key_checks.find_restricted_deletes(CATALOG, tables, tables["row_change"])
    parent_id = coalesce(*(col("parent")[name] for name in CATALOG.key_columns))
    return blocked.select(
        "parent.table_name",
        parent_id.alias("parent_id"),
        "constraint_name",
        "child_rows",
    )


def check_deferred_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find the foreign keys that each transaction violates.

    Immediate constraints are checked after each statement and deferred constraints at commit. A
    new department can therefore be inserted before its new head, but the reverse order fails.
    """
    tables = open_source(spark, source)
    change_log = tables["row_change"]
    return dangling.find_first_fk_violations(
        CATALOG, tables, change_log, "txn_id", "stmt_id"
    )


def affected_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows each statement would affect, and flag statements that match no rows."""
    tables = open_source(spark, source)
    counts = key_checks.count_affected_rows(
        CATALOG, tables, tables["row_change"], "stmt_id"
    )
    return counts.withColumn("not_found", col("rows_affected") == 0)
