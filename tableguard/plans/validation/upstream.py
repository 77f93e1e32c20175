"""Find upstream rows that would violate key, check, precision and length constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, lit

from tableguard.functions import too_wide
from tableguard.operators.constraints import PrimaryKey, Rule, validate
from tableguard.operators.joins import lookup_join, stack
from tableguard.plans.loading.copies import get_upstream_tables
from tableguard.plans.stores import open_dest, open_source
from tableguard.staffing.model import (
    CATALOG,
    HOURS_WIDTHS,
    KEY_RULES,
    NAME_WIDTHS,
    ROW_RULES,
    SALARY_DIGITS,
    UPSTREAM_TABLES,
    WEEK_LIMIT,
)


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Find null and duplicate single-column primary keys, with the distinct row count for each."""
    tables = open_source(spark, source)

    def find_key_violations(key: PrimaryKey) -> DataFrame:
        rows, (column,) = tables[UPSTREAM_TABLES[key.table]], key.columns
        invalid_keys = key.broken_keys({key.table: rows})
        return (
            lookup_join(rows, invalid_keys, column, "inner", nulls_match=True)
            .distinct()
            .groupBy(col(column).alias("key_value"), "reason", "row_count")
            .agg(count("*").alias("distinct_rows"))
            .select(lit(UPSTREAM_TABLES[key.table]).alias("table_name"), "*")
        )

    return stack(
        find_key_violations(key)
        for key in CATALOG.primary_keys
        if len(key.columns) == 1
    )


def check_composite_key(spark: SparkSession, source: str) -> DataFrame:
    """Find assignment and link composite keys that contain nulls or are duplicated."""
    tables = open_source(spark, source)
    return stack(
        key.broken_keys({key.table: tables[UPSTREAM_TABLES[key.table]]})
        .withColumnRenamed(key.columns[0], "owner_id")
        .select(lit(UPSTREAM_TABLES[key.table]).alias("table_name"), "*")
        for key in CATALOG.primary_keys
        if len(key.columns) > 1
    )


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Find each foreign key's missing parent keys, with the orphaned row count for each."""
    tables = get_upstream_tables(open_source(spark, source))
    return stack(
        fk.missing_parents(tables).select(lit(fk.name).alias("constraint_name"), "*")
        for fk in CATALOG.foreign_keys
    )


def check_predicate(spark: SparkSession, source: str) -> DataFrame:
    """Find employees whose contracted weekly hours exceed the limit."""
    violations = open_source(spark, source)["src_employee"].where(WEEK_LIMIT.fails())
    return violations.withColumn("reason", lit(WEEK_LIMIT.reason))


def check_precision(spark: SparkSession, source: str) -> DataFrame:
    """Find upstream hours and requested salaries that exceed their column's precision."""
    tables = open_source(spark, source)
    digit_limits = [
        (UPSTREAM_TABLES[rule.table], rule.column, rule.digits) for rule in HOURS_WIDTHS
    ]
    violations = stack(
        tables[table]
        .where(too_wide(column, digits))
        .withColumns(
            {
                "table_name": lit(table),
                "column_name": lit(column),
                "bad_value": col(column).cast("decimal(18,2)"),
                "max_digits": lit(digits),
            }
        )
        for table, column, digits in [
            *digit_limits,
            ("proc_call", "salary", SALARY_DIGITS),
        ]
    )
    return violations.select(
        "table_name", "column_name", "emp_id", "proj_id", "bad_value", "max_digits"
    )


def check_length(spark: SparkSession, source: str) -> DataFrame:
    """Find names that exceed their column's maximum length."""
    tables = open_source(spark, source)
    return stack(
        tables[UPSTREAM_TABLES[rule.table]]
        .where(rule.fails())
        .select(
            lit(UPSTREAM_TABLES[rule.table]).alias("table_name"),
            col(*CATALOG.keys[rule.table]).alias("row_id"),
            col(rule.column).alias("bad_value"),
            length(rule.column).alias("name_length"),
        )
        for rule in NAME_WIDTHS
    )


def validate_schema(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    rules: Sequence[Rule] = (*KEY_RULES, *ROW_RULES),
) -> DataFrame:
    """Validate the upstream tables against all key and row constraints, and publish one report.

    Extend ``rules`` to add your own. Rules refer to tables by their stored names, not their
    upstream names.
    """
    violations = validate(
        get_upstream_tables(open_source(spark, source)), rules, CATALOG.keys
    )
    report = violations.replace(UPSTREAM_TABLES, subset=["table_name"])
    store = open_dest(spark, source, dest, validate_schema)
    return store.publish(schema_violations=report)["schema_violations"]
