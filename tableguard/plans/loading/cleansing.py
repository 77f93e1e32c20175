"""Load the upstream rows that satisfy key constraints and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from tableguard import reasons
from tableguard.operators import merging
from tableguard.operators.cascade import find_dependent_rows
from tableguard.operators.constraints import require_valid
from tableguard.operators.joins import lookup_join, stack
from tableguard.plans.loading.copies import get_upstream_tables, write_working_tables
from tableguard.plans.stores import open_dest, open_source
from tableguard.sources.scratch import materialize, materialize_all
from tableguard.staffing.model import CATALOG, KEY_RULES, UPSTREAM_TABLES


def load_consistent_subset(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Load the upstream rows that satisfy all key constraints and report each rejected key.

    ``round_no`` is 0 for null and ambiguous keys, 1 for rows whose parent is then missing, 2 for
    their children, and so on. Rejected rows are written to ``TABLE_quarantine``. Nothing is
    published unless the written tables pass all key constraints.
    """
    upstream = get_upstream_tables(open_source(spark, source))
    deduplicated = materialize_all(
        {
            name: merging.deduplicate_by_key(upstream[name], key)
            for name, key in CATALOG.keys.items()
        }
    )
    candidates = {name: df.where(isnull("reason")) for name, df in deduplicated.items()}
    orphans = {
        name: stack(fk.orphans(candidates) for fk in CATALOG.parents_of(name))
        for name in candidates
    }
    cascaded = find_dependent_rows(CATALOG, candidates, orphans)

    rejection_columns = {
        "reason": when(isnotnull("depth"), reasons.MISSING_PARENT).otherwise(
            col("reason")
        ),
        "round_no": zeroifnull(col("depth") + 1).cast("int"),
    }
    flagged = materialize_all(
        {
            name: deduplicated[name]
            .join(cascaded[name], list(key), "left")
            .withColumns(rejection_columns)
            for name, key in CATALOG.keys.items()
        }
    )
    valid_tables = {
        name: df.where(isnull("reason")).select(*upstream[name].columns)
        for name, df in flagged.items()
    }
    rejected_keys = {
        name: flagged[name]
        .dropna(subset=["reason"])
        .select(*key, "reason", "round_no", "row_count")
        for name, key in CATALOG.keys.items()
    }

    with open_dest(
        spark, source, dest, load_consistent_subset
    ).new_version() as version:
        for name, key in CATALOG.keys.items():
            rejection_reasons = rejected_keys[name].drop("row_count")
            quarantined = lookup_join(
                upstream[name], rejection_reasons, key, "inner", nulls_match=True
            )
            version.replace(f"{name}_quarantine", quarantined)
        require_valid(write_working_tables(version, valid_tables), KEY_RULES)

    report = stack(
        df.withColumn("table_name", lit(UPSTREAM_TABLES[name]))
        for name, df in rejected_keys.items()
    )
    return report.select(
        "table_name", *CATALOG.key_columns, "reason", "round_no", "row_count"
    )


def upsert_source_employees(
    spark: SparkSession, source: str, dest: str | None = None
) -> DataFrame:
    """Upsert employees from upstream, preserving salaries, and return the action taken for each.

    Upstream rows with a null or ambiguous id are written to ``employee_quarantine``.
    """
    tables = open_source(spark, source)
    upstream = tables["src_employee"]
    deduplicated = materialize(merging.deduplicate_by_key(upstream, ["emp_id"]))
    valid_rows = deduplicated.where(isnull("reason")).select(*upstream.columns)
    rejected_keys = deduplicated.where(isnotnull("reason")).select("emp_id", "reason")
    merged = merging.merge_source(tables["employee"], valid_rows, ["emp_id"])
    with open_dest(
        spark, source, dest, upsert_source_employees
    ).new_version() as version:
        quarantined = lookup_join(
            upstream, rejected_keys, "emp_id", "inner", nulls_match=True
        )
        version.replace("employee_quarantine", quarantined)
        return version.replace("employee", merged, hidden=["action"]).result()


def diff_source_assignments(spark: SparkSession, source: str) -> DataFrame:
    """List the changes needed to sync the stored assignments with upstream."""
    tables = open_source(spark, source)
    key = CATALOG.keys["work_assignment"]
    changes = merging.diff(tables["work_assignment"], tables["src_assignment"], key)
    hours_exprs = ("old_row.hours AS old_hours", "new_row.hours AS new_hours")
    return changes.selectExpr(*key, "op", *hours_exprs)
