"""Accept or reject changes atomically: per statement, per transaction or as a single batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
)

from tableguard.operators.constraints import Rule, validate
from tableguard.operators.joins import lookup_join, semi_join, anti_join, stack
from tableguard.operators.merging import compute_net_writes, upsert
from tableguard.operators.transactions import (
    TransactionResult,
    Statement,
    run_transaction,
)
from tableguard.plans.guarding.triggers import append_alerts
from tableguard.plans.stores import open_dest, open_source
from tableguard.staffing import end_states, scripts
from tableguard.staffing.logs import get_table_changes
from tableguard.staffing.model import (
    CAPACITY,
    CATALOG,
    DEPARTMENT_QUOTA,
    LEAD_QUOTA,
    LIMITS,
    WEEK_LIMIT,
    Limits,
)

BATCH_RULES = (
    *CATALOG.foreign_keys,
    WEEK_LIMIT,
    CAPACITY,
    LEAD_QUOTA,
    DEPARTMENT_QUOTA,
)


def enforce_change_rules(
    spark: SparkSession, source: str, dest: str | None = None, limits: Limits = LIMITS
) -> DataFrame:
    """Validate every statement against all guards, reporting each violated rule or ``ACCEPTED``.

    Publishes ``accepted_changes``, the resulting ``cascaded_deletes`` and salary alerts, and
    ``statement_quarantine``, which holds all changes from rejected statements along with their
    ``violations``.
    """
    tables = open_source(spark, source)
    store = open_dest(spark, source, dest, enforce_change_rules)
    change_log = tables["row_change"]
    latest_changes = end_states.get_latest_changes(change_log, "stmt_id")
    violations = end_states.statement_violations(tables, latest_changes, limits)

    with store.new_version() as version:
        violations = version.replace("statement_violations", violations).result()
        # A statement has at most one violation per guard.
        sorted_violations = sort_array(collect_list(struct("reason", "code"))).alias(
            "violations"
        )
        rejected = violations.groupBy("stmt_id").agg(sorted_violations)
        version.replace(
            "statement_quarantine",
            lookup_join(change_log, rejected, "stmt_id", "inner").distinct(),
        )
        version.replace(
            "accepted_changes", anti_join(change_log, violations, "stmt_id").distinct()
        )

        accepted = anti_join(latest_changes, violations, "stmt_id")
        version.replace(
            "cascaded_deletes", end_states.cascaded_deletes(tables, accepted)
        )
        high_salary_changes = get_table_changes(change_log, "employee").where(
            col("salary") > limits.alert_salary
        )
        alerts = semi_join(
            high_salary_changes, accepted.where("sets_salary"), "change_id", unique=True
        )
        append_alerts(version, alerts)

    outcomes = (
        change_log.select("stmt_id").distinct().join(violations, "stmt_id", "left")
    )
    return outcomes.select("stmt_id", "reason").fillna({"reason": "ACCEPTED"})


def commit_or_rollback(
    spark: SparkSession, source: str, dest: str | None = None, limits: Limits = LIMITS
) -> DataFrame:
    """Check whether each transaction's final state satisfies the foreign keys, limits and quotas.

    Publishes ``committed_changes``, and ``transaction_quarantine`` with the rolled-back changes and
    their failure reasons.
    """
    tables = open_source(spark, source)
    change_log = tables["row_change"]
    latest_changes = end_states.get_latest_changes(change_log, "txn_id")
    failures = end_states.transaction_failures(tables, latest_changes, limits)

    with open_dest(spark, source, dest, commit_or_rollback).new_version() as version:
        failures = version.replace("transaction_failures", failures).result()
        passed = anti_join(change_log, failures, "txn_id", unique=True)
        failed = lookup_join(change_log, failures, "txn_id", "inner")
        version.replace("committed_changes", passed.distinct())
        version.replace("transaction_quarantine", failed.distinct())

    outcomes = change_log.select("txn_id").distinct().join(failures, "txn_id", "left")
    return outcomes.select("txn_id", isnull("reason").alias("committed"), "reason")


def apply_all_or_nothing(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    rules: Sequence[Rule] = BATCH_RULES,
    steps: Sequence[Statement] | None = None,
    limits: Limits = LIMITS,
) -> DataFrame:
    """Apply the change log as one batch, and publish the five new tables only if all rules pass.

    If ``steps`` is given, those statements are applied instead of the log. They run as a single
    transaction, subject to key constraints, column widths and triggers configured with ``limits``.
    Rejected rows are counted as invalid.

    The rules are evaluated on the written candidate tables, so existing violations also count.
    ``broken_rows`` is always published. The result has the stored, candidate, invalid and final row
    counts for each table.
    """
    tables = open_source(spark, source)
    txn_result = None
    if steps is None:
        change_log = tables["row_change"]
        candidate = {
            name: upsert(
                tables[name],
                compute_net_writes(get_table_changes(change_log, name), key),
                key,
            )
            for name, key in CATALOG.keys.items()
        }
    else:
        txn_result = run_transaction(tables, steps, scripts.build_rule_set(limits))
        candidate = txn_result.candidate

    with open_dest(spark, source, dest, apply_all_or_nothing).new_version() as version:
        candidate = version.replace_all(candidate)
        violations = validate(candidate, rules, CATALOG.keys)
        if txn_result and not txn_result.committed:
            violations = _add_rejected_rows(violations, txn_result)
        violations = version.replace("broken_rows", violations).result()
        should_publish = violations.isEmpty()
        if not should_publish:
            version.withdraw(*candidate)
        elif (
            txn_result
            and (alerts := scripts.alerts(txn_result, limits.alert_salary)) is not None
        ):
            version.append("salary_alert", alerts)

    invalid_row_counts = (
        violations.groupBy(*violations.drop("rule_name", "reason", "row_count").columns)
        .agg(F.max("row_count").alias("rows"))
        .groupBy("table_name")
        .agg(F.sum("rows").alias("broken_rows"))
    )
    return (
        CATALOG.row_counts(tables, "stored_rows")
        .join(CATALOG.row_counts(candidate, "candidate_rows"), "table_name")
        .join(invalid_row_counts, "table_name", "left")
        .fillna({"broken_rows": 0})
        .withColumn("published", lit(should_publish))
        .withColumn(
            "final_rows", col("candidate_rows" if should_publish else "stored_rows")
        )
    )


def _add_rejected_rows(
    violations: DataFrame, txn_result: TransactionResult
) -> DataFrame:
    """Add a transaction's violations to a validation report, using each row's candidate key."""
    txn_violations = txn_result.touched_rows().select(
        "table_name",
        inline("objections"),
        coalesce("new_row", "old_row").alias("image"),
    )
    keyed = txn_violations.select("*", "image.*").withColumn("key", CATALOG.row_id())
    rejected = keyed.selectExpr("rule_name", "key.*", "reason", "1L AS row_count")
    grouped = stack([violations, rejected]).groupBy(*rejected.drop("row_count").columns)
    return grouped.agg(F.max("row_count").alias("row_count"))
