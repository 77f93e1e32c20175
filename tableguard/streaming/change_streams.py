"""Streaming jobs that maintain alerts, counts and table replicas from the row change (CDC) log.

Changes may be late, duplicated or out of order, and must not be lost, so no watermark is used.
Alerts and counts are deduplicated against a published table of change ids. The replicas keep the
latest change per key in streaming state; at scale, use the RocksDB state store, as
``build_session`` does.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, to_date

from tableguard.functions import is_true
from tableguard.operators.joins import semi_join, stack
from tableguard.operators.merging import DELETED, compute_net_writes, upsert
from tableguard.plans.guarding.triggers import ALERTED_CHANGES, append_alerts
from tableguard.plans.stores import open_dest
from tableguard.staffing import guards, workload
from tableguard.staffing.logs import get_table_changes, sets, is_update_of
from tableguard.staffing.model import ALERT_SALARY, CATALOG
from tableguard.streaming.runner import run_stream

DAILY_COUNTS = "daily_trigger_counts"
LATEST_CHANGES = "assignment_changes"
OVERLOADS = "overloaded_employees"


def stream_salary_alerts(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    every: str | None = None,
    alert_salary: int = ALERT_SALARY,
) -> DataFrame:
    """Append high salaries to ``salary_alert`` as changes arrive, exactly once per change."""
    store = open_dest(spark, source, dest, stream_salary_alerts)

    def write_alerts(alerts: DataFrame) -> None:
        with store.new_version() as version:
            append_alerts(version, alerts)

    alerts = guards.find_high_salaries(store.stream("row_change"), alert_salary)
    run_stream(alerts, store, "salary_alerts", write_alerts, every)
    return store.or_empty(ALERTED_CHANGES, alerts.schema)


def stream_daily_trigger_counts(
    spark: SparkSession,
    source: str,
    dest: str | None = None,
    every: str | None = None,
    alert_salary: int = ALERT_SALARY,
) -> DataFrame:
    """Count employee trigger firings per day; late changes count toward their event date."""
    store = open_dest(spark, source, dest, stream_daily_trigger_counts)
    salary_decreased = expr("new_row.salary < old_row.salary")
    hours_increased = expr("new_row.weekly_hours > old_row.weekly_hours")
    trigger_conditions = {
        "change_count": lit(True),
        "salary_decreases": is_update_of("salary") & salary_decreased,
        "hours_increases": is_update_of("weekly_hours") & hours_increased,
        "salary_alerts": sets("salary") & (col("new_row.salary") > alert_salary),
    }
    changes = store.stream("row_change").where(col("table_name") == "employee")
    changes = changes.select(
        "change_id",
        to_date("changed_at").alias("change_date"),
        *(
            is_true(condition).cast("bigint").alias(name)
            for name, condition in trigger_conditions.items()
        ),
    )

    def update_daily_counts(batch: DataFrame) -> None:
        with store.new_version() as version:
            new_changes = version.append_unseen(
                "counted_changes", batch, "change_id"
            ).result()
            counts = (
                stack([store[DAILY_COUNTS], new_changes])
                if DAILY_COUNTS in store
                else new_changes
            )
            totals = (F.sum(name).alias(name) for name in trigger_conditions)
            version.replace(DAILY_COUNTS, counts.groupBy("change_date").agg(*totals))

    run_stream(changes, store, DAILY_COUNTS, update_daily_counts, every)
    return store.or_empty(DAILY_COUNTS, changes.drop("change_id").schema)


def stream_merge_assignments(
    spark: SparkSession, source: str, dest: str | None = None, every: str | None = None
) -> DataFrame:
    """Merge changes into a replica of the assignments, keeping the highest ``change_id`` per key.

    The streaming state retains tombstones, so a late, older change cannot restore a deleted row.
    The id of the last change applied to each row is stored separately in ``assignment_changes``.
    """
    store = open_dest(spark, source, dest, stream_merge_assignments)
    key_cols = CATALOG.keys["work_assignment"]
    if LATEST_CHANGES not in store.published:
        snapshot = store["work_assignment"]
        empty_changes = snapshot.selectExpr(
            *key_cols, "bigint(NULL) AS last_change_id"
        ).limit(0)
        with store.new_version() as version:
            version.partition("work_assignment", snapshot, key_cols[0])
            version.replace(LATEST_CHANGES, empty_changes)

    def merge_batch(writes: DataFrame) -> None:
        updates = writes.withColumnRenamed("change_id", "last_change_id")
        with store.new_version() as version:
            version.patch("work_assignment", updates, key_cols)
            version.patch(LATEST_CHANGES, updates, key_cols)

    net_writes = compute_net_writes(
        get_table_changes(store.stream("row_change"), "work_assignment"), key_cols
    )
    run_stream(net_writes, store, "merge_assignments", merge_batch, every)
    return store["work_assignment"].join(store[LATEST_CHANGES], list(key_cols), "left")


def stream_overload_monitor(
    spark: SparkSession, source: str, dest: str | None = None, every: str | None = None
) -> DataFrame:
    """Incrementally maintain ``overloaded_employees`` as weekly hours and assignments change.

    After an initial full audit, each batch audits only the affected employees and reads only
    their partitions.
    """
    store = open_dest(spark, source, dest, stream_overload_monitor)
    monitored_tables = ("employee", "work_assignment")

    def find_overloads(employee: DataFrame, assignment: DataFrame) -> DataFrame:
        overloaded = workload.over_capacity(employee, assignment)
        return overloaded.select("emp_id", "weekly_hours", "total_hours")

    def update_findings(writes: DataFrame) -> None:
        affected_ids = writes.select("emp_id").distinct()
        updated_tables = []
        with store.new_version() as version:
            for name in monitored_tables:
                table_writes, key_cols = (
                    writes.where(col("table_name") == name),
                    CATALOG.keys[name],
                )
                version.patch(name, table_writes, key_cols)
                stored = semi_join(
                    store.holding(name, affected_ids), affected_ids, "emp_id"
                )
                updated_tables.append(upsert(stored, table_writes, key_cols))
            findings = affected_ids.join(
                find_overloads(*updated_tables), "emp_id", "left"
            )
            is_resolved = isnull("total_hours")
            version.patch(
                OVERLOADS, findings.withColumn(DELETED, is_resolved), ["emp_id"]
            )

    if OVERLOADS not in store.published:
        store.publish(
            **{OVERLOADS: find_overloads(*(store[name] for name in monitored_tables))}
        )
    changes = (
        store.stream("row_change")
        .where(col("table_name").isin(*monitored_tables) & ~CATALOG.has_null_key())
        .select(
            *("change_id", "table_name", "op", *CATALOG.key_columns),
            *(
                "new_row.emp_name",
                "new_row.weekly_hours",
                "new_row.salary",
                "new_row.hours",
            ),
            CATALOG.row_id().alias("row_id"),
        )
    )
    run_stream(
        compute_net_writes(changes, ["row_id"]),
        store,
        OVERLOADS,
        update_findings,
        every,
    )
    return store[OVERLOADS]
