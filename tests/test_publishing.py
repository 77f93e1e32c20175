"""Tests for the tables that jobs publish and for their behavior on failure and rerun."""

import pytest

from tableguard import cli
from tableguard.operators import leveling
from tableguard.plans.editing import deletes, edits
from tableguard.plans.guarding import gates
from tableguard.plans.loading import cleansing, copies
from tableguard.plans.repairing import cleanup, repairs
from tableguard.plans.replaying import calls
from tableguard.plans.reporting import audits
from tableguard.plans.stores import open_source
from tableguard.sources.manifest import ManifestLog
from tableguard.staffing.model import CATALOG, EMPLOYEE
from tests.support.compare import assert_rebalanced, to_sorted_tuples
from tests.support.databases import (
    SAMPLE_COMPANY,
    add_file,
    call_log,
    make_change_log,
    insert,
    read_database,
    update,
)
from tests.support.plans import CROSS_JOIN_PATTERN, plan_of, find_plan_operators

OVERBOOKED_ASSIGNMENTS = [
    (71, 1, 20),
    (71, 160, 15),
    (71, 237, 3),
    (71, 492, 0),
    (20, 1, None),
]


def test_interrupted_cleanup_resumes_without_repeating_repairs(
    spark, company, dest, monkeypatch
):
    source = company(work_assignment=OVERBOOKED_ASSIGNMENTS)
    original_write = ManifestLog.write

    def fail_on_third_version(manifest_log, version, manifest):
        if version == 3:
            raise OSError("power cut")
        original_write(manifest_log, version, manifest)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ManifestLog, "write", fail_on_third_version)
        cleanup.audit_and_repair_staffing(spark, source, dest)
    result_df = cleanup.audit_and_repair_staffing(spark, source, dest)

    store = open_source(spark, dest)
    assert to_sorted_tuples(result_df.where("emp_id = 71")) == [(71, 1999, 21, 21, 0)]
    assert to_sorted_tuples(store["overload_findings"]) == [(71, 18, 2, 21, 4)]
    assert store.version == len(cleanup.STEPS)
    assert all(store[name].schema == schema for name, schema in CATALOG.schemas.items())
    assert store.published >= set(CATALOG.keys)
    assert to_sorted_tuples(open_source(spark, source)["work_assignment"]) == sorted(
        OVERBOOKED_ASSIGNMENTS
    )


def test_destination_can_be_used_as_source(spark, company, dest):
    source = company(work_assignment=OVERBOOKED_ASSIGNMENTS)
    assert audits.over_capacity(spark, source).count() == 1
    first_run_rows = to_sorted_tuples(repairs.repair_overload(spark, source, dest))
    assert (
        to_sorted_tuples(repairs.repair_overload(spark, source, dest)) == first_run_rows
    )
    assert audits.over_capacity(spark, dest).isEmpty()


def test_rerun_applies_only_new_calls(spark, company, dest):
    proc_calls = call_log(
        *(
            ("set_salary", {"emp_id": 41, "salary": salary})
            for salary in (6000, 5500, 6000)
        )
    )
    source = company(proc_call=proc_calls[:1])
    calls.set_salaries(spark, source, dest)
    add_file(source, "proc_call", proc_calls)
    for _ in range(2):
        result_df = calls.set_salaries(spark, source, dest)
        assert to_sorted_tuples(result_df, "seq", "accepted") == [
            (1, True),
            (2, False),
            (3, True),
        ]
        assert to_sorted_tuples(open_source(spark, dest)["salary_alert"], "salary") == [
            (6000,),
            (6000,),
        ]


def test_chained_store_preserves_earlier_alerts(spark, company, dest, tmp_path):
    new_employee = {"emp_id": 50, "dept_id": 1, "salary": 6000}
    proc_calls = call_log(
        ("create_employee", new_employee),
        ("set_salary", {"emp_id": 41, "salary": 20000}),
    )
    calls.set_salaries(spark, company(proc_call=proc_calls), dest)
    calls.create_employees(spark, dest, str(tmp_path / "next"))
    alerts_df = open_source(spark, str(tmp_path / "next"))["salary_alert"]
    assert to_sorted_tuples(alerts_df, "emp_id", "salary") == [(41, 20000), (50, 6000)]


def test_chained_store_does_not_revalidate_processed_calls(spark, company, dest):
    proc_calls = call_log(
        ("add_assignment", {"emp_id": 71, "proj_id": 160, "hours": 18}),
        ("set_assignment_hours", {"emp_id": 71, "proj_id": 1, "hours": 1}),
    )
    first_run_df = calls.replay_call_log(spark, company(proc_call=proc_calls), dest)
    assert to_sorted_tuples(first_run_df, "seq", "accepted") == [(1, False), (2, True)]
    assert to_sorted_tuples(calls.replay_call_log(spark, dest)) == to_sorted_tuples(
        first_run_df
    )


def test_late_arriving_call_is_reported_as_out_of_order(spark, company, dest):
    proc_calls = call_log(
        *(("set_salary", {"emp_id": 41, "salary": salary}) for salary in (4000, 4500))
    )
    source = company(proc_call=proc_calls[1:])
    calls.set_salaries(spark, source, dest, alert_salary=4000)
    add_file(source, "proc_call", proc_calls)
    result_df = calls.set_salaries(spark, source, dest, alert_salary=4000)
    assert to_sorted_tuples(result_df, "seq", "reason") == [
        (1, "OUT_OF_ORDER"),
        (2, None),
    ]
    assert to_sorted_tuples(open_source(spark, dest)["salary_alert"], "salary") == [
        (4500,)
    ]


def test_job_cannot_overwrite_another_jobs_destination(spark, company, dest):
    source = company()
    repairs.salary_by_role(spark, source, dest)
    with pytest.raises(ValueError, match="belongs to salary_by_role"):
        repairs.raise_capacity(spark, source, dest)


def test_published_salary_keeps_declared_type_on_overflow(spark, company, dest):
    employees = [(1, "E1", -(2**31), None, 0), (2, "E2", 36, None, 3000)]
    result_df = edits.update_where(spark, company(employee=employees), dest)
    store = open_source(spark, dest)
    overflow_salary = 100 * (35 + 2**31)
    assert to_sorted_tuples(result_df, "emp_id", "salary") == [
        (1, overflow_salary),
        (2, 2900),
    ]
    assert store["employee"].schema == EMPLOYEE
    assert to_sorted_tuples(store["employee"]) == [
        employees[0],
        (2, "E2", 35, None, 2900),
    ]
    assert to_sorted_tuples(store["unstorable_salaries"]) == [(1, overflow_salary)]


@pytest.mark.parametrize(("hours", "published"), [(35, True), (36, False)])
def test_batch_is_published_atomically(spark, company, dest, hours, published):
    batch = [
        insert("work_assignment", 90, 1, hours),
        insert("employee", 90, "E90", 35, 1, 1000),
    ]
    report_df = gates.apply_all_or_nothing(
        spark, company(row_change=make_change_log(batch)), dest
    )
    assert to_sorted_tuples(report_df, "published") == [(published,)] * 5

    store = open_source(spark, dest)
    assert store.published == {"broken_rows", *(CATALOG.keys if published else ())}
    assert store["employee"].count() == 10 + published
    violations = to_sorted_tuples(store["broken_rows"], "rule_name", "emp_id")
    assert violations == ([] if published else [("capacity", 90)])


def test_all_changes_in_failed_transaction_are_quarantined(spark, company, dest):
    valid_insert = insert("dept_project", 5, 1)
    change_log = make_change_log(
        [valid_insert], [valid_insert, insert("dept_project", 5, 999)]
    )
    gates.commit_or_rollback(spark, company(row_change=change_log * 2), dest)
    store = open_source(spark, dest)
    assert to_sorted_tuples(store["committed_changes"], "change_id") == [(1,)]
    quarantined = to_sorted_tuples(
        store["transaction_quarantine"], "change_id", "reason"
    )
    assert quarantined == [(2, "MISSING_PARENT"), (3, "MISSING_PARENT")]


def test_load_is_idempotent_and_leaves_salary_null(spark, company, dest):
    source = company(src_employee=[(1, "A", 35, None)] * 2)
    for _ in range(2):
        report_df = copies.load_staffing_schema(spark, source, dest)
    store = open_source(spark, dest)
    assert report_df.count() == 12
    assert to_sorted_tuples(report_df.where("NOT holds")) == [
        ("pk_employee", 2, 2, False)
    ]
    assert to_sorted_tuples(store["employee"]) == [(1, "A", 35, None, None)] * 2
    assert (store["salary_alert"].schema, store["salary_alert"].count()) == (
        EMPLOYEE,
        0,
    )


def test_insert_is_idempotent(spark, company, dest):
    source = company(src_employee=[(1, "A", 35, None), (41, "B", 35, None)])
    for _ in range(2):
        assert edits.insert_rows(spark, source, dest).count() == 11


def test_invalid_source_employees_are_quarantined(spark, company, dest):
    rows = [(None, "A", 35, 1), (41, "B", 35, 1), (41, "b", 35, 1)] + [
        (42, "C", 9, 1)
    ] * 2
    cleansing.upsert_source_employees(spark, company(src_employee=rows), dest)
    store = open_source(spark, dest)
    quarantined = to_sorted_tuples(store["employee_quarantine"], "emp_name", "reason")
    assert quarantined == [
        ("A", "NULL_KEY"),
        ("B", "DUPLICATE_KEY"),
        ("b", "DUPLICATE_KEY"),
    ]
    assert set(to_sorted_tuples(store["employee"])) - set(
        SAMPLE_COMPANY["employee"]
    ) == {(42, "C", 9, 1, 1999)}


@pytest.mark.parametrize(
    ("job", "notes"),
    [
        (edits.update_where, {"rows_matched": 1}),
        (deletes.delete_where, {"rows_deleted": 1}),
        (deletes.purge_ordinary_assignments, {"rows_deleted": 5}),
    ],
)
def test_bulk_statements_report_row_counts(spark, company, dest, job, notes):
    employees = [*SAMPLE_COMPANY["employee"], (1, "E1", 36, None, None)]
    job(
        spark, company(employee=employees, work_assignment=OVERBOOKED_ASSIGNMENTS), dest
    )
    assert open_source(spark, dest).notes == notes


def test_unmatched_updates_are_reported(spark, company, dest):
    change_log = make_change_log(
        [update("work_assignment", emp_id, 1, hours=None) for emp_id in (14, 15, None)]
    )
    edits.update_by_key(spark, company(row_change=change_log), dest)
    store = open_source(spark, dest)
    assert to_sorted_tuples(store["unmatched_updates"], "change_id") == [(2,), (3,)]
    assert (14, 1, None) in to_sorted_tuples(store["work_assignment"])


def test_reassignment_without_target_reports_null_keys(spark, company, dest):
    repairs.reassign_projects(
        spark, company(dept_project=[(1, proj_id) for proj_id in range(4)]), dest
    )
    violations_df = open_source(spark, dest)["broken_link_keys"]
    assert to_sorted_tuples(violations_df) == [
        (None, proj_id, "NULL_KEY", 1) for proj_id in range(4)
    ]


def test_rebalancing_is_maximal_and_deterministic(spark, sample, dest):
    columns = ("old_dept_id", "proj_id", "dept_id")
    placements = to_sorted_tuples(
        repairs.rebalance_projects(spark, sample, dest), *columns
    )
    database = read_database(sample)
    original_links = [
        (row["dept_id"], row["proj_id"]) for row in database["dept_project"]
    ]
    assert_rebalanced(
        original_links, {row["dept_id"] for row in database["department"]}, placements
    )
    assert (
        to_sorted_tuples(repairs.rebalance_projects(spark, sample), *columns)
        == placements
    )

    store = open_source(spark, dest)
    assert to_sorted_tuples(store["dept_project"]) == sorted(
        (dept_id, proj_id) for _, proj_id, dept_id in placements
    )
    assert to_sorted_tuples(store["left_over_quota"]) == to_sorted_tuples(
        audits.departments_over_quota(spark, dest)
    )


def test_cli_runs_job_and_writes_output(spark, company, dest, tmp_path, capsys):
    source = company(work_assignment=OVERBOOKED_ASSIGNMENTS)
    output_path = str(tmp_path / "result")
    cli.main(["delete_where", source, "--dest", dest, "--output", output_path])
    assert "rows_deleted: 1" in capsys.readouterr().out
    assert spark.read.parquet(output_path).count() == 4


@pytest.mark.parametrize(
    ("job", "hint"),
    [("over_capacity", "takes no --dest"), ("over_capcity", "are over_capacity")],
)
def test_cli_prints_hint_for_invalid_arguments(capsys, job, hint):
    with pytest.raises(SystemExit):
        cli.main([job, "source", "--dest", "dest"])
    assert hint in capsys.readouterr().err


def test_cross_join_is_detected_in_write_plan(spark, company, write_plans, monkeypatch):
    def level_with_cross_join(assignments_df, employees_df, *_):
        return assignments_df.crossJoin(employees_df.select("emp_name"))

    monkeypatch.setattr(leveling, "level", level_with_cross_join)
    write_plans.clear()
    result_df = repairs.level_hours(spark, company())
    assert find_plan_operators(
        write_plans[None], CROSS_JOIN_PATTERN
    ) and not find_plan_operators([plan_of(result_df)], CROSS_JOIN_PATTERN)
