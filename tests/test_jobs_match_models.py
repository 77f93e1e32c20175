"""Test job results and published tables against sequential reference models."""

import pytest

from tableguard.plans.guarding import gates, statements
from tableguard.plans.loading import cleansing
from tableguard.plans.repairing import cleanup, repairs
from tableguard.plans.replaying import calls
from tableguard.plans.validation import proposals
from tests.support import bulk_model, change_model, repair_model, script_model
from tests.support.call_model import CallModel
from tests.support.compare import assert_same_rows, assert_same_tables
from tests.support.plans import (
    SINGLE_PARTITION_PATTERN,
    CROSS_JOIN_PATTERN,
    plan_of,
    find_plan_operators,
)

pytestmark = pytest.mark.usefixtures("write_plans")

PROCEDURES_BY_JOB = {
    calls.replay_call_log: [],
    calls.create_employees: ["create_employee"],
    calls.set_weekly_hours: ["set_weekly_hours"],
    calls.set_salaries: ["set_salary"],
    calls.set_assignment_hours: ["set_assignment_hours"],
    calls.add_assignments: ["add_assignment"],
    calls.add_departments: ["add_department"],
}
MODELS_BY_JOB = {
    proposals.check_deferred_keys: change_model.check_deferred_keys,
    gates.commit_or_rollback: change_model.commit_or_rollback,
    gates.enforce_change_rules: change_model.enforce_change_rules,
    cleanup.audit_and_repair_staffing: repair_model.audit_and_repair_staffing,
    repairs.raise_heads_until_compliant: repair_model.raise_heads_until_compliant,
}


@pytest.mark.parametrize("job", [statements.run_guarded_statements])
def test_script_applies_only_accepted_statements(database, finished, job):
    expected_verdicts, expected_state = script_model.run_script(database)
    result_df, store = finished(job)
    assert_same_rows(result_df, expected_verdicts)
    assert_same_tables(store, expected_state)
    assert store.published >= expected_state.keys()


@pytest.mark.parametrize("job", [statements.run_guarded_transactions])
def test_department_split_applies_only_committed_transactions(database, finished, job):
    expected_verdicts, expected_state, _ = bulk_model.run(
        database, bulk_model.build_department_split_script(database)
    )
    result_df, store = finished(job)
    assert_same_rows(result_df, expected_verdicts)
    assert_same_tables(store, expected_state)
    assert store.published >= expected_state.keys()


@pytest.mark.parametrize("job", PROCEDURES_BY_JOB)
def test_call_validation_matches_serial_execution(database, finished, job):
    model = CallModel(database, *PROCEDURES_BY_JOB[job])
    result_df, store = finished(job)
    assert_same_rows(result_df.drop("message"), model.verdicts)
    assert_same_rows(
        store["call_verdicts"].select("seq", "reason", "code"), model.verdicts
    )
    assert store["call_verdicts"].where("accepted != (message IS NULL)").isEmpty()
    assert_same_tables(store, model.state)
    if model.alerts or "salary_alert" in store.published:
        assert_same_rows(store["salary_alert"], model.alerts)


@pytest.mark.parametrize("job", [calls.replay_workload_calls])
def test_workload_replay_matches_serial_execution(database, finished, job):
    model = CallModel(
        database, "set_weekly_hours", "set_assignment_hours", "add_assignment"
    )
    accepted_calls = [row for row in model.verdicts if row["accepted"]]
    assignment_calls = [
        row for row in accepted_calls if row["proc_name"] != "set_weekly_hours"
    ]
    last_seq = {(row["emp_id"], row["proj_id"]): row["seq"] for row in assignment_calls}
    weekly_hours = {
        row["emp_id"]: row["weekly_hours"] for row in model.state["employee"].values()
    }
    expected = [
        row
        | {
            "weekly_hours": weekly_hours.get(row["emp_id"]),
            "last_seq": last_seq.get(key),
        }
        for key, row in model.state["work_assignment"].items()
    ]
    result_df, store = finished(job)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        store["call_verdicts"].select("seq", "reason", "code"), model.verdicts
    )
    assert_same_tables(store, model.state)


@pytest.mark.parametrize("job", MODELS_BY_JOB)
def test_job_matches_its_model(database, finished, job):
    expected = list(MODELS_BY_JOB[job](database))
    assert_same_rows(finished(job)[0], expected)


@pytest.mark.parametrize("job", [cleansing.load_consistent_subset])
def test_consistent_subset_matches_iterative_pruning(database, finished, job):
    expected_report, expected_state = repair_model.load_consistent_subset(database)
    result_df, store = finished(job)
    assert_same_rows(result_df, expected_report)
    assert_same_tables(store, expected_state)
    quarantined_count = sum(
        store[f"{table}_quarantine"].count() for table in expected_state
    )
    assert quarantined_count == sum(row["row_count"] for row in expected_report)


@pytest.mark.parametrize("job", [*PROCEDURES_BY_JOB, *MODELS_BY_JOB])
def test_plans_avoid_cross_joins_and_single_partitions(write_plans, finished, job):
    plans = [plan_of(finished(job)[0]), *write_plans[job.__name__]]
    assert not find_plan_operators(plans, CROSS_JOIN_PATTERN, SINGLE_PARTITION_PATTERN)
