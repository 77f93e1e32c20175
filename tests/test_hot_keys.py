"""Test that each slice of a hot key is folded once in serial mode, or a few times in parallel."""

import logging
import random
from dataclasses import replace

import pytest

from tableguard import settings
from tableguard.operators import ledgers
from tableguard.plans.replaying import calls
from tableguard.plans.stores import open_source
from tableguard.staffing import bookings, call_replay
from tests.support.call_model import CallModel
from tests.support.compare import assert_same_rows
from tests.support.databases import call_log, read_database

NUM_CALLS = 240
PARALLEL_SETTINGS = {
    settings.SLICE_ROWS: 20,
    settings.SERIAL_ROWS: 0,
    settings.BLOCK_BITS: 20,
}


@pytest.fixture
def counted_steps(spark, monkeypatch):
    """Return a helper that patches a module's fold to count the rows its Python step processes."""

    def instrument_fold(module, name: str):
        fold = getattr(module, name)
        step_count = spark.sparkContext.accumulator(0)
        original_step = fold.step

        def counting_step(*args):
            step_count.add(1)
            return original_step(*args)

        counting_step.__module__ = original_step.__module__
        monkeypatch.setattr(module, name, replace(fold, step=counting_step))
        return step_count

    return instrument_fold


@pytest.mark.parametrize("n_slices", [6, 12])
def test_hot_employee_calls_are_folded_once(
    spark, company, configured, counted_steps, n_slices
):
    rng = random.Random(n_slices)
    step_count = counted_steps(bookings, "_BOOKINGS")
    call_args = (
        {"proj_id": rng.randrange(60), "hours": rng.randrange(3)}
        for _ in range(NUM_CALLS)
    )
    # A call skips the Python step if it is invalid in every state or is the employee's only call.
    queue = [{"emp_id": 14}, {"emp_id": 17, "proj_id": 1}]
    queue += [{"emp_id": 14, **call} for call in call_args]
    source = company(
        work_assignment=[(17, 1, 1), *((14, proj_id, 0) for proj_id in range(60))],
        proc_call=call_log(*(("set_assignment_hours", call) for call in queue)),
    )
    with configured({settings.SLICE_ROWS: NUM_CALLS // n_slices}):
        result_df = calls.set_assignment_hours(spark, source)
    assert_same_rows(
        result_df.drop("message"), CallModel(read_database(source)).verdicts
    )
    assert step_count.value == NUM_CALLS


def build_local_raise_log():
    rng = random.Random(1)
    raises = (
        {
            "emp_id": rng.choice([20, 30, 41, 42]),
            "salary": 20 * index + rng.randrange(3000),
        }
        for index in range(NUM_CALLS)
    )
    return call_log(*(("set_salary", call) for call in raises))


def test_hot_department_raises_are_folded_once(
    spark, company, configured, counted_steps
):
    step_count = counted_steps(call_replay, "_PAY_RULE")
    source = company(proc_call=build_local_raise_log())
    with configured({settings.SLICE_ROWS: NUM_CALLS // 12}):
        result_df = calls.replay_call_log(spark, source)
    assert_same_rows(result_df, CallModel(read_database(source)).verdicts)
    # The fold is seeded with the stored rows of the head and the two highest-paid other members.
    assert step_count.value == NUM_CALLS + 3


@pytest.fixture
def slices_by_pass(spark, company, configured, dest, monkeypatch):
    """Return a helper that replays calls in parallel 20-row slices and counts slices per pass."""
    slice_counts = []
    original_fold = ledgers.fold_slices_apart

    def counting_fold(df, rule):
        slice_counts.append(df.select("emp_id", ledgers.SLICE).distinct().count())
        return original_fold(df, rule)

    def replay(queue, **tables):
        projects = [(proj_id, "P", None) for proj_id in range(NUM_CALLS)]
        source = company(project=projects, proc_call=call_log(*queue), **tables)
        with configured(PARALLEL_SETTINGS):
            calls.replay_workload_calls(spark, source, dest)
        verdicts_df = open_source(spark, dest)["call_verdicts"]
        expected = CallModel(read_database(source)).verdicts
        assert_same_rows(verdicts_df.select("seq", "reason"), expected)
        assignment_calls_df = verdicts_df.where(
            "proc_name <> 'set_weekly_hours'"
        ).select("seq", "load_after")
        assert_same_rows(
            assignment_calls_df,
            (row for row in expected if row["weekly_hours"] is None),
        )
        return slice_counts

    monkeypatch.setattr(ledgers, "fold_slices_apart", counting_fold)
    return replay


def build_add_assignment_calls(hours_per_call):
    call_args = (
        {"emp_id": 42, "proj_id": n, "hours": hours}
        for n, hours in enumerate(hours_per_call)
    )
    return [("add_assignment", call) for call in call_args]


def test_slices_within_bounds_are_folded_once(slices_by_pass):
    assert slices_by_pass(build_add_assignment_calls([3, -3, *[0] * 17, 2] * 12)) == [
        12
    ]


def test_reaching_weekly_capacity_takes_two_passes(slices_by_pass):
    assert slices_by_pass(build_add_assignment_calls([8, 5, 2, 1] * 60)) == [12, 11]


def test_hours_updates_converge_within_three_passes(slices_by_pass):
    rng = random.Random(3)
    call_args = (
        {"proj_id": rng.randrange(3), "hours": rng.randrange(20)}
        for _ in range(NUM_CALLS)
    )
    queue = [("set_assignment_hours", {"emp_id": 42, **call}) for call in call_args]
    assert (
        len(slices_by_pass(queue, work_assignment=[(42, n, 1) for n in range(3)])) <= 3
    )


@pytest.mark.parametrize("budget", [1, 4])
def test_mixed_call_log_matches_model_for_any_speculation_budget(
    slices_by_pass, monkeypatch, budget
):
    monkeypatch.setattr(ledgers, "GUESS_BUDGET", budget)
    rng, queue = random.Random(budget), []
    for index in range(NUM_CALLS):
        call = {"emp_id": rng.choice([14, 42]), "proj_id": rng.randrange(25)}
        if rng.random() < 0.1:
            queue.append(
                ("set_weekly_hours", call | {"weekly_hours": 36 - index // 20})
            )
        else:
            proc_name = rng.choice(["add_assignment", "set_assignment_hours"])
            queue.append(
                (proc_name, call | {"hours": rng.choice([None, -6, 0, 2, 5, 9])})
            )
    slice_counts = slices_by_pass(queue)
    assert sum(slice_counts) <= (budget + 1) * slice_counts[0]


def test_hot_department_with_single_head_skips_python_fold(
    spark, company, configured, counted_steps
):
    step_count = counted_steps(call_replay, "_PAY_RULE")
    source = company(proc_call=build_local_raise_log())
    with configured(PARALLEL_SETTINGS):
        result_df = calls.replay_call_log(spark, source)
    assert_same_rows(result_df, CallModel(read_database(source)).verdicts)
    assert step_count.value == 0


def test_later_passes_reprocess_only_affected_employees(spark, company, caplog):
    raises = [
        ("set_salary", {"emp_id": emp_id, "salary": 2000})
        for emp_id in (20, 23, 42, 71)
    ]
    hires = [
        ("create_employee", {"emp_id": 90, "dept_id": n, "salary": 9000})
        for n in (1, 2)
    ]
    queue = [
        *raises,
        *hires,
        ("create_employee", {"emp_id": 90, "dept_id": 3, "salary": 10}),
        ("set_salary", {"emp_id": 90, "salary": 3500}),
    ]
    source = company(proc_call=call_log(*queue))
    with caplog.at_level(logging.INFO, call_replay.__name__):
        result_df = calls.replay_call_log(spark, source)
    assert_same_rows(result_df, CallModel(read_database(source)).verdicts)
    assert {record.args[0] for record in caplog.records} == {1}
