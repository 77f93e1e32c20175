"""Test that the effects of a mixed call log are computed once and shared by all output tables."""

from tableguard.plans.stores import open_source
from tableguard.staffing.call_effects import compute_call_effects
from tests.support.compare import to_sorted_tuples
from tests.support.databases import call_log
from tests.support.plans import plan_of, find_plan_operators


def test_employees_and_alerts_share_one_pass_over_the_calls(spark, company):
    queue = [
        ("set_weekly_hours", {"emp_id": 41, "weekly_hours": 30}),
        ("set_salary", {"emp_id": 41, "salary": 6000}),
        ("set_weekly_hours", {"emp_id": 41, "weekly_hours": 20}),
    ]
    tables = open_source(spark, company(proc_call=call_log(*queue)))
    effects = compute_call_effects(
        tables, tables["proc_call"], {name for name, _ in queue}, 5000
    )
    employees_df = effects.writes["employee"]
    columns = ("emp_id", "weekly_hours", "salary")
    assert to_sorted_tuples(employees_df, *columns) == [(41, 20, 6000)]
    assert to_sorted_tuples(effects.alerts, *columns) == [(41, 30, 6000)]
    assert not find_plan_operators(
        map(plan_of, (employees_df, effects.alerts)), "Window"
    )
