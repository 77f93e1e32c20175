"""Test that a long mixed call log is split into blocks only if one employee has enough calls."""

from itertools import chain

from tableguard.plans.stores import open_source
from tableguard.staffing.call_replay import validate_call_log
from tableguard.staffing.model import LIMITS
from tests.support.compare import to_sorted_tuples
from tests.support.databases import call_log
from tests.support.plans import find_plan_operators


def test_long_call_log_without_hot_keys_is_not_split_into_blocks(
    spark, company, write_plans
):
    queue = call_log(
        *(("set_salary", {"emp_id": n, "salary": 90 + n}) for n in range(300))
    )
    employees = [(n, "E", 35, None, 100) for n in range(300)]
    tables = open_source(spark, company(employee=employees, proc_call=queue))
    validated_df = validate_call_log(tables, tables["proc_call"], LIMITS.week_limit)
    assert to_sorted_tuples(validated_df.dropna(subset=["reason"]), "emp_id") == [
        (n,) for n in range(10)
    ]
    assert not find_plan_operators(chain(*write_plans.values()), "_carried")
