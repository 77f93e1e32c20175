"""Test that key checks shuffle little stored data and pre-aggregate hot keys."""

import re

from tableguard.plans.validation import proposals
from tests.support.compare import to_sorted_tuples
from tests.support.databases import make_change_log, delete
from tests.support.plans import plan_of


def test_child_rows_are_aggregated_before_joining_deleted_parents(spark, company):
    source = company(
        work_assignment=[(n, 1, 1) for n in range(300)],
        dept_project=[],
        row_change=make_change_log([delete("project", 1)]),
    )
    blocked_df = proposals.check_restricted_delete(spark, source)
    assert to_sorted_tuples(blocked_df) == [("project", 1, "fk_assignment_proj", 300)]
    assert re.search(
        r"keys=\[proj_id#\w+], functions=\[partial_count", plan_of(blocked_df)
    )


def test_stored_rows_are_joined_on_raw_key_columns(spark, company):
    source = company(
        row_change=make_change_log([delete("project", 1), delete("project", 2)])
    )
    counts_df = proposals.affected_rows(spark, source)
    assert [
        count for _, count in to_sorted_tuples(counts_df, "stmt_id", "rows_affected")
    ] == [1, 0]
    joins = re.findall(r"Join .*", plan_of(counts_df))
    assert joins and not any("row_id" in join for join in joins)
