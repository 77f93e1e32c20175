"""Test that approximate profile statistics are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tableguard.plans.reporting import profiles


def test_approx_distinct_counts_are_within_five_percent(spark, source, database):
    rows = profiles.approx_key_profile(spark, source).collect()
    assert len({(row.table_name, row.column_name) for row in rows}) == 10
    for row in rows:
        values = [record[row.column_name] for record in database[row.table_name]]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


def test_approx_percentiles_are_observed_salaries_within_half_percent_rank_error(
    spark, source, database
):
    roles = {row["lead_id"]: "lead" for row in database["project"]}
    roles |= {row["head_id"]: "head" for row in database["department"]}
    salaries_by_role = defaultdict(list)
    for row in database["employee"]:
        if row["salary"] is not None:
            salaries_by_role[roles.get(row["emp_id"], "staff")].append(row["salary"])

    rows = profiles.approx_salary_percentiles(spark, source).collect()
    assert len(rows) == 3 * len(salaries_by_role)
    for row in rows:
        salaries = sorted(salaries_by_role[row.staff_role])
        left_index, right_index = (
            bisect_fn(salaries, row.approx_salary)
            for bisect_fn in (bisect_left, bisect_right)
        )
        target_rank = len(salaries) * row.pct / 100
        tolerance = len(salaries) * 0.005 + 1
        assert left_index < right_index
        assert left_index + 1 - tolerance <= target_rank <= right_index + tolerance
        assert row.employee_count == len(salaries)
        assert row.above_threshold == sum(salary > 5000 for salary in salaries)
