"""Tests for bulk transactions: key updates, overflow, deferred keys, restarts and atomic publishing."""

import random
from functools import partial

import pytest
from pyspark.sql.types import StructType

from tableguard.operators import transactions
from tableguard.operators.catalog import Catalog
from tableguard.operators.constraints import Check, ForeignKey, PrimaryKey
from tableguard.operators.statements import Delete, Insert, Update
from tableguard.operators.transactions import RuleSet, Statement, run_transaction
from tableguard.plans.guarding.gates import apply_all_or_nothing
from tableguard.plans.guarding.statements import (
    run_guarded_statements,
    run_guarded_transactions,
)
from tableguard.plans.stores import open_source
from tableguard.sources.manifest import ManifestLog
from tableguard.sources.scratch import run_concurrently
from tableguard.staffing.model import CATALOG, LIMITS
from tableguard.staffing.scripts import build_rule_set
from tests.support import bulk_model
from tests.support.compare import assert_same_rows, assert_same_tables, to_sorted_tuples
from tests.support.databases import SAMPLE_COMPANY, read_database, write_database
from tests.support.state import TABLE_COLUMNS, PRIMARY_KEYS


def insert(table, values):
    return Statement(
        table, lambda tables: Insert(tables[table].sparkSession.sql(f"VALUES {values}"))
    )


def update(table, condition, **values):
    return Statement(table, Update(condition, values))


def delete(table, condition):
    return Statement(table, Delete(condition))


FOUND = insert("department", "(9, 'D9', 90)")
STAFF = insert("employee", "(90, 'E90', 35, 9, 6000)")
UPDATE_EMPLOYEE_ID = update("employee", "emp_id = 20", emp_id="21")
# Each case pairs a transaction with the expected (stmt_no, reason, code) of every rejected row.
CASES = {
    "a link moves": ([update("dept_project", "dept_id = 3", dept_id="5")], []),
    "a fourth link is one too many": (
        [
            insert("dept_project", "(2, 492)"),
            update("dept_project", "dept_id = 3", dept_id="2"),
        ],
        [(2, "DEPARTMENT_QUOTA", -20009)],
    ),
    "a moved key collides with one that stays": (
        [update("dept_project", "dept_id = 1", dept_id="2")],
        [(1, "DUPLICATE_KEY", None)],
    ),
    "moved keys collide with each other": (
        [update("dept_project", "proj_id = 237", dept_id="5")],
        [(1, "DUPLICATE_KEY", None)] * 2,
    ),
    "two parents swap their keys": (
        [update("department", "dept_id IN (1, 2)", dept_id="3 - dept_id")],
        [],
    ),
    "a key moves to null or to no parent": (
        [update("dept_project", "dept_id <> 2", dept_id="nullif(dept_id, 1) + 1")],
        [(1, "MISSING_PARENT", None), (1, "NULL_KEY", None)],
    ),
    "a department cannot leave its members behind": (
        [update("department", "dept_id = 5", dept_id="6"), FOUND],
        [(1, "STILL_REFERENCED", None)],
    ),
    "an assignment moves to someone without the time": (
        [update("work_assignment", "emp_id = 17", emp_id="71")],
        [(1, "OVER_CAPACITY", -20006)],
    ),
    "a salary outgrows its column": (
        [update("employee", "emp_id = 41", salary="salary * 10000000")],
        [(1, "NUMBER_TOO_WIDE", None)],
    ),
    "hours outgrow two digits and 32 bits": (
        [
            update(
                "work_assignment",
                "emp_id = 23",
                hours="hours * if(proj_id = 1, 20, 2000000000)",
            )
        ],
        [(1, "NUMBER_TOO_WIDE", None)] * 2,
    ),
    "a name outgrows its column": (
        [insert("project", "(7, repeat('é', 30), NULL), (8, repeat('x', 31), NULL)")],
        [(1, "STRING_TOO_LONG", None)],
    ),
    "a department and then its head": ([FOUND, STAFF], []),
    "a head and then their department": ([STAFF, FOUND], [(1, "MISSING_PARENT", None)]),
    "the head never comes": ([FOUND], [(1, "MISSING_PARENT", None)]),
    "another head is named": (
        [FOUND, update("department", "dept_id = 9", head_id="41")],
        [],
    ),
    "a headless department is renumbered": (
        [FOUND, update("department", "dept_id = 9", dept_id="8")],
        [(1, "MISSING_PARENT", None)],
    ),
    "assignments follow a renumbered employee": (
        [UPDATE_EMPLOYEE_ID, update("work_assignment", "emp_id = 20", emp_id="21")],
        [],
    ),
    "assignments are left behind": (
        [UPDATE_EMPLOYEE_ID],
        [(1, "STILL_REFERENCED", None)],
    ),
    "a newcomer is booked before being hired": (
        [
            insert("work_assignment", "(90, 1, 30)"),
            insert("employee", "(90, 'E', 20, 1, NULL)"),
        ],
        [(2, "CAPACITY_BELOW_LOAD", -20007)],
    ),
    "a head goes once replaced": (
        [
            update("department", "dept_id = 5", head_id="71"),
            delete("employee", "emp_id = 57"),
        ],
        [],
    ),
    "a head cannot go first": (
        [
            delete("employee", "emp_id = 57"),
            update("department", "dept_id = 5", head_id="71"),
        ],
        [(1, "STILL_REFERENCED", -20003)],
    ),
    "one head is caught up with": (
        [update("employee", "emp_id = 42", salary="3500")],
        [(1, "HEAD_OUTEARNED", -20009)],
    ),
    "two heads are caught up with": (
        [update("employee", "emp_id IN (42, 71)", salary="3500")],
        [(1, "HEAD_OUTEARNED", -20010)] * 2,
    ),
    "a new head earns no more than a lead": (
        [FOUND, insert("employee", "(90, 'E90', 35, 9, 2500)")],
        [(2, "HEAD_OUTEARNED", -20010)],
    ),
}


@pytest.fixture(scope="module")
def refusals(spark, tmp_path_factory):
    tables = open_source(
        spark, write_database(tmp_path_factory.mktemp("company"), SAMPLE_COMPANY)
    )

    def run_case(statements):
        result = run_transaction(tables, statements, build_rule_set(LIMITS))
        rejected_df = result.touched_rows().dropna(subset=["reason"])
        return result.committed, to_sorted_tuples(
            rejected_df, "stmt_no", "reason", "code"
        )

    tasks = (partial(run_case, statements) for statements, _ in CASES.values())
    return dict(zip(CASES, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize("case", CASES)
def test_transaction_commits_or_reports_expected_rejections(refusals, case):
    _, expected = CASES[case]
    assert refusals[case] == (not expected, expected)


def generate_random_statement(rng):
    """Return a random Spark statement and the equivalent step for the reference model."""
    emp_ids = [14, 20, 42, 57, 71, 90]
    domains = {
        "dept_id": [1, 2, 5, 9],
        "proj_id": [1, 160, 237, 7],
        "salary": [1999, 3000, 9000],
    }
    domains |= dict.fromkeys(["emp_id", "head_id", "lead_id"], emp_ids)
    domains |= dict.fromkeys(["hours", "weekly_hours"], [1, 5, 20, 30])

    def random_value(column):
        return None if rng.random() < 0.05 else rng.choice(domains.get(column, ["N"]))

    def to_sql_literal(value):
        return "NULL" if value is None else repr(value)

    table = rng.choice(list(PRIMARY_KEYS))
    operation_draw = rng.random()
    if operation_draw < 0.3:
        row = tuple(map(random_value, TABLE_COLUMNS[table]))
        return insert(
            table, f"({', '.join(map(to_sql_literal, row))})"
        ), bulk_model.Step(table, rows=[row])
    key_column = rng.choice(PRIMARY_KEYS[table])
    key_value = rng.choice(domains[key_column])
    target_column = rng.choice(TABLE_COLUMNS[table])
    step = bulk_model.Step(table, matches=lambda row: row[key_column] == key_value)
    if operation_draw < 0.45:
        return delete(table, f"{key_column} = {key_value}"), step
    new_value = random_value(target_column)
    step.values = {target_column: lambda _: new_value}
    return (
        update(
            table,
            f"{key_column} = {key_value}",
            **{target_column: to_sql_literal(new_value)},
        ),
        step,
    )


def test_random_scripts_match_reference_model(spark, company, tmp_path, pytestconfig):
    source = company()

    def assert_matches_model(seed):
        rng = random.Random(seed)
        dest = str(tmp_path / str(seed))
        random_txns = [
            [generate_random_statement(rng) for _ in range(rng.randint(1, 3))]
            for _ in range(5)
        ]
        script, model_steps = (
            [[pair[i] for pair in txn] for txn in random_txns] for i in (0, 1)
        )
        expected_results, expected_state, expected_alerts = bulk_model.run(
            read_database(source), model_steps
        )
        assert_same_rows(
            run_guarded_transactions(spark, source, dest, script), expected_results
        )
        store = open_source(spark, dest)
        rejections_df = (
            store["touched_rows"]
            .where("reason <> 'HEAD_OUTEARNED'")
            .select("reason", "code")
        )
        expected_rejections = (
            row
            for row in expected_results
            if row["reason"] not in (None, "HEAD_OUTEARNED")
        )
        assert_same_rows(rejections_df, expected_rejections)
        assert_same_tables(store, expected_state)
        assert_same_rows(
            store.or_empty("salary_alert", CATALOG.schemas["employee"]), expected_alerts
        )

    first_seed = 6 * pytestconfig.getoption("crowded_seed")
    run_concurrently(
        spark,
        *(
            partial(assert_matches_model, seed)
            for seed in range(first_seed, first_seed + 6)
        ),
    )


def test_restart_does_not_reapply_transactions(spark, company, dest, monkeypatch):
    source = company()
    original_write = ManifestLog.write
    salary_increase = update("employee", "emp_id = 41", salary="salary + 1000")
    script = [
        [salary_increase, salary_increase],
        [salary_increase, STAFF],
        [salary_increase],
    ]

    def fail_on_third_version(manifest_log, version, manifest):
        if version == 3:
            raise OSError("power cut")
        original_write(manifest_log, version, manifest)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(ManifestLog, "write", fail_on_third_version)
        run_guarded_transactions(spark, source, dest, script)
    results = to_sorted_tuples(
        run_guarded_transactions(spark, source, dest, script), "txn_no", "committed"
    )
    assert results == [(1, True), (1, True), (2, False), (2, False), (3, True)]
    assert to_sorted_tuples(open_source(spark, dest)["salary_alert"], "salary") == [
        (5500,),
        (6500,),
    ]


def test_rejected_row_includes_old_and_new_values_and_all_violations(
    spark, company, dest
):
    source = company(employee=[(1, "E1", -500, None, 1000)] * 2)
    script = [
        update(
            "employee", "true", emp_id="2", weekly_hours="-499", salary="salary * 1e7BD"
        )
    ]
    result_df = run_guarded_statements(spark, source, dest, script)
    assert to_sorted_tuples(result_df) == [(1, 1, None, -20002, False)]
    (row,) = open_source(spark, dest)["touched_rows"].collect()
    assert (row.old_row.emp_id, row.new_row.emp_id) == (1, 2)
    assert row.unfit_values == {"salary": "10000000000.00"}
    violated_rules = [violation.rule_name for violation in row.objections]
    assert violated_rules == [
        "column_type",
        "hours_width",
        "week_never_grows",
        "capacity",
    ]


@pytest.mark.parametrize(
    ("steps", "published"), [([FOUND, STAFF], True), ([STAFF, FOUND], False)]
)
def test_all_or_nothing_publishes_steps_atomically(
    spark, company, dest, steps, published
):
    report_df = apply_all_or_nothing(spark, company(), dest, steps=steps)
    store = open_source(spark, dest)
    assert to_sorted_tuples(report_df, "published") == [(published,)] * 5
    assert store.published - {"broken_rows"} == {
        *[*CATALOG.keys, "salary_alert"] * published
    }
    assert (
        store["department"].count() - 4 == store["employee"].count() - 10 == published
    )
    violations = to_sorted_tuples(
        store["broken_rows"], "rule_name", "emp_id", "dept_id", "row_count"
    )
    assert violations == ([] if published else [("fk_employee_dept", 90, None, 1)])


def test_all_or_nothing_reports_trigger_only_violations(spark, company, dest):
    salary_decrease = update("employee", "emp_id = 20", salary="1")
    apply_all_or_nothing(spark, company(), dest, steps=[salary_decrease])
    violations_df = open_source(spark, dest)["broken_rows"]
    assert to_sorted_tuples(violations_df, "emp_id", "reason") == [
        (20, "SALARY_DECREASE")
    ]


def test_long_transaction_commits_with_custom_catalog(spark, monkeypatch):
    monkeypatch.setattr(transactions, "_MAX_LAYERS", 2)
    catalog = Catalog(
        {"stop": StructType.fromDDL("id bigint, next_id bigint")},
        (PrimaryKey("pk", "stop", ("id",)),),
        (ForeignKey("ring", "stop", "next_id", "stop", "id", deferred=True),),
    )
    rules = RuleSet(catalog, [Check("small", "stop", "id < 9")])
    tables = {"stop": spark.range(4).selectExpr("id", "(id + 1) % 4 AS next_id")}
    offsets_df = spark.sql(
        "VALUES (3L, 3), (4L, 3), (5L, 3), (6L, 3), (6L, 99) AS shifts(id, by)"
    )
    update_next_ids = Statement(
        "stop", Update("by IS NOT NULL", {"next_id": "next_id + by"}, offsets_df)
    )
    result = run_transaction(
        tables, [*[update("stop", "true", id="id + 1")] * 3, update_next_ids], rules
    )
    assert result.committed
    assert to_sorted_tuples(result.candidate["stop"]) == [
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 3),
    ]
