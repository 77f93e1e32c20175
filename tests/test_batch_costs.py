"""Test that small batches read and write few partitions and that reports scan each table once."""

import logging
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader

from tableguard import settings
from tableguard.operators.constraints import validate
from tableguard.plans.editing import edits
from tableguard.plans.loading import copies
from tableguard.plans.stores import open_source
from tableguard.staffing.model import CATALOG, KEY_RULES, ROW_RULES
from tableguard.streaming import call_streams
from tests.support.call_model import CallModel
from tests.support.compare import assert_same_rows, assert_same_tables, to_sorted_tuples
from tests.support.databases import (
    add_file,
    call_log,
    make_change_log,
    insert,
    read_database,
    update,
)
from tests.support.plans import get_executed_plan

NUM_EMPLOYEES = 30_000
SAMPLE_EMPLOYEE_IDS = range(7, NUM_EMPLOYEES, NUM_EMPLOYEES // 10)


@pytest.fixture
def large_company(company):
    """Return a factory for tables that span 150 partitions each under the test session's config."""
    return lambda **logs: company(
        employee=[(n, "E", 35, None, 1000) for n in range(NUM_EMPLOYEES)],
        project=[(n, "P", None) for n in range(NUM_EMPLOYEES)],
        work_assignment=[(n, n, 30) for n in range(NUM_EMPLOYEES)],
        **logs,
    )


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every Parquet read."""
    files = set()
    original_parquet = DataFrameReader.parquet

    def read_and_record(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        files.update(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_record)
    return files


def get_total_size_bytes(files):
    return sum(Path(urlparse(file).path).stat().st_size for file in files)


def test_ten_assignments_read_and_write_at_most_ten_partitions(
    spark, large_company, dest, files_read
):
    call_args = [
        (0, 1, 1),
        *((n, n + 1, 1 + index) for index, n in enumerate(SAMPLE_EMPLOYEE_IDS)),
    ]
    queue = call_log(
        *(
            ("add_assignment", dict(emp_id=e, proj_id=p, hours=h))
            for e, p, h in call_args
        )
    )
    source = large_company(proc_call=queue[:1])
    call_streams.stream_add_assignments(spark, source, dest)
    store = open_source(spark, dest)
    initial_files = [
        set(store[name].inputFiles())
        for name in ("employee", "project", "work_assignment")
    ]

    add_file(source, "proc_call", queue)
    files_read.clear()
    verdicts_df = call_streams.stream_add_assignments(spark, source, dest)
    assert not any(source in file for file in files_read)
    for files in initial_files:
        assert 0 < len(files & files_read) <= 10
        assert get_total_size_bytes(files & files_read) < 0.08 * get_total_size_bytes(
            files
        )

    store, model = open_source(spark, dest), CallModel(read_database(source))
    assert 0 < len(set(store["work_assignment"].inputFiles()) - initial_files[-1]) <= 5
    assert_same_rows(verdicts_df, model.verdicts)
    assert_same_rows(store["work_assignment"], model.state["work_assignment"].values())


def test_ten_updates_rewrite_at_most_ten_partitions(
    spark, large_company, dest, tmp_path
):
    log = make_change_log(
        [
            update("work_assignment", n, n, hours=n % 3 or None)
            for n in [0, *SAMPLE_EMPLOYEE_IDS, 0]
        ]
    )
    source = large_company(row_change=log[1:-1])
    snapshot = str(tmp_path / "snapshot")
    copies.snapshot_tables(spark, source, snapshot)
    initial_files = set(open_source(spark, snapshot)["work_assignment"].inputFiles())

    def count_rewritten_files():
        return len(
            set(open_source(spark, dest)["work_assignment"].inputFiles())
            - initial_files
        )

    edits.update_by_key(spark, snapshot, dest)
    first_run_count = count_rewritten_files()
    assert 0 < first_run_count <= 10 < len(initial_files) / 10

    # The update with the higher change_id takes precedence, even if it arrives first.
    for late_change in (log[-1], log[0] | {"new_row": {"hours": 9}}):
        add_file(source, "row_change", [late_change])
        result_df = edits.update_by_key(spark, snapshot, dest)
    assert count_rewritten_files() <= first_run_count + 1
    assert (
        len(list(Path(dest, "data", "work_assignment").rglob("*.parquet")))
        == first_run_count + 2
    )
    expected = [
        (n, n % 3 or None, change_id)
        for change_id, n in enumerate([*SAMPLE_EMPLOYEE_IDS, 0], 2)
    ]
    actual = to_sorted_tuples(
        result_df.where("NOT hours <=> 30"), "emp_id", "hours", "change_id"
    )
    assert (actual, result_df.count()) == (sorted(expected), NUM_EMPLOYEES)


def test_salary_batches_do_not_read_employee_table(
    spark, large_company, configured, dest, files_read
):
    call_args = [
        (7, 2000),
        (8, 999),
        (7, 1500),
        (7, 10**10),
        (-1, 5),
        (8, 1000),
        (7, 2000),
        (7, 1999),
    ]
    queue = call_log(
        *(("set_salary", {"emp_id": n, "salary": salary}) for n, salary in call_args)
    )
    source = large_company(proc_call=queue[:2])
    call_streams.stream_salary_guard(spark, source, dest)

    add_file(source, "proc_call", queue[:5])
    add_file(source, "proc_call", queue)
    files_read.clear()
    with pytest.MonkeyPatch.context() as patch, configured({settings.BATCH_BYTES: 1}):
        patch.setattr(call_streams, "_store_new_salaries", lambda _: None)
        call_streams.stream_salary_guard(spark, source, dest)
    table_patterns = (r"/employee(/|\.parquet)", call_streams.INITIAL_SALARIES)
    assert files_read and not any(
        re.search("|".join(table_patterns), file) for file in files_read
    )

    model = CallModel(read_database(source), "set_salary", check_head_pay=False)
    assert_same_rows(
        call_streams.stream_salary_guard(spark, source, dest), model.verdicts
    )
    assert_same_tables(open_source(spark, dest), {"employee": model.state["employee"]})


def test_out_of_order_salary_call_is_rejected_without_side_effects(
    spark, company, dest
):
    call_args = [(41, 9000), (42, 2000), (41, 4000), (41, 4500)]
    queue = call_log(
        *(("set_salary", {"emp_id": n, "salary": salary}) for n, salary in call_args)
    )
    source = company()
    for batch in (queue[2:3], queue[:2], queue):
        add_file(source, "proc_call", batch)
        verdicts_df = call_streams.stream_salary_guard(
            spark, source, dest, store_after_batches=1
        )
    assert to_sorted_tuples(
        open_source(spark, dest)["employee"].where("emp_id = 41"), "salary"
    ) == [(4500,)]
    reasons = [reason for _, reason in to_sorted_tuples(verdicts_df, "seq", "reason")]
    assert reasons == ["OUT_OF_ORDER", None, None, None]


def test_all_rules_of_a_table_share_one_scan(spark, sample):
    tables = copies.get_upstream_tables(open_source(spark, sample))
    report_df = validate(tables, (*KEY_RULES, *ROW_RULES), CATALOG.keys)
    report_df.collect()
    plan, _, _ = get_executed_plan(report_df).partition("== Initial Plan ==")
    scans = Counter(re.findall(r"Scan parquet \[(.*?)]", re.sub(r"#\w+", "", plan)))
    full_scans = [",".join(df.columns) for df in tables.values()]
    assert scans == Counter([*full_scans, "emp_id", "dept_id", "proj_id"])
