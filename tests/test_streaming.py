"""Tests that streams match batch results despite batch splits, duplicates, restarts and retries."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tableguard import settings
from tableguard.plans.replaying import calls
from tableguard.plans.stores import open_source
from tableguard.sources.manifest import ManifestLog
from tableguard.streaming import call_streams, change_streams
from tests.support.call_model import CallModel
from tests.support.compare import assert_same_rows, assert_same_tables, to_sorted_tuples
from tests.support.databases import (
    RandomDatabase,
    add_file,
    call_log,
    make_change_log,
    insert,
    read_database,
    update,
    write_database,
)
from tests.support.schemas import assert_output_schema


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Fail a stream after a micro-batch is published but before Spark commits it, forcing a replay."""
    original_write = ManifestLog.write

    def publish_and_crash(*args):
        original_write(*args)
        raise OSError("power cut")

    @contextmanager
    def inject_crash():
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(ManifestLog, "write", publish_and_crash)
            yield

    return inject_crash


@pytest.mark.parametrize(
    ("job", "procedures"),
    [
        (call_streams.stream_salary_guard, ["set_salary"]),
        (call_streams.stream_add_assignments, ["add_assignment"]),
        (call_streams.stream_call_log, []),
    ],
)
def test_calls_use_state_from_earlier_batches(
    spark, tmp_path, dest, crash_after_publishing, job, procedures
):
    tables = RandomDatabase(seed=12, size=30).tables()
    earlier_calls = [call for call in tables["proc_call"] if call["seq"] < 500]
    later_calls = [call for call in tables["proc_call"] if call["seq"] >= 500]
    source = write_database(tmp_path / "source", tables | {"proc_call": earlier_calls})
    job(spark, source, dest)

    add_file(source, "proc_call", later_calls + earlier_calls[:20])
    with crash_after_publishing():
        job(spark, source, dest)
    model = CallModel(read_database(source), *procedures, check_head_pay=not procedures)
    result_df = job(spark, source, dest)
    assert_output_schema(job, result_df)
    assert_same_rows(result_df.drop("message"), model.verdicts)

    store = open_source(spark, dest)
    assert_same_tables(store, model.state)
    if model.alerts:
        assert_same_rows(store["salary_alert"], model.alerts)


def test_new_assignments_are_validated_against_merged_state(
    spark, configured, company, dest
):
    change_log = make_change_log(
        [update("work_assignment", 71, 1, hours=hours) for hours in (19, 10)]
    )
    project_hours = zip((160, 237, 492), (8, 5, 2))
    proc_calls = (
        ("add_assignment", {"emp_id": 71, "proj_id": p, "hours": h})
        for p, h in project_hours
    )
    source = company(row_change=change_log[1:], proc_call=call_log(*proc_calls))
    add_file(source, "row_change", change_log[:1])
    with configured({settings.BATCH_BYTES: 1}):
        change_streams.stream_merge_assignments(spark, source, dest)
    assert open_source(spark, dest).version == 3
    result_df = calls.add_assignments(spark, dest)
    assert to_sorted_tuples(result_df, "seq", "accepted") == [
        (1, True),
        (2, False),
        (3, True),
    ]


def test_stream_with_trigger_interval_keeps_running(spark, company, dest):
    change_log = make_change_log(
        [update("employee", 41, salary=salary) for salary in (6000, 7000)]
    )
    source = company(row_change=change_log[:1])

    def wait_for_alerts(min_count: int) -> None:
        deadline = time.monotonic() + 120
        while "salary_alert" not in (store := open_source(spark, dest)) or (
            store["salary_alert"].count() < min_count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            change_streams.stream_salary_alerts, spark, source, dest, "1 second"
        )
        try:
            wait_for_alerts(1)
            add_file(source, "row_change", change_log)
            wait_for_alerts(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_sorted_tuples(future.result(), "salary") == [(6000,), (7000,)]
