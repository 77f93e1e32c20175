"""Tests for atomic multi-table publishing and scratch paths for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tableguard import settings
from tableguard.operators.merging import unseen
from tableguard.sources import scratch
from tableguard.sources import store as store_module
from tableguard.sources.manifest import ConcurrentPublishError
from tableguard.sources.store import TableStore
from tests.support.compare import to_sorted_tuples
from tests.support.plans import plan_of


def test_failed_write_leaves_previous_version_intact(spark, dest):
    store = TableStore(spark, dest).publish(a=spark.range(1), b=spark.range(2))
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="disk full"):
        store.publish(a=spark.range(10), b=failing_df)

    reopened = TableStore(spark, dest)
    assert (reopened.version, reopened["a"].count(), reopened["b"].count()) == (1, 1, 2)


def test_writes_are_not_visible_until_version_commits(spark, dest):
    with TableStore(spark, dest).new_version() as version:
        version.replace("a", spark.range(3)).result()
        version.replace("b", spark.range(3))
        version.withdraw("b")
        version.note(rows=3)
        assert TableStore(spark, dest).published == set()
    reopened = TableStore(spark, dest)
    assert (reopened.published, reopened.notes) == ({"a"}, {"rows": 3})


def test_concurrent_publish_rejects_stale_writer(spark, dest):
    first_writer = TableStore(spark, dest)
    stale_writer = TableStore(spark, dest)
    first_writer.publish(a=spark.range(1))
    with pytest.raises(ConcurrentPublishError):
        stale_writer.publish(a=spark.range(2))
    assert TableStore(spark, dest)["a"].count() == 1


def test_patches_and_appends_accumulate_across_compactions(
    spark, dest, monkeypatch, configured
):
    monkeypatch.setattr(store_module, "MERGE_PIECES", 2)
    store = TableStore(spark, dest).publish(
        cells=spark.range(3).selectExpr("id", "-1 AS value")
    )
    expected = dict.fromkeys(range(3), -1)
    changes = [
        (1, True),
        (1, False),
        (7, False),
        (0, True),
        (7, True),
        (1, True),
        (2, True),
    ]
    for step, (key, deleted) in enumerate(changes):
        batch_df = spark.sql(
            f"SELECT {key}L AS id, {step} AS value, {deleted} AS deleted"
        )
        with configured({settings.PARTITION_ROWS: 1}), store.new_version() as version:
            version.patch("cells", batch_df, ["id"])
            version.append("journal", batch_df)
        expected = {
            row_id: value for row_id, value in expected.items() if row_id != key
        }
        expected |= {} if deleted else {key: step}
        assert to_sorted_tuples(store["cells"]) == sorted(expected.items())
    assert to_sorted_tuples(store["journal"], "value") == [
        (step,) for step in range(len(changes))
    ]


def test_small_batches_do_not_trigger_full_table_rewrite(
    spark, dest, monkeypatch, configured
):
    monkeypatch.setattr(store_module, "MERGE_PIECES", 2)
    large_df = spark.range(1000).selectExpr("id", "-1 AS value")
    store = TableStore(spark, dest)
    with configured({settings.PARTITION_ROWS: 10}), store.new_version() as version:
        version.partition("cells", large_df, "id")
        version.replace("journal", large_df)
    for step in range(9):
        batch_df = spark.sql(f"SELECT {step % 4} AS id, {step} AS value")
        files_before = set(store["cells"].inputFiles())
        with configured({settings.PARTITION_ROWS: 10}), store.new_version() as version:
            version.patch("cells", batch_df, ["id"])
            version.append("journal", batch_df)
        (rewritten_file,) = set(store["cells"].inputFiles()) - files_before
        assert store.holding("cells", batch_df).inputFiles() == [rewritten_file]
    assert to_sorted_tuples(store["cells"].where("value >= 0")) == [
        (0, 8),
        (1, 5),
        (2, 6),
        (3, 7),
    ]
    assert (store["cells"].count(), store["journal"].count()) == (1000, 1009)
    assert len(store["cells"].inputFiles()) == store.layout("cells").count == 100
    journal_files = list(Path(dest, "data", "journal").rglob("*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in journal_files) < 1000 + 9 * 4
    assert len({Path(file).parent for file in store["journal"].inputFiles()}) <= 3


def test_growing_table_is_repartitioned(spark, dest, configured):
    store = TableStore(spark, dest).publish(cells=spark.range(20))
    partition_counts = []
    for ids in (range(20, 30), range(30, 100), range(1)):
        with configured({settings.PARTITION_ROWS: 10}), store.new_version() as version:
            version.patch("cells", spark.range(ids.start, ids.stop), ["id"])
        partition_counts.append(store.layout("cells").count)
    assert partition_counts == [2, 2, 10]

    with store.new_version() as version:
        version.append("cells", spark.range(100, 101))
    assert store.layout("cells") is None
    assert to_sorted_tuples(store.holding("cells", spark.range(1))) == [
        (row_id,) for row_id in range(101)
    ]


def test_late_duplicate_does_not_widen_log_scan(spark, dest):
    seen_df = TableStore(spark, dest).publish(log=spark.range(1000))["log"]
    new_df = unseen(
        spark.sql("VALUES (3L), (999L), (1000L) AS batch(id)"), seen_df, "id"
    )
    assert to_sorted_tuples(new_df) == [(1000,)]
    assert "<= 3)" in plan_of(new_df)


def test_store_falls_back_to_origin_and_rejects_different_origin(spark, company, dest):
    source = company()
    TableStore(spark, dest, origin=source).publish(project=spark.range(1))
    reopened = TableStore(spark, dest)
    assert (reopened["project"].count(), reopened["employee"].count()) == (1, 10)
    with pytest.raises(ValueError, match="was built from"):
        TableStore(spark, dest, origin=f"{source}-other")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(tmp_path):
    session = SimpleNamespace(conf={scratch.CHECKPOINT_DIR: str(tmp_path)})
    first_path = scratch.scratch_path(session)
    second_path = scratch.scratch_path(session)
    assert first_path != second_path
    assert Path(first_path).is_relative_to(tmp_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master, monkeypatch, tmp_path):
    monkeypatch.setenv(scratch.LOCAL_SCRATCH, str(tmp_path))
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
