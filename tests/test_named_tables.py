"""Test copying, auditing and reconciling tables registered in the session catalog."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tableguard.operators.reconciling import reconcile
from tableguard.plans.loading import copies, schemas
from tableguard.plans.repairing import repairs
from tableguard.plans.reporting import audits
from tableguard.plans.stores import open_source
from tableguard.sources.named import CatalogSchema
from tableguard.staffing.model import CATALOG, UPSTREAM_TABLES
from tests.support.compare import to_sorted_tuples
from tests.support.databases import SAMPLE_COMPANY

SYNCED_UPSTREAM_TABLES = {
    UPSTREAM_TABLES[name]: [row[:4] for row in rows]
    for name, rows in SAMPLE_COMPANY.items()
}


@pytest.fixture
def names():
    """Return unique names for three catalog schemas that do not exist yet."""
    return [f"{prefix}_{uuid.uuid4().hex}" for prefix in ("source", "copy", "stored")]


def test_copies_tables_between_schemas_and_audits_the_copy(spark, company, dest, names):
    source_uri, copy_uri = (f"catalog:{name}" for name in names[:2])
    copies.snapshot_tables(spark, company(work_assignment=[(71, 1, 21)]), source_uri)
    for _ in range(2):
        counts = dict(
            to_sorted_tuples(copies.snapshot_tables(spark, source_uri, copy_uri))
        )
    assert counts == {name: len(rows) for name, rows in SAMPLE_COMPANY.items()} | {
        "work_assignment": 1
    }
    assert {table.name for table in spark.catalog.listTables(names[1])} == set(
        CATALOG.keys
    )
    files = [set(spark.table(f"{name}.employee").inputFiles()) for name in names[:2]]
    assert files[0].isdisjoint(files[1])

    assert to_sorted_tuples(audits.over_capacity(spark, copy_uri), "emp_id") == [(71,)]
    repairs.level_hours(spark, copy_uri, dest)
    assert audits.over_capacity(spark, dest).isEmpty()
    with pytest.raises(ValueError, match="give the job a folder"):
        repairs.level_hours(spark, source_uri, copy_uri)


def test_rerun_overwrites_copies_and_findings(spark, company, dest, names):
    source = company(
        **SYNCED_UPSTREAM_TABLES
        | {"src_dept_project": [(9, 9), (9, 9), *SAMPLE_COMPANY["dept_project"]]}
    )
    expected = [("dept_project", None, 9, 9, None, "ONLY_IN_SOURCE", None, None, 2)]
    for source_arg in (source, source, None):
        assert (
            to_sorted_tuples(schemas.reconcile_schemas(spark, source_arg, dest, *names))
            == expected
        )

    upstream, copied, stored = (open_source(spark, f"catalog:{name}") for name in names)
    assert to_sorted_tuples(copied[schemas.FINDINGS_TABLE]) == expected
    assert to_sorted_tuples(copied["src_dept_project"]) == to_sorted_tuples(
        upstream["src_dept_project"]
    )
    assert all(dest in file for file in copied["src_dept_project"].inputFiles())
    assert to_sorted_tuples(stored["employee"]) == SAMPLE_COMPANY["employee"]
    assert (
        to_sorted_tuples(copies.scan_table(spark, f"catalog:{names[1]}"))
        == SYNCED_UPSTREAM_TABLES["src_employee"]
    )


def test_published_tables_can_be_reconciled(spark, company, dest, tmp_path, names):
    overbooked_tables = dict.fromkeys(
        ["work_assignment", "src_assignment"], [(71, 1, 21)]
    )
    repairs.level_hours(
        spark, company(**SYNCED_UPSTREAM_TABLES | overbooked_tables), dest
    )
    findings = to_sorted_tuples(
        schemas.reconcile_schemas(spark, dest, str(tmp_path / "schemas"), *names)
    )
    assert findings == [
        ("work_assignment", 71, None, 1, "hours", "DIFFERENT", "21", "20", 1)
    ]


def test_failed_overwrite_preserves_previous_table(spark, dest, names):
    schema = CatalogSchema(spark, names[0]).create(dest)
    schema.save("numbers", spark.range(3))
    with pytest.raises(PySparkException, match="disk full"):
        schema.save("numbers", spark.range(9).where(raise_error("disk full").isNull()))
    assert schema["numbers"].count() == 3
    assert schema.save("numbers", spark.range(1).toDF("other")).columns == ["other"]


def test_does_not_overwrite_tables_created_outside_the_library(
    spark, company, dest, names
):
    CatalogSchema(spark, names[2]).create()
    spark.range(2).write.saveAsTable(f"{names[2]}.employee")
    with pytest.raises(ValueError, match="not made by this library"):
        schemas.reconcile_schemas(spark, company(), dest, *names)
    assert spark.table(f"{names[2]}.employee").count() == 2
    with pytest.raises(ValueError, match="schema of their own"):
        schemas.reconcile_schemas(spark, None, dest, names[0], names[0].upper())


def test_reconcile_reports_first_matching_finding_per_key(spark):
    source_df = spark.sql(
        "VALUES (NULL, 'a', 1), (NULL, 'b', 2), (1, 'a', 1), (1, 'a', NULL), (2, NULL, NULL),"
        " (4, 'é ', NULL), (4, 'é ', NULL), (5, NULL, NULL), (6, 'Ann', 1) AS rows(id, name, size)"
    )
    stored_df = spark.sql(
        "VALUES (1, 'a', 1, 0), (3, 'c', 3, 0), (4, 'é', 7, 0), (5, NULL, NULL, 0),"
        " (6, 'ann', 1, 0), (6, 'ann', 1, 0) AS rows(id, name, size, pay)"
    )
    assert to_sorted_tuples(reconcile(source_df, stored_df, ["id"])) == [
        (None, None, "NULL_KEY", None, None, 2),
        (1, None, "DUPLICATE_KEY", None, None, 2),
        (2, None, "ONLY_IN_SOURCE", None, None, 1),
        (3, None, "ONLY_IN_STORED", None, None, 0),
        (4, "name", "DIFFERENT", "é ", "é", 2),
        (4, "size", "DIFFERENT", None, "7", 2),
        (6, "name", "DIFFERENT", "Ann", "ann", 1),
    ]
