"""Helpers for opening a job's source and destination stores and writing its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, nvl2, struct, when

from tableguard.sources.scratch import scratch_path
from tableguard.sources.store import TableStore, Version
from tableguard.staffing.model import EMPLOYEE, MONEY, SCHEMAS


def open_source(spark: SparkSession, source: str) -> TableStore:
    """Open the staffing tables in a folder (using their declared schemas) or ``catalog:NAME``."""
    return TableStore(spark, source, SCHEMAS)


def open_dest(
    spark: SparkSession, source: str, dest: str | None, job: Callable
) -> TableStore:
    """Open the store that only ``job`` may publish to. Missing tables fall back to the source."""
    return TableStore(spark, dest or scratch_path(spark), SCHEMAS, source, job.__name__)


def replace_employees(version: Version, df: DataFrame) -> DataFrame:
    """Publish employees whose computed ``salary`` may overflow, and return the computed rows.

    Stored tables always keep their declared types. If a new salary overflows the column, the
    employee's entire ``old_row`` is stored instead and they are listed in ``unstorable_salaries``.
    """
    new_row, metrics = col("new_row"), Observation()
    is_overflow = (
        new_row["salary"].isNotNull() & new_row["salary"].try_cast(MONEY).isNull()
    )
    stored_row = when(is_overflow, col("old_row")).otherwise(new_row.try_cast(EMPLOYEE))
    output = (
        df.withColumn("new_row", struct(*EMPLOYEE.names))
        .observe(metrics, count_if(is_overflow).alias("unfit"))
        .withColumns({name: stored_row[name] for name in EMPLOYEE.names})
        .withColumn("new_row", when(is_overflow, new_row))
        .drop("old_row")
    )
    hidden_columns = [name for name in output.columns if name not in EMPLOYEE.names]
    written = version.replace("employee", output, hidden_columns).result()
    if metrics.get["unfit"]:
        overflows = written.where(new_row.isNotNull()).select(
            "new_row.emp_id", "new_row.salary"
        )
        version.replace("unstorable_salaries", overflows)
    computed_columns = {
        name: nvl2(new_row, new_row[name], col(name)) for name in EMPLOYEE.names
    }
    return written.withColumns(computed_columns).drop("new_row")
