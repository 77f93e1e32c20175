"""The columns and types that callers of each job rely on, as listed in ``result_columns.txt``."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_LINES = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
EXPECTED_SCHEMAS = dict(line.split(": ", 1) for line in _LINES)


def assert_output_schema(job: Callable, result_df: DataFrame) -> None:
    actual_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in result_df.dtypes
    )
    assert (
        actual_schema == EXPECTED_SCHEMAS[job.__name__]
    ), f"{job.__name__}: {actual_schema}"
