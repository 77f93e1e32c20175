"""Helpers for comparing results regardless of row order."""

from collections import Counter
from collections.abc import Collection, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tableguard.operators.constraints import Tables
from tests.support.state import State


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that the rows match, counting duplicates and ignoring extra ``expected`` columns."""

    def count_rows(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(_normalize_value(row[name]) for name in actual.columns)
            for row in rows
        )

    actual_counts = count_rows(records(actual))
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (unexpected[:5], missing[:5]) == ([], []), actual.columns


def assert_same_tables(tables: Tables, state: State) -> None:
    for name, rows in state.items():
        assert_same_rows(tables[name], rows.values())


def assert_rebalanced(
    pairs: list[tuple], receivers: Collection, placements: list[tuple]
) -> None:
    """Assert that as many excess pairs were reassigned as a limit of 3 per owner allows.

    Each entry in ``placements`` is an ``(owner, item, target)`` tuple.
    """
    assert sorted((owner, item) for owner, item, _ in placements) == sorted(pairs)
    assert len({(target, item) for _, item, target in placements}) == len(pairs)
    before = Counter(owner for owner, _ in pairs)
    after = Counter(row[2] for row in placements)
    for owner, _, target in placements:
        if owner != target:
            assert before[owner] > 3 and after[owner] >= 3
            assert target in receivers and before[target] < after[target] <= 3
    assert max(after.values(), default=0) <= 3 or all(
        after[owner] >= 3 for owner in receivers
    )


def run_duckdb(source_dir: str, sql: str) -> tuple[list[str], list[dict]]:
    """Query the Parquet tables in ``source_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.execute(sql)
        columns = [column[0] for column in result.description]
        return columns, [dict(zip(columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(field)) for name, field in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 4) if isinstance(value, float) else value
