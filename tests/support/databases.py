"""Small staffing databases for tests. All names and figures are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tableguard.staffing.model import CATALOG, SCHEMAS, UPSTREAM_TABLES

ORDER_SCHEMAS = {
    "customer": pa.schema({"c_custkey": pa.int64()}),
    "orders": pa.schema(
        {
            "o_orderkey": pa.int64(),
            "o_custkey": pa.int64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_shipdate": pa.timestamp("us"),
        }
    ),
}
ARROW_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()
} | ORDER_SCHEMAS

# Satisfies all constraints. Department heads are 41, 17, 39 and 57; project leads are 14 and 30.
SAMPLE_COMPANY = {
    "employee": [
        (14, "E14", 35, 2, 2500),
        (17, "E17", 35, 2, 3500),
        (20, "E20", 30, 1, 1999),
        (23, "E23", 30, 3, 1999),
        (30, "E30", 35, 1, 2500),
        (39, "E39", 35, 3, 3500),
        (41, "E41", 35, 1, 3500),
        (42, "E42", 35, 1, 1999),
        (57, "E57", 35, 5, 3500),
        (71, "E71", 20, 5, 1999),
    ],
    "department": [(1, "D1", 41), (2, "D2", 17), (3, "D3", 39), (5, "D5", 57)],
    "project": [(1, "P1", 14), (160, "P160", 30), (237, "P237", 30), (492, "P492", 30)],
    "work_assignment": [
        (14, 1, 10),
        (17, 237, 20),
        (20, 160, 10),
        (20, 492, 10),
        (23, 1, 8),
        (23, 237, 12),
        (30, 160, 15),
        (41, 492, 5),
        (71, 1, 6),
    ],
    "dept_project": [(1, 237), (2, 1), (2, 237), (3, 160)],
}


def add_file(folder: Path | str, table_name: str, rows: list) -> None:
    """Append rows, given as tuples or dicts, to a table as a new Parquet file."""
    schema = ARROW_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{part_number}.parquet")


def write_database(folder: Path, tables: dict[str, list]) -> str:
    """Write all source tables to ``folder``. Tables missing from ``tables`` are written empty."""
    for name in ARROW_SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def read_database(folder: str) -> dict[str, list[dict]]:
    """Read the staffing tables in ``folder`` as lists of dicts."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def call_log(*calls: tuple[str, dict]) -> list[dict]:
    """Build a call log from ``(procedure, arguments)`` pairs, with sequence numbers from 1."""
    return [
        {"seq": seq, "proc_name": name, **args}
        for seq, (name, args) in enumerate(calls, 1)
    ]


def make_change(op: str, table: str, row: tuple, **set_values) -> dict:
    """Build a change record that inserts ``row``, deletes it, or updates it with ``set_values``."""
    old = dict(zip(SCHEMAS[table].names, row))
    new = old | set_values
    return new | {
        "table_name": table,
        "op": op,
        "set_columns": list(set_values) if op == "update" else None,
        "old_row": None if op == "insert" else old,
        "new_row": None if op == "delete" else new,
    }


def insert(table: str, *row) -> dict:
    return make_change("insert", table, row)


def update(table: str, *key, **set_values) -> dict:
    return make_change("update", table, _get_sample_row(table, key), **set_values)


def delete(table: str, *key) -> dict:
    return make_change("delete", table, _get_sample_row(table, key))


def _get_sample_row(table: str, key: tuple) -> tuple:
    return next((row for row in SAMPLE_COMPANY[table] if row[: len(key)] == key), key)


def make_change_log(*transactions: list) -> list[dict]:
    """Build a change log, numbering transactions, statements and changes from 1.

    Each transaction is a list of statements; a statement is one change or a list of changes.
    """
    log, statement_count = [], 0
    for txn_id, statements in enumerate(transactions, 1):
        for statement in statements:
            statement_count += 1
            for row in statement if isinstance(statement, list) else [statement]:
                ids = {
                    "change_id": len(log) + 1,
                    "txn_id": txn_id,
                    "stmt_id": statement_count,
                }
                log.append(row | ids)
    return log


def make_random_companies(seed: int, count: int) -> dict[str, list]:
    """Merge ``count`` ``RandomDatabase`` datasets, interleaving their ids and logs."""
    id_columns = {*CATALOG.id_columns, "seq", "change_id", "txn_id", "stmt_id"}
    merged = {name: [] for name in SCHEMAS}
    for offset in range(count):
        tables = RandomDatabase(seed * count + offset).tables()
        for name, rows in merged.items():
            for row in tables[name]:
                non_null_columns = (
                    column
                    for column in id_columns & row.keys()
                    if row[column] is not None
                )
                rows.append(
                    row
                    | {
                        column: row[column] * count + offset
                        for column in non_null_columns
                    }
                )
    return tables | merged


class RandomDatabase:
    """Generates random rows from low-cardinality ids and amounts so that edge cases are frequent.

    The data includes nulls, ties, dangling and circular references, duplicate deliveries, unknown
    names, multi-table statements, and interleaved transactions.
    """

    def __init__(self, seed: int, size: int = 60):
        self._random = random.Random(seed)
        self._size = size
        self._ids = {
            "emp_id": [-3, 2**40, *range(size)],
            "dept_id": [-1, 2**35, *range(size // 3)],
            "proj_id": [-7, 2**33, *range(size // 2)],
        }
        self._ids["head_id"] = self._ids["emp_id"][::2]
        self._ids["lead_id"] = self._ids["emp_id"][: size // 6]

    def tables(self) -> dict[str, list[dict]]:
        """Generate all tables, enforcing only the invariants that the real sources guarantee."""
        size_factors = {
            "employee": 1.5,
            "department": 0.3,
            "project": 0.6,
            "work_assignment": 2,
        }
        tables = {}
        for name, key_columns in CATALOG.keys.items():
            count = int(self._size * size_factors.get(name, 0.8))
            rows_by_key = {
                tuple(map(row.get, key_columns)): row
                for row in map(self._row, [name] * count)
            }
            tables[name] = [row for key, row in rows_by_key.items() if None not in key]
            drifted_rows = [self._row(name) for _ in range(count // 8)]
            tables[UPSTREAM_TABLES[name]] = self._delivered(tables[name] + drifted_rows)
        tables["proc_call"] = self._delivered(self._calls(tables))
        tables["row_change"] = self._delivered(self._changes(tables))
        return (
            tables | self._orders() | {"txn_end": self._markers(tables["row_change"])}
        )

    def _markers(self, log: list[dict]) -> list[dict]:
        change_counts = Counter(
            txn_id for txn_id, _ in {(row["txn_id"], row["change_id"]) for row in log}
        )
        markers = [
            {
                "txn_id": txn_id,
                "change_count": change_counts[txn_id] + self._pick([0], (1,), 0.04),
            }
            for txn_id in range(min(change_counts), max(change_counts) + 2)
        ]
        return self._delivered([row for row in markers if self._random.random() > 0.04])

    def _pick(self, values: list, rare_values: tuple = (None,), chance: float = 0.06):
        return self._random.choice(
            rare_values if self._random.random() < chance else values
        )

    def _value(self, column: str):
        if column in self._ids:
            return self._pick(self._ids[column], chance=0.03)
        if column == "salary":
            amounts = [Decimal(amount) for amount in range(1000, 7001, 500)]
            return self._pick(
                amounts, (None, None, None, Decimal("5000.01"), Decimal(-1)), 0.25
            )
        if column == "weekly_hours":
            return self._pick(
                [10, 20, 25, 30, 35], (None, None, 0, -5, 36, 99, 100, -100), 0.15
            )
        if column == "hours":
            return self._pick(
                [1, 2, 5, 5, 10, 15], (None, None, 0, -5, -10, 99, 100), 0.2
            )
        return self._pick(
            ["Ann", "ann", " ", ""], (None, "é" * 30, "😀" * 30, "x" * 31)
        )

    def _row(self, table: str) -> dict:
        return {column: self._value(column) for column in SCHEMAS[table].names}

    def _time(self) -> datetime | None:
        return self._pick(
            [datetime(2024, 3, 1) + timedelta(hours=6 * n) for n in range(20)]
        )

    def _positions(self, count: int) -> list[int]:
        return sorted(self._random.sample(range(-count, 5 * count), count))

    def _delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self._random.choices(rows, k=len(rows) // 10)
        return self._random.sample(with_duplicates, len(with_duplicates))

    def _calls(self, tables: dict) -> list[dict]:
        procedure_args = {
            "create_employee": SCHEMAS["employee"].names,
            "set_weekly_hours": ["emp_id", "weekly_hours"],
            "set_salary": ["emp_id", "salary"],
            "set_assignment_hours": ["emp_id", "proj_id", "hours"],
            "add_assignment": ["emp_id", "proj_id", "hours"],
            "add_department": SCHEMAS["department"].names,
            "Set_Salary": ["emp_id"],
            None: [],
        }
        calls = []
        for seq in self._positions(self._size * 12):
            (name,) = self._random.choices(
                list(procedure_args), [12, 8, 35, 15, 20, 5, 1, 1]
            )
            call = {column: self._value(column) for column in procedure_args[name]}
            if name == "set_assignment_hours" and self._random.random() < 0.7:
                call = self._random.choice(tables["work_assignment"]) | {
                    "hours": call["hours"]
                }
            elif name == "add_assignment" and self._random.random() < 0.3:
                call["emp_id"] = tables["employee"][0]["emp_id"]
            elif call.get("salary") and self._random.random() < 0.03:
                call["salary"] = Decimal(10**10)
            calls.append(
                {"seq": seq, "called_at": self._time(), "proc_name": name, **call}
            )
        return calls

    def _changes(self, tables: dict) -> list[dict]:
        log, txn_id, stmt_id, recent_ids = [], 0, 0, {}
        for change_id in self._positions(self._size * 12):
            if self._random.random() < 0.4:
                txn_id, stmt_id, recent_ids = txn_id + 1, stmt_id + 1, {}
            elif self._random.random() < 0.6:
                stmt_id += 1
            table = self._random.choice([*CATALOG.keys, "employee", "work_assignment"])
            op = self._pick(
                ["insert", "insert", "update", "update", "delete"], ("merge",), 0.02
            )
            row = (
                self._row(table)
                if op == "insert"
                else self._random.choice(tables[table])
            )
            # Changes within a transaction tend to reference the same ids.
            row = row | {
                name: recent_ids[name]
                for name in row
                if name in recent_ids and self._coin()
            }
            recent_ids |= {name: row[name] for name in row if name in self._ids}
            if "emp_id" in row:
                recent_ids |= dict.fromkeys(["head_id", "lead_id"], row["emp_id"])

            updatable_columns = [
                name
                for name in row
                if name not in CATALOG.keys[table] and op == "update"
            ]
            set_values = {
                name: self._value(name) for name in updatable_columns if self._coin()
            }
            txn_lag = self._pick([0], (3,), 0.03)
            log.append(
                make_change(op, table, tuple(row.values()), **set_values)
                | {
                    "change_id": change_id,
                    "txn_id": txn_id - txn_lag,
                    "stmt_id": 2 * stmt_id + txn_lag,
                }
                | {
                    "changed_at": self._time(),
                    "table_name": self._pick([table], ("badge",), 0.01),
                }
            )
        return log

    def _coin(self) -> bool:
        return self._random.random() < 0.6

    def _orders(self) -> dict[str, list[tuple]]:
        ids = list(range(12))
        return {
            "customer": [(key,) for key in ids[:8]],
            "orders": [(key, self._pick(ids), self._time()) for key in ids[:10]],
            "lineitem": [
                (self._random.choice(ids), self._pick(ids), self._time())
                for _ in range(80)
            ],
        }
